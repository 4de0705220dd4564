"""Predefined corpus queries with the signature ``(spark, folder)``. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import select, with_columns
from demandcast.llm.chunk_reuse import encode_documents
from demandcast.llm.embedding_dedup import cluster_by_embedding
from demandcast.llm.jaccard import cluster_by_jaccard
from demandcast.llm.licenses import scan_licenses
from demandcast.llm.lm_scoring import cross_entropy_difference
from demandcast.llm.packing import pack_documents
from demandcast.llm.quality import apply_quality_rules, learn_quality_rules
from demandcast.llm.resampling import resample
from demandcast.llm.search import SearchIndex
from demandcast.llm.sharding import shard_documents
from demandcast.llm.tables import read_labelled_documents, read_corpus_table
from demandcast.llm.token_counts import count_tokens
from demandcast.llm.tokenizer import resolve_tokenizer_path
from demandcast.llm.toxicity import score_toxicity, train_toxicity_model
from demandcast.llm.url_filter import RULES_SCHEMA, apply_url_rules
from demandcast.sources.tables import create_literal_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on 4-word shingles."""
    return cluster_by_jaccard(
        read_corpus_table(spark, folder, "documents"), width=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs, labels = read_labelled_documents(spark, folder)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(f"NOT ({HELD_OUT})"))
    )
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def hilbert_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the pieces, with a checksum in place of the ids."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return select(
        encode_documents(
            docs, resolve_tokenizer_path(ENCODING_TOKENIZER), with_decoded=True
        ),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256)",
        decoded_sha256="sha2(decoded, 256)",
        reused_bytes="reused_bytes",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest, the license its full text matches (if any) and those it mentions."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return with_columns(
        scanned, licenses="array_join(licenses, ',')", n_licenses="size(licenses)"
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cross-entropy under a model of high-quality documents minus that under a corpus model."""
    docs, labels = read_labelled_documents(spark, folder)
    return cross_entropy_difference(docs, labels.filter("quality = 1"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule in ``URL_RULES``, and the verdict."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, folder, "pages"),
        create_literal_table(spark, URL_RULES, RULES_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def best_fit_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts in the same shard."""
    assignments = shard_documents(
        read_corpus_table(spark, folder, "documents"), n_shards=40
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the rules learned from labels."""
    docs, labels = read_labelled_documents(spark, folder)
    return apply_quality_rules(docs, learn_quality_rules(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, its cluster, and whether it is kept."""
    return cluster_by_embedding(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.93
    )


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    return resample(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_splices",
        "n_widenings",
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    index = SearchIndex.build(read_corpus_table(spark, folder, "documents"))
    return index.search(read_corpus_table(spark, folder, "benchmark"), k=50)

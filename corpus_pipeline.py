"""Pipeline from raw documents to packed training sequences: quality filter, toxicity filter, deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)``. The first two train on the labelled documents in ``sf_dir`` and filter
``docs``. The three filters pass all input columns through unchanged, regardless of column names or NULL values.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.jaccard import drop_near_duplicates
from demandcast.llm.packing import pack_documents
from demandcast.llm.quality import drop_low_quality, learn_quality_rules
from demandcast.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from demandcast.llm.tables import read_labelled_documents, read_corpus_table
from demandcast.llm.tokenizer import resolve_tokenizer_path
from demandcast.llm.toxicity import drop_toxic, train_toxicity_model
from demandcast.scale.scratch import RollingTable


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including NULL and empty texts.

    Duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, learn_quality_rules(*read_labelled_documents(spark, sf_dir))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more.

    NULL text is scored as an empty string, and duplicate rows get the same result.
    """
    return drop_toxic(
        docs, train_toxicity_model(*read_labelled_documents(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity of 0.8 on 5-word shingles, keeping the lowest id in each cluster.

    Duplicate rows are reduced to one. Rows with blank text or a NULL id are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its token ids.

    NULL text yields only the end-of-document token.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", remove_low_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is kept as Parquet until the next one's is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingTable("pipeline")
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs

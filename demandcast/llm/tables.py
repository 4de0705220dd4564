"""Readers for the corpus tables, which are stored in one folder as ``<name>.parquet``.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each 0 or 1, for a
subset of the documents; ``pages`` has ``page_id`` and ``url``; ``embeddings`` has ``vec_id``, ``embedding`` and
``label``; ``benchmark`` has ``item_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with all its columns, since filters pass extra columns through."""
    return spark.read.parquet(table_path(folder, name))


def read_labelled_documents(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus_table(spark, folder, "documents"), read_corpus_table(
        spark, folder, "labels"
    )

"""Readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demarc.sources.tables import table_path
from demarc.workspace import repartition_small_scan


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "pages")), "page_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``. Only some documents are labelled."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))

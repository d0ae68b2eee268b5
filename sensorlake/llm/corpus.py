"""Readers for the text tables in a data directory, and helpers shared by all text operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
)

from sensorlake.sources import storage
from sensorlake.sources.scratch import ScratchFolder
from sensorlake.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table.

    Text processing is expensive per row, so a table too small for Spark to split is repartitioned across all cores.
    """
    documents_df = read_text_table(spark, data_dir, "documents")
    fs, path = storage.resolve_hadoop_path(spark, table_path(data_dir, "documents"))
    parallelism = spark.sparkContext.defaultParallelism
    summary = fs.getContentSummary(path)
    if (
        summary.getFileCount() < parallelism
        and summary.getLength() < parallelism * _MIN_SPLIT_BYTES
    ):
        return documents_df.repartition(parallelism, "doc_id")
    return documents_df


def select_texts(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_cols`, replacing null text with an empty string."""
    text_col = coalesce(col("text").cast("string"), lit(""))
    return documents_df.select(
        col("doc_id").cast("long"), text_col.alias("text"), *extra_cols
    )


def split_words(text_col: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text_col, WHITESPACE_PATTERN), "")


def evaluate_once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(expr)`, evaluating `expr` only once even if `fn` references it for every element of an array."""
    return transform(array(expr), fn)[0]


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[ScratchFolder]:
    """Yield a shared scratch directory for an operator's intermediate tables, and delete it on exit.

    Every step writes its result to a table, so eager shuffle file cleanup is enabled within the context.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchFolder(spark, label) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)

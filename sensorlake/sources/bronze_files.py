"""Path helpers and readers for the Bronze layout: FEED_ID/bronze/YYYY/MM/DD/readings_YYYYMMDD_HHMMSS.json."""

import re
from collections.abc import Sequence
from datetime import date, time

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    try_url_decode,
    when,
)

from sensorlake import schemas
from sensorlake.operators.days import date_filter
from sensorlake.session import default_setting
from sensorlake.sources import storage
from sensorlake.sources.parquet import read_parquet

_DAY_PATTERN = r"(\d{4}/\d\d/\d\d)/[^/]+$"
_KEY_PATTERN = r"([^/]+)/bronze/" + _DAY_PATTERN
_YEAR_GLOB = "[0-9][0-9][0-9][0-9]"
_DAY_GLOB = f"{_YEAR_GLOB}/[0-9][0-9]/[0-9][0-9]"
# Path prefixes of the date folders, relative to a lake root, a feed folder and a bronze folder respectively.
_LAYOUT_PREFIXES = ("*/bronze/", "bronze/", "")
# Characters that are percent-encoded in feed folder names. "%" must come first to avoid double encoding.
_ESCAPED_CHARS = "%/\\:\n\r\0"
_EMPTY_NAME_PLACEHOLDER = "%"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FILES_PER_TASK = 500
_BYTES_PER_TASK = 16 * 1024 * 1024


def day_folder(day: date) -> str:
    """Format a date as YYYY/MM/DD."""
    return day.isoformat().replace("-", "/")


def relative_landing_path(day: date) -> str:
    """Return the path of a day's scheduled extract, relative to the feed folder."""
    return f"bronze/{day_folder(day)}/readings_{day.isoformat().replace('-', '')}_000000.json"


def landing_key(logical_time: time = time()) -> Column:
    """Build an extract's object key from feed_id and run_date. Scheduled extracts have a logical time of midnight.

    The feed folder is named after the feed_id. Characters that would allow path traversal or hide the folder
    are percent-encoded.
    """
    folder = col("feed_id")
    for character in _ESCAPED_CHARS:
        folder = replace(folder, lit(character), lit(f"%{ord(character):02X}"))
    folder = regexp_replace(regexp_replace(folder, r"^\.", "%2E"), "^_", "%5F")
    path_expr = "'/bronze/' || replace(string(run_date), '-', '/') || '/readings_' || replace(string(run_date), '-')"
    folder = when(col("feed_id") == "", _EMPTY_NAME_PLACEHOLDER).otherwise(folder)
    return concat(folder, expr(path_expr), lit(f"_{logical_time:%H%M%S}.json"))


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def parse_object_key(file_uri: Column) -> Column:
    """Extract the object key from a file URI, falling back to the full path for files outside the layout."""
    return _percent_decode(
        coalesce(regexp_substr(file_uri, lit(_KEY_PATTERN)), file_uri)
    )


def parse_feed_id(key: Column | str) -> Column:
    """Extract the feed_id from an object key."""
    folder = regexp_extract(key, _KEY_PATTERN, 1)
    return when(folder == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        _percent_decode(folder)
    )


def parse_run_date(key: Column | str) -> Column:
    """Extract the run_date from an object key."""
    return translate(regexp_extract(key, _DAY_PATTERN, 1), "/", "-").try_cast("date")


def layout_glob(spark: SparkSession, folder: str) -> str | None:
    """Return a glob for all documents under a lake root, feed folder or bronze folder, or None for other paths."""
    for prefix in _LAYOUT_PREFIXES:
        if storage.first_match(spark, folder, prefix + _YEAR_GLOB):
            return f"{storage.escape_glob(folder)}/{prefix}{_DAY_GLOB}/*.json"
    return None


def read_documents(
    spark: SparkSession, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the documents for the given days (all by default) with the bronze_files columns.

    The path can be a bronze_files table, a lake root, a feed folder or a bronze folder. Raises FileNotFoundError
    if it contains no Bronze data at all, since treating that as empty input would clear those days in Silver.
    """
    path = path.rstrip("/")
    if layout_glob(spark, path):
        return read_layout(spark, path, days)
    if (
        not storage.contains_parquet(spark, path)
        or "body" not in spark.read.parquet(storage.escape_glob(path)).columns
    ):
        raise FileNotFoundError(f"no Bronze documents at {path}")
    documents = read_parquet(spark, schemas.BRONZE_FILES, [path])
    return documents if days is None else documents.filter(date_filter(days))


def read_day_documents(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one day like `read_documents`, also accepting a single document or a folder of one feed's reruns."""
    path = path.rstrip("/")
    if path.endswith(".json") and storage.exists(spark, path):
        globs = [storage.escape_glob(path)]
    else:
        try:
            return read_documents(spark, path, [day])
        except FileNotFoundError:
            globs = storage.matching_globs(spark, path, ["*.json"])
            if not globs:
                raise
    return read_files(spark, globs).withColumn("run_date", lit(day))


def read_day_for_all_feeds(
    spark: SparkSession, path: str, day: date, lake_root: str
) -> DataFrame:
    """Read one day like `read_day_documents`, for jobs that overwrite the whole day and so need every feed.

    If the path is inside one of the lake's feeds, the other feeds are read too. If it is inside an external feed
    whose sibling feeds also have data for that day, raises ValueError, since they may or may not belong to this lake.
    """
    documents = read_day_documents(spark, path, day)
    full_path = storage.qualify_path(spark, path)
    root = storage.qualify_path(spark, lake_root)
    if storage.exists(spark, f"{full_path}/bronze"):
        full_path += "/bronze"
    feed_match = re.fullmatch(r"(.*)/([^/]+)/bronze(/\d{4}(/.*)?)?", full_path)
    if not feed_match or f"{feed_match[1]}/{feed_match[2]}" == root:
        return documents
    feed_id = parse_feed_id(lit(f"{feed_match[2]}/{relative_landing_path(day)}"))
    other_feed_documents = read_layout(spark, feed_match[1], [day]).filter(
        col("feed_id") != feed_id
    )
    if feed_match[1] == root:
        return documents.unionByName(other_feed_documents)
    if not other_feed_documents.select("feed_id").isEmpty():
        raise ValueError(
            f"{path} is only one of the feeds of {day}; name their root, {feed_match[1]}"
        )
    return documents


def read_layout(
    spark: SparkSession, folder: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the files for the given days (all by default) under a lake root, feed folder or bronze folder."""
    day_globs = [_DAY_GLOB] if days is None else [day_folder(day) for day in days]
    patterns = [
        f"{prefix}{day_glob}/*.json"
        for prefix in _LAYOUT_PREFIXES
        for day_glob in day_globs
    ]
    return read_files(spark, storage.matching_globs(spark, folder, patterns))


def read_files(spark: SparkSession, globs: list[str]) -> DataFrame:
    """Read the files matching the globs, with the columns returned by `as_documents`.

    By default Spark starts one listing task per file and one read task per few files, so task overhead dominates
    for small documents. This batches hundreds of files into each task instead.
    """
    parallelism = spark.sparkContext.defaultParallelism
    with default_setting(spark, _LISTING_PARALLELISM_SETTING, parallelism):
        files = spark.read.format("binaryFile").load(globs)
    nonempty_count, total_bytes = (
        files.coalesce(parallelism)
        .selectExpr("count(*)", "coalesce(sum(length), 0)")
        .first()
    )
    documents = as_documents(files).coalesce(
        max(
            4 * parallelism,
            nonempty_count // _FILES_PER_TASK + total_bytes // _BYTES_PER_TASK,
        )
    )
    # The scan skips zero-byte files, but an empty rerun must still supersede the previous document.
    if storage.file_count(files) == nonempty_count:
        return documents
    all_files = spark.createDataFrame(pa.table({"uri": files.inputFiles()})).select(
        *_document_key_columns(col("uri")),
        _percent_decode(regexp_replace("uri", "^file:///", "file:/")).alias("path"),
    )
    empty_files = all_files.join(documents, "object_key", "left_anti").withColumns(
        {"body": lit(""), "length": lit(0)}
    )
    return documents.unionByName(empty_files, allowMissingColumns=True)


def as_documents(files: DataFrame) -> DataFrame:
    """Project a binaryFile scan to the bronze_files columns, plus each file's `path` and `length` in bytes."""
    return files.select(
        *_document_key_columns(col("_metadata.file_path")),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
        "path",
        "length",
    )


def _document_key_columns(file_uri: Column) -> list[Column]:
    key = parse_object_key(file_uri)
    return [
        key.alias("object_key"),
        parse_feed_id(key).alias("feed_id"),
        parse_run_date(key).alias("run_date"),
    ]

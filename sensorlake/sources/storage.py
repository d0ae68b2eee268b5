"""File system helpers for any storage accessible through the session's Hadoop configuration."""

import re
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop S3A settings to the equivalent PyArrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_task_storage_config(spark: SparkSession, folder: str) -> dict:
    """Return the `uri` and `s3` options of an existing folder for Python tasks, which have no Hadoop client."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    uri = fs.resolvePath(hadoop_path).toString()
    return {"uri": uri, "s3": s3_options(spark, uri)}


def s3_options(spark: SparkSession, uri: str) -> dict | None:
    """Return the session's endpoint and credentials for a URI's bucket as PyArrow options, or None if not on S3."""
    scheme, bucket = urlsplit(uri)[:2]
    if scheme not in ("s3", "s3a"):
        return None
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    ssl_disabled = get_setting("connection.ssl.enabled") == "false"
    virtual_addressing = get_setting("path.style.access") != "true"
    return options | {
        "scheme": "http" if ssl_disabled else "https",
        "force_virtual_addressing": virtual_addressing,
    }


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def list_matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, folder, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def first_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the first matching file or folder, if any, without fetching the other names."""
    statuses = _glob(spark, folder, pattern)
    return statuses[0].getPath().getName() if statuses else None


def file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a Parquet file, or a Parquet table that is unpartitioned or partitioned by run_date."""
    if path.endswith(".parquet"):
        return exists(spark, path)
    return first_match(spark, path, "{*.parquet,run_date=*}") is not None


def matching_globs(
    spark: SparkSession, folder: str, patterns: Iterable[str]
) -> list[str]:
    """Return full globs for the patterns with a match under `folder`, since Spark readers fail on unmatched globs."""
    return [
        f"{escape_glob(folder)}/{pattern}"
        for pattern in patterns
        if first_match(spark, folder, pattern)
    ]

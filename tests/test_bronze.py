"""Tests for bronze document ingestion, file discovery and integrity checks."""

import hashlib
import json
import random
from pathlib import Path

import pytest

from sensorlake.bronze.audits import get_quarantine_table, quarantine_unusable
from sensorlake.bronze.documents import parse_document_shallow
from sensorlake.bronze.manifest import manifest, verify_and_update_manifest
from sensorlake.schemas import READING_FIELDS
from sensorlake.sources.bronze_files import read_day_documents, read_documents
from tests.builders import (
    DAY_1,
    DAY_2,
    document,
    element,
    make_dataframe,
    values,
    write_bronze_files,
)

BRONZE_KEY = "north/bronze/2025/09/01/readings_20250901_000000.json"


def list_files_recursively(root: str) -> list[str]:
    return sorted(
        str(path.relative_to(root)) for path in Path(root).rglob("*") if path.is_file()
    )


@pytest.mark.parametrize(
    "below_root", ["", "north", "north/bronze/", "north/bronze/2025/09/01", BRONZE_KEY]
)
def test_reads_date_partition_from_any_path_level(spark, tmp_path, below_root):
    write_bronze_files(tmp_path, [document("first"), document("second", DAY_2)])
    result_df = read_day_documents(spark, f"{tmp_path}/{below_root}", DAY_1)
    assert values(result_df, "object_key", "feed_id", "run_date", "body") == [
        (BRONZE_KEY, "north", DAY_1, "first")
    ]


def test_empty_file_is_read_as_document(spark, tmp_path):
    write_bronze_files(tmp_path, [document("{}"), document("", clock="060000")])
    assert values(read_documents(spark, str(tmp_path)), "body") == ["", "{}"]


@pytest.mark.parametrize("name", ["", "absent", "absent.json"])
def test_path_without_bronze_files_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_day_documents(spark, str(tmp_path / name), DAY_1)


def test_non_bronze_table_path_raises(spark, sample_data):
    with pytest.raises(FileNotFoundError):
        read_documents(spark, str(sample_data / "sf0.001" / "readings.parquet"))


def test_unusable_documents_are_quarantined_unchanged(spark, lake):
    # The invalid bodies are synthetic test data.
    bodies = {
        "a": '{"readings": [{"sen',
        "b": '{"readings": null}',
        "c": '{"readings": []}',
        "d": [element()],
    }
    docs_df = make_dataframe(
        spark,
        [document(body, feed_id=feed) for feed, body in bodies.items()],
        "bronze_files",
    )
    status_df = quarantine_unusable(lake, docs_df)
    assert [row[1] for row in values(status_df, "object_key", "status")] == [
        "malformed",
        "no_readings",
        "empty",
        "ok",
    ]
    quarantined = values(get_quarantine_table(lake).read(), "status", "body")
    assert quarantined == [("malformed", bodies["a"]), ("no_readings", bodies["b"])]


def test_manifest_detects_modified_and_missing_documents_and_keeps_original_checksum(
    spark, lake
):
    def verify_documents(**bodies: str) -> list[str]:
        docs_df = make_dataframe(
            spark,
            [document(body, feed_id=feed) for feed, body in bodies.items()],
            "bronze_files",
        )
        return [
            status
            for _, status in values(
                verify_and_update_manifest(lake, docs_df), "object_key", "status"
            )
        ]

    assert verify_documents(a="{}", b="{}", c="{}") == ["new", "new", "new"]
    assert verify_documents(a="{}", b="[]", d="{}") == [
        "intact",
        "altered",
        "lost",
        "new",
    ]
    assert (
        values(manifest(lake).read(), "sha256")
        == [hashlib.sha256(b"{}").hexdigest()] * 4
    )


def test_parser_rejects_trailing_content_even_if_it_closes_json_envelope(spark):
    # These bodies are synthetic test data.
    suffixes = [
        "",
        '],"complete":true} junk',
        '],"more":[1',
        ",{}",
        "]}",
        ',{"readings":[]}]}',
    ]
    docs_df = make_dataframe(
        spark,
        [document('{"readings":[]}' + suffix, feed_id=suffix) for suffix in suffixes],
        "bronze_files",
    )
    assert values(docs_df.filter(parse_document_shallow().isNotNull()), "feed_id") == [
        ""
    ]

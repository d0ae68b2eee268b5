"""Verify Bronze immutability with checksums. Backfills rely on immutability, and not all storage enforces it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from sensorlake.operators.days import date_filter
from sensorlake.schemas import DATE, LONG, STRING, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.scratch import materialize


def manifest(lake: Lake) -> PartitionedTable:
    """Return the append-only table that records each document's size and checksum when first seen."""
    return lake.table(
        "manifest",
        schema_of(run_date=DATE, object_key=STRING, byte_count=LONG, sha256=STRING),
    )


def verify_and_update_manifest(
    lake: Lake, documents: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Verify the documents for `days` (default: all) against the manifest, and append entries for new documents.

    Every key on either side gets a status: new, intact, altered or lost. Checksums are shuffled, but bodies are not.
    """
    if days is not None:
        documents = documents.filter(date_filter(days))
    current_checksums = documents.selectExpr(
        "run_date",
        "object_key",
        "bigint(octet_length(body)) AS found_bytes",
        "sha2(body, 256) AS found_sha256",
    )
    audit = materialize(
        current_checksums.join(
            manifest(lake).read(days), ["run_date", "object_key"], "full"
        ).selectExpr(
            "run_date",
            "object_key",
            "coalesce(found_bytes, byte_count) AS byte_count",
            "coalesce(found_sha256, sha256) AS sha256",
            """CASE WHEN sha256 IS NULL THEN 'new'
                    WHEN found_sha256 IS NULL THEN 'lost'
                    WHEN found_sha256 = sha256 THEN 'intact'
                    ELSE 'altered' END AS status""",
        )
    )
    manifest(lake).append(audit.filter("status = 'new'"))
    return audit

"""On-call notices about pipeline problems, deduplicated by day and cause.

The outbox is a table consumed by a mailer or chat webhook. It gets one notice per day and cause, regardless of how
many feeds or files are affected, so a network-wide outage produces a single message.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, min_by, struct

from sensorlake.bronze.audits import check_freshness
from sensorlake.bronze.documents import get_latest_documents, parse_document_shallow
from sensorlake.schemas import DATE, LONG, STRING, TIMESTAMP, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.scratch import materialize

_NOTICE_COLUMNS = {
    "run_date": DATE,
    "cause": STRING,
    "affected": LONG,
    "example": STRING,
}


def outbox_table(lake: Lake) -> PartitionedTable:
    """Return the table of all posted notices. Consumers use posted_at as a high-water mark."""
    return lake.table("notices", schema_of(**_NOTICE_COLUMNS, posted_at=TIMESTAMP))


def build_notices(
    check_results: DataFrame,
    documents: DataFrame,
    sensors: DataFrame,
    due_days: Sequence[date] | None = None,
) -> DataFrame:
    """Build one row per day and cause, with the count of `affected` checks, feeds or files and the first as `example`.

    The causes are gate_failed, feed_missing, feed_late and document_unusable. Malformed files superseded by a rerun
    are ignored. Feeds are expected on `due_days`, which defaults to every day with landed data.
    """
    failed_checks = check_results.filter("NOT passed").selectExpr(
        "run_date", "'gate_failed'", "check_no", "message"
    )
    overdue_feeds = (
        check_freshness(documents, sensors, due_days)
        .filter("status != 'on_time'")
        .selectExpr("run_date", "'feed_' || status", "0", "feed_id")
    )
    unusable_files = (
        get_latest_documents(documents)
        .filter(parse_document_shallow()["readings"].isNull())
        .selectExpr("run_date", "'document_unusable'", "0", "object_key")
    )
    return (
        failed_checks.union(overdue_feeds)
        .union(unusable_files)
        .toDF("run_date", "cause", "position", "example")
        .groupBy("run_date", "cause")
        .agg(
            count("*").alias("affected"),
            min_by("example", struct("position", "example")).alias("example"),
        )
    )


def post_notices(lake: Lake, notices: DataFrame) -> DataFrame:
    """Append and return the notices not yet in the outbox, matching only on run_date and cause."""
    new_notices = materialize(
        notices.join(outbox_table(lake).read(), ["run_date", "cause"], "left_anti")
    )
    outbox_table(lake).append(new_notices.withColumn("posted_at", current_timestamp()))
    return new_notices

"""Upsert new, late and corrected deliveries into Silver, keyed by sensor and timestamp."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    struct,
    unix_micros,
)

from sensorlake import schemas
from sensorlake.functions.clock import utc_date
from sensorlake.functions.parsing import parse_date_prefix
from sensorlake.operators.days import is_clustered_by_day, collect_run_dates
from sensorlake.operators.joins import broadcast_if_small, join_sparse
from sensorlake.quality.checks import READING_KEY
from sensorlake.silver.casting import cast_readings
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.rewrites import recover_rewrites, rewrite_partitions
from sensorlake.sources.scratch import materialize

_KEY = list(READING_KEY)


@dataclass(frozen=True)
class MergePlan:
    """A planned Silver upsert: `winners` holds the rows to write, `displaced` the existing keys and days they replace.

    Regardless of the upsert's size, unchanged rows are not shuffled by key, apart from a few filter false positives.
    """

    silver: PartitionedTable
    winners: DataFrame
    displaced: DataFrame
    touched_days: list[date]
    skipped_deliveries: int

    def apply(self) -> None:
        """Rewrite only the partitions where rows are added or removed."""
        if self.touched_days:
            existing = self.silver.read(self.touched_days)
            unchanged = join_sparse(
                existing,
                self.displaced.select(*_KEY),
                _KEY,
                "left_anti",
                gather_by="run_date",
            )
            is_clustered = is_clustered_by_day(existing)
            upserts = (
                self.winners.hint("rebalance", "run_date")
                if is_clustered
                else self.winners
            )
            rewrite_partitions(
                self.silver,
                unchanged.unionByName(upserts),
                self.touched_days,
                is_clustered,
            )

    def merged_with_actions(self) -> DataFrame:
        """Return Silver after `apply`, with each row's `action`: inserted, updated or kept.

        Only the affected partitions are joined.
        """
        updated_keys = (
            self.displaced.select(*_KEY).distinct().withColumn("action", lit("updated"))
        )
        actions = join_sparse(
            self.winners.select(*_KEY), updated_keys, _KEY, "left"
        ).fillna("inserted", ["action"])
        touched = join_sparse(
            self.silver.read(self.touched_days), materialize(actions), _KEY, "left"
        )
        untouched = self.silver.read(
            set(self.silver.partitions()) - set(self.touched_days)
        )
        return touched.unionByName(untouched, allowMissingColumns=True).fillna(
            "kept", ["action"]
        )

    def __str__(self) -> str:
        return (
            f"rewrote {len(self.touched_days)} day(s); "
            f"skipped {self.skipped_deliveries} deliveries without a sensor or a readable time"
        )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per sensor and timestamp as a Silver row, with the key's `deliveries` count.

    run_date comes from the date prefix of the timestamp string. The arrival time is used as ingested_at, which
    makes merging the same deliveries idempotent.
    """
    dated = deliveries.withColumns(
        {"run_date": parse_date_prefix("timestamp"), "ingested_at": col("received_at")}
    )
    payload = struct(*(name for name in schemas.SILVER.names if name not in _KEY))
    return (
        cast_readings(dated)
        .dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(max_by(payload, "seq_no").alias("content"), count("*").alias("deliveries"))
        .select(*_KEY, "content.*", "deliveries")
    )


def plan_merge(lake: Lake, deliveries: DataFrame) -> MergePlan:
    """Plan an upsert in which each key's latest delivery replaces all existing rows with that key, in any partition."""
    recover_rewrites(lake.silver)
    upserts = materialize(get_latest_deliveries(deliveries))
    ranges = (
        upserts.groupBy(utc_date())
        .agg(
            F.sum("deliveries").alias("used"),
            unix_micros(F.min("timestamp")).alias("earliest"),
            unix_micros(F.max("timestamp")).alias("latest"),
            collect_set("run_date").alias("days"),
        )
        .collect()
    )
    # One time range per delivered date is pushed down to the Parquet scan, so it skips the rest of a long history.
    existing = (
        lake.silver.read().filter(_in_any_range(ranges)).select(*_KEY, "run_date")
    )
    matched_keys = materialize(
        existing.join(
            broadcast_if_small(upserts.select(*_KEY)), _KEY, "left_semi"
        ).distinct()
    )
    return MergePlan(
        lake.silver,
        upserts.drop("deliveries"),
        matched_keys,
        touched_days=sorted(
            set(collect_run_dates(matched_keys)).union(*(row.days for row in ranges))
        ),
        skipped_deliveries=deliveries.count() - sum(row.used for row in ranges),
    )


def merge_deliveries(lake: Lake, deliveries: DataFrame) -> MergePlan:
    """Upsert the deliveries into Silver. An interrupted merge is safe to rerun."""
    plan = plan_merge(lake, deliveries)
    plan.apply()
    return plan


def _in_any_range(ranges: list) -> Column:
    """Build a predicate for timestamps in any of the ranges. Splitting in half keeps the expression tree shallow."""
    if len(ranges) > 1:
        return _in_any_range(ranges[::2]) | _in_any_range(ranges[1::2])
    if not ranges:
        return lit(False)
    return expr(
        f"timestamp BETWEEN timestamp_micros({ranges[0].earliest}) AND timestamp_micros({ranges[0].latest})"
    )

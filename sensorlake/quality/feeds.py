"""Per-feed delivery quality: cast failures and arrival lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from sensorlake.functions.clock import (
    MICROS_PER_SECOND,
    delivery_deadline,
    micros_between,
    utc_date,
)
from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.functions.parsing import parse_timestamp, parse_number
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.quantiles import nearest_rank
from sensorlake.operators.sequences import with_max_before, with_sum_before
from sensorlake.sources.scratch import materialize

# Each block covers at most 65,536 sequence numbers, or a lag range of about four seconds.
_SEQ_NO_BLOCK_BITS = 16
_LAG_BLOCK_BITS = 22


def summarise_cast_failures(deliveries: DataFrame) -> DataFrame:
    """Count null and unparseable values per feed and field, and report the most frequent unparseable value."""
    parsed = {
        "timestamp": parse_timestamp("timestamp"),
        **{name: parse_number(name) for name in METRIC_NAMES},
    }
    cast_results = [
        struct(
            lit(name).alias("field_name"),
            isnull(name).alias("is_null"),
            when(value.isNull(), col(name)).alias("bad_text"),
        )
        for name, value in parsed.items()
    ]
    unparseable_filter = "FILTER (WHERE bad_text IS NOT NULL)"
    return (
        deliveries.select("feed_id", inline(array(*cast_results)))
        .groupBy("feed_id", "field_name", "is_null", "bad_text")
        .count()
        .groupBy("feed_id", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(is_null, count, 0)) AS null_count"),
            expr(f"coalesce(sum(count) {unparseable_filter}, 0) AS unreadable_count"),
            expr(
                f"min_by(bad_text, struct(-count, bad_text)) {unparseable_filter} AS top_bad_text"
            ),
            expr(f"coalesce(max(count) {unparseable_filter}, 0) AS top_bad_count"),
        )
    )


def compute_arrival_lag(deliveries: DataFrame) -> DataFrame:
    """Compute exact arrival lag quantiles and counts of out-of-order and late rows per feed.

    Lag is the time in seconds from measurement to arrival. The running maximum and the ranks are both computed
    per block, so no single task sorts an entire feed.
    """
    timestamps = materialize(
        deliveries.select(
            "feed_id",
            "seq_no",
            "received_at",
            parse_timestamp("timestamp").alias("measured_at"),
        )
    ).filter("measured_at IS NOT NULL")
    seq_no_block = shiftright("seq_no", _SEQ_NO_BLOCK_BITS)
    counts = (
        with_max_before(
            timestamps, "feed_id", ["seq_no"], seq_no_block, col("measured_at")
        )
        .groupBy("feed_id")
        .agg(
            count("*").alias("value_count"),
            expr("count_if(measured_at < max_before) AS out_of_order"),
            count_if(
                col("received_at") > delivery_deadline(utc_date("measured_at"))
            ).alias("after_deadline"),
        )
    )
    lag_counts = timestamps.groupBy(
        "feed_id", micros_between("measured_at", "received_at").alias("lag")
    ).count()
    ranked = with_sum_before(
        lag_counts, "feed_id", ["lag"], shiftright("lag", _LAG_BLOCK_BITS), col("count")
    )
    return (
        join_null_safe(
            ranked.selectExpr("feed_id", "lag", "sum_before + count AS last_rank"),
            counts,
            ["feed_id"],
        )
        .groupBy(*counts.columns)
        .agg(
            (nearest_rank("lag", 50) / MICROS_PER_SECOND).alias("median_lag"),
            (nearest_rank("lag", 95) / MICROS_PER_SECOND).alias("p95_lag"),
            (F.max("lag") / MICROS_PER_SECOND).alias("max_lag"),
        )
        .selectExpr(
            "feed_id",
            "value_count AS row_count",
            "median_lag",
            "p95_lag",
            "max_lag",
            "out_of_order",
            "after_deadline",
        )
    )

"""Percentiles and distribution drift from KLL sketches (Karnin, Lang and Liberty, 2016).

Sketch size is bounded regardless of the number of input values, and sketches merge without adding error.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    try_divide,
)

from sensorlake.functions.metrics import (
    METRIC_NAMES,
    SMOKE,
    TEMPERATURE,
    WIND,
    finite_or_null,
)
from sensorlake.schemas import BINARY, DATE, LONG, STRING, schema_of
from sensorlake.sources.lake import Lake
from sensorlake.sources.partitioned import PartitionedTable

# Gives a rank error of about 0.003, at roughly 25 kB per sketch.
SKETCH_SIZE = 1024
# Number of evenly spaced quantiles used to compare daily distributions.
DRIFT_POINTS = 400

PERCENTILE_METRICS = (TEMPERATURE.name, WIND.name, SMOKE.name)


def _build_sketches(
    readings: DataFrame, group_columns: list[str], metrics: Sequence[str]
) -> DataFrame:
    """Build a sketch and an exact value_count of the finite values for each group and metric that has any."""
    aggregations = [
        struct(
            count(finite_or_null(name)).alias("value_count"),
            kll_sketch_agg_double(finite_or_null(name), SKETCH_SIZE).alias("sketch"),
        ).alias(name)
        for name in metrics
    ]
    return (
        readings.groupBy(*group_columns)
        .agg(*aggregations)
        .unpivot(group_columns, list(metrics), "metric", "summary")
        .select(*group_columns, "metric", "summary.*")
        .filter("value_count > 0")
    )


def zone_sketches_table(lake: Lake) -> PartitionedTable:
    """Return the table that stores one sketch per day, zone and metric."""
    schema = schema_of(
        run_date=DATE, zone_id=STRING, metric=STRING, value_count=LONG, sketch=BINARY
    )
    return lake.table("summaries/zone_values", schema)


def store_zone_sketches(
    lake: Lake, readings: DataFrame, days: Iterable[date] = ()
) -> None:
    """Overwrite the zone sketches for the days in `readings`, and clear any other days listed in `days`."""
    zone_readings = readings.filter("zone_id IS NOT NULL")
    zone_sketches_table(lake).replace(
        _build_sketches(zone_readings, ["run_date", "zone_id"], PERCENTILE_METRICS),
        days,
    )


def estimate_zone_percentiles(
    lake: Lake,
    days: Iterable[date] | None = None,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Estimate percentiles per zone and network-wide (null zone_id) over the given days, or all days by default."""
    merged = (
        zone_sketches_table(lake)
        .read(days)
        .groupingSets([["zone_id", "metric"], ["metric"]], "zone_id", "metric")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    ]
    return merged.select("zone_id", "metric", "value_count", *estimates)


def estimate_distribution_drift(
    readings: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance between each day's values and its trailing baseline, per metric.

    Each day is reduced to a fixed number of equally weighted quantiles, used once for that day and once in each later
    baseline. After the single scan, data volume therefore depends on the number of days, not the number of readings.
    """
    ranks = expr(
        f"array({', '.join(f'{(step + 0.5) / DRIFT_POINTS}d' for step in range(DRIFT_POINTS))})"
    )
    quantiles = (
        _build_sketches(readings, ["run_date"], METRIC_NAMES)
        .select(
            "run_date",
            "metric",
            "value_count",
            kll_sketch_get_quantile_double("sketch", ranks).alias("values"),
        )
        .selectExpr(
            "run_date", "metric", "value_count", "explode_outer(values) AS value"
        )
        .selectExpr("*", f"explode(sequence(0, {baseline_days})) AS age")
        .selectExpr(
            "date_add(run_date, age) AS run_date",
            "metric",
            "value",
            "if(age = 0, value_count, 0) AS day",
            "if(age = 0, 0, value_count) AS baseline",
        )
    )
    cdf_window = Window.partitionBy("run_date", "metric").orderBy("value")
    full_window = cdf_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    samples = ("day", "baseline")
    day_cdf, baseline_cdf = (
        try_divide(F.sum(sample).over(cdf_window), F.sum(sample).over(full_window))
        for sample in samples
    )
    return (
        quantiles.select(
            "run_date",
            "metric",
            *(F.sum(sample).over(full_window).alias(sample) for sample in samples),
            F.abs(day_cdf - baseline_cdf).alias("difference"),
        )
        .filter("difference IS NOT NULL")
        .groupBy(
            "run_date",
            "metric",
            *(
                expr(f"{sample} div {DRIFT_POINTS} AS {sample}_count")
                for sample in samples
            ),
        )
        .agg(F.max("difference").alias("distance"))
    )

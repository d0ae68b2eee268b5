"""Fire weather per zone: period rollups, hourly profiles, daily peaks and metric correlations.

The data may be heavily skewed towards one zone. Every report therefore starts with an aggregation that reduces the
data before the shuffle, and only then applies window functions.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    expr,
    greatest,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.clock import utc_date, utc_hour
from sensorlake.functions.magnitudes import compute_scaled_statistic
from sensorlake.functions.metrics import (
    HUMIDITY,
    SMOKE,
    TEMPERATURE,
    WEATHER_METRICS,
    all_valid,
)
from sensorlake.functions.ratings import is_alert
from sensorlake.functions.rounding import percentage
from sensorlake.operators.quantiles import median, with_ranks


def filter_zone_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null zone_id and timestamp."""
    return readings.filter("zone_id IS NOT NULL AND timestamp IS NOT NULL")


def compute_period_rollup(readings: DataFrame) -> DataFrame:
    """Roll up readings by week and month, per zone and network-wide (null zone_id). Readings are weighted equally."""
    daily_sensor_stats = (
        filter_zone_readings(readings)
        .groupBy("zone_id", "sensor_id", utc_date().alias("date"))
        .agg(
            count("*").alias("readings"),
            count_if(is_alert()).alias("alerts"),
            F.sum(TEMPERATURE.if_valid()).alias("temp_sum"),
            count(TEMPERATURE.if_valid()).alias("temp_count"),
            F.max(TEMPERATURE.if_valid()).alias("temp_max"),
        )
    )
    period_cols = ["grain", "period_start"]
    return (
        daily_sensor_stats.selectExpr(
            "*",
            "stack(2, 'week', trunc(date, 'week'), 'month', trunc(date, 'month')) AS (grain, period_start)",
        )
        .groupingSets([[*period_cols, "zone_id"], period_cols], *period_cols, "zone_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            expr("try_divide(sum(temp_sum), sum(temp_count)) AS avg_temp_f"),
            F.max("temp_max").alias("max_temp_f"),
            F.sum("alerts").alias("alert_count"),
            expr("count(DISTINCT if(alerts > 0, date, NULL)) AS alert_days"),
        )
    )


def find_daily_peaks(readings: DataFrame) -> DataFrame:
    """Find the highest-risk valid value per zone, day and metric, with the sensor and time of its first occurrence."""
    # Apply a sign so that min() always selects the peak: the lowest humidity, and the highest of every other metric.
    signs = {metric: 1 if metric is HUMIDITY else -1 for metric in WEATHER_METRICS}
    peak_exprs = [
        expr(
            f"""min(named_struct('signed', {sign} * {metric.name}, 'peak_at', timestamp, 'sensor_id', sensor_id,
                                    'peak_value', {metric.name})) FILTER (WHERE {metric.valid_sql}) AS {metric.name}"""
        )
        for metric, sign in signs.items()
    ]
    return (
        filter_zone_readings(readings)
        .filter("sensor_id IS NOT NULL")
        .groupBy("zone_id", utc_date().alias("date"))
        .agg(*peak_exprs)
        .unpivot(
            ["zone_id", "date"], [metric.name for metric in signs], "metric", "peak"
        )
        .filter("peak IS NOT NULL")
        .select(
            "zone_id",
            "date",
            "metric",
            "peak.peak_value",
            "peak.peak_at",
            "peak.sensor_id",
        )
    )


def compute_hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute temperature statistics, mean humidity and alert share per zone and UTC hour of day."""
    group_cols = ["zone_id", "utc_hour"]
    counts = (
        filter_zone_readings(readings)
        .groupBy(
            "zone_id",
            utc_hour().alias("utc_hour"),
            TEMPERATURE.if_valid().alias("temp"),
        )
        .agg(
            count("*").alias("count"),
            F.sum(HUMIDITY.if_valid()).alias("humidity_sum"),
            count(HUMIDITY.if_valid()).alias("humidity_count"),
            count_if(is_alert()).alias("alerts"),
            count("wildfire_risk").alias("rated"),
        )
    )
    mean_temp = try_divide(
        expr("sum(temp * count)").over(Window.partitionBy(*group_cols)), "value_count"
    )
    return (
        with_ranks(counts, group_cols, "temp")
        .withColumn("mean", mean_temp)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("reading_count"),
            F.max("mean").alias("avg_temp_f"),
            median("temp").alias("median_temp_f"),
            expr(
                "sqrt(try_divide(sum(count * pow(temp - mean, 2)), max(value_count) - 1)) AS stddev_temp_f"
            ),
            expr(
                "try_divide(sum(humidity_sum), sum(humidity_count)) AS avg_humidity_pct"
            ),
            percentage(F.sum("alerts"), F.sum("rated")).alias("alert_pct"),
        )
    )


def metric_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of weather metrics per zone; null if either metric is constant."""
    metric_names = sorted(metric.name for metric in WEATHER_METRICS)
    pair_exprs = [
        struct(
            lit(a).alias("metric_a"),
            lit(b).alias("metric_b"),
            count("*").alias("row_count"),
            _safe_corr(a, b).alias("correlation"),
        )
        for a, b in combinations(metric_names, 2)
    ]
    return (
        readings.filter(col("zone_id").isNotNull() & all_valid(WEATHER_METRICS))
        .groupBy("zone_id")
        .agg(array(*pair_exprs).alias("pairs"))
        .select("zone_id", inline("pairs"))
    )


def _safe_corr(a: str, b: str) -> Column:
    """Like `corr`, but return null for a constant column and avoid overflow on smoke, the only unbounded metric."""

    def compute_corr(smoke_scale: float) -> Column:
        x, y = (
            col(name) * smoke_scale if name == SMOKE.name else col(name)
            for name in (a, b)
        )
        return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))

    correlation = compute_scaled_statistic(F.max(SMOKE.name), compute_corr)
    is_defined = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)) & correlation.isNotNull()
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), correlation)))

"""Backfill dry run: report what would change if Silver were rebuilt from the Bronze documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sensorlake.functions.metrics import finite_or_null
from sensorlake.functions.ratings import is_alert
from sensorlake.operators.days import date_filter
from sensorlake.silver.transform import silver_rows


def preview_backfill_impact(
    readings: DataFrame, documents: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compare stored and recomputed reading counts, alert counts and max temperature per day and zone. Read-only."""

    def select_comparison_columns(df: DataFrame, is_new: bool) -> DataFrame:
        metric_cols = [
            is_alert().alias("alert"),
            finite_or_null("temperature_f").alias("temperature_f"),
        ]
        return df.select(
            "run_date", "zone_id", lit(is_new).alias("is_new"), *metric_cols
        )

    old_df = select_comparison_columns(readings.filter(date_filter(days)), is_new=False)
    new_df = select_comparison_columns(silver_rows(documents, days), is_new=True)
    agg_exprs = {
        "old_readings": "count_if(NOT is_new)",
        "new_readings": "count_if(is_new)",
        "old_alerts": "count_if(alert AND NOT is_new)",
        "new_alerts": "count_if(alert AND is_new)",
        "old_max_temp_f": "max(temperature_f) FILTER (WHERE NOT is_new)",
        "new_max_temp_f": "max(temperature_f) FILTER (WHERE is_new)",
    }
    change_type_sql = """CASE
        WHEN old_readings = 0 THEN 'added'
        WHEN new_readings = 0 THEN 'removed'
        WHEN old_readings = new_readings AND old_alerts = new_alerts AND old_max_temp_f <=> new_max_temp_f THEN 'same'
        ELSE 'changed' END"""
    return (
        old_df.union(new_df)
        .groupBy("run_date", "zone_id")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in agg_exprs.items()))
        .withColumn("change", expr(change_type_sql))
    )

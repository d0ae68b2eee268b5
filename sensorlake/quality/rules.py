"""Table-driven range rules that let operators add a check without a code change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.operators.days import cross_join_days
from sensorlake.operators.joins import broadcast_if_small


def evaluate_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and day with the number of values checked, the violation count and the status.

    Each reading is joined only to the rules for its own zone and the network-wide rules for each of its metrics.
    """
    is_known_metric = col("metric").isin(*METRIC_NAMES)
    valid_rules = broadcast_if_small(rules.filter(is_known_metric))
    network_matches = readings.unpivot(
        "run_date", list(METRIC_NAMES), "metric", "value"
    ).join(valid_rules.filter("zone_id IS NULL"), "metric")
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in METRIC_NAMES)
    zone_matches = readings.join(valid_rules, "zone_id").withColumn(
        "value", expr(f"CASE metric {when_clauses} END")
    )
    columns = ("rule_id", "run_date", "value", "min_value", "max_value")
    counts = (
        network_matches.select(*columns)
        .union(zone_matches.select(*columns))
        .groupBy("rule_id", "run_date")
        .agg(
            count("value").alias("checked"),
            expr("count_if(value < min_value OR value > max_value) AS violations"),
        )
    )
    status = (
        when(~is_known_metric, "invalid_rule")
        .when(col("violations") > 0, "failed")
        .otherwise("passed")
    )
    return (
        cross_join_days(rules.select("rule_id", "metric"), readings)
        .join(counts, ["rule_id", "run_date"], "left")
        .select(
            "rule_id",
            "run_date",
            *(
                when(is_known_metric, coalesce(name, lit(0))).alias(name)
                for name in ("checked", "violations")
            ),
            status.alias("status"),
        )
    )

"""Forecast the probability of a next-day alert for each zone."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from sensorlake.functions.clock import utc_date
from sensorlake.functions.metrics import HUMIDITY, TEMPERATURE, WIND
from sensorlake.functions.ratings import RATINGS, is_alert, has_rating
from sensorlake.models.features import feature_vector
from sensorlake.models.store import fit_and_save, load_model
from sensorlake.operators.days import calendar_window
from sensorlake.zones.weather import filter_zone_readings

HISTORY_DAYS = 14

# Typical weather values, imputed when a zone has no valid value for a metric on a given day.
_IMPUTATION_DEFAULTS = {TEMPERATURE: 75, HUMIDITY: 45, WIND: 10}
_FEATURES = (
    "int(alerted)",
    "sqrt(alert_share)",
    "raised_share",
    "recent_alert_days",
    "recent_raised_share",
    "ln(readings)",
    *(
        f"coalesce({metric.name}, {default})"
        for metric, default in _IMPUTATION_DEFAULTS.items()
    ),
)


def build_zone_day_features(readings: DataFrame) -> DataFrame:
    """Build `features` (no lookahead) per zone and date, labelled by alerted_next_day (null if that day has no rows)."""
    trailing_window = calendar_window("zone_id", "date", 1 - HISTORY_DAYS, 0)
    return (
        filter_zone_readings(readings)
        .groupBy("zone_id", utc_date().alias("date"))
        .agg(
            count("*").alias("readings"),
            (count_if(is_alert()) > 0).alias("alerted"),
            (count_if(is_alert()) / count("*")).alias("alert_share"),
            (count_if(has_rating(*RATINGS[1:])) / count("*")).alias("raised_share"),
            *(
                avg(metric.if_valid()).alias(metric.name)
                for metric in _IMPUTATION_DEFAULTS
            ),
        )
        .withColumns(
            {
                "recent_alert_days": expr("avg(int(alerted))").over(trailing_window),
                "recent_raised_share": avg("raised_share").over(trailing_window),
                "alerted_next_day": F.max("alerted").over(
                    calendar_window("zone_id", "date", 1, 1)
                ),
            }
        )
        .select("zone_id", "date", feature_vector(*_FEATURES), "alerted_next_day")
    )


def train(days: DataFrame, path: str) -> None:
    """Fit a logistic regression to the labelled rows from `build_zone_day_features` and save it."""
    examples = days.filter("alerted_next_day IS NOT NULL").selectExpr(
        "features", "int(alerted_next_day) AS label"
    )
    fit_and_save(
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4), examples, path
    )


def forecast(days: DataFrame, path: str) -> DataFrame:
    """Return the saved model's alert probability and the actual outcome for each row from `build_zone_day_features`."""
    model = load_model(LogisticRegressionModel, days.sparkSession, path)
    if model is None:
        scored = days.withColumn("probability", lit(0.5))
    else:
        scored = model.transform(days).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.select("zone_id", "date", "probability", "alerted_next_day")


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the accuracy, the Brier score and the Brier score of a constant base-rate forecast."""
    labelled = forecasts.selectExpr(
        "probability", "int(alerted_next_day) AS outcome"
    ).filter("outcome IS NOT NULL")
    return labelled.selectExpr(
        "count(*) AS forecasts",
        "avg(int(int(probability >= 0.5) = outcome)) AS accuracy",
        "avg(pow(probability - outcome, 2)) AS brier_score",
        "var_pop(outcome) AS base_rate_brier_score",
    )

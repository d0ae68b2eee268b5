"""Humidity imputation for failed probes, based on a reading's other values and its zone's climate."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, expr, grouping, lit, struct

from sensorlake.functions.clock import SECONDS_PER_DAY
from sensorlake.functions.metrics import HUMIDITY, SMOKE, TEMPERATURE, WIND, all_valid
from sensorlake.models.features import Feature, build_binned_examples, feature_vector
from sensorlake.models.store import fit_and_save, load_model
from sensorlake.schemas import DOUBLE, STRING, schema_of
from sensorlake.sources.scratch import ScratchFolder

_CLIMATE_SCHEMA = schema_of(
    zone_id=STRING, climate=schema_of(temperature=DOUBLE, humidity=DOUBLE)
)
_TIME_OF_DAY = (
    f"2 * pi() * pmod(unix_seconds(timestamp), {SECONDS_PER_DAY}) / {SECONDS_PER_DAY}"
)

# Features that may be invalid have a missing-value indicator, so the model can learn its own fill value.
_OWN_FEATURES = (
    Feature("temperature", "temperature_f", bin_width=8),
    Feature("wind", f"if({WIND.valid_sql}, wind_speed_mph, 0)", bin_width=12),
    Feature("no_wind", f"if({WIND.valid_sql}, 0, 1)", bin_width=1),
    Feature("smoke", f"if({SMOKE.valid_sql}, log1p(pm25_ugm3), 0)", bin_width=2),
    Feature("no_smoke", f"if({SMOKE.valid_sql}, 0, 1)", bin_width=1),
    Feature("time_sine", f"coalesce(sin({_TIME_OF_DAY}), 0)", bin_width=2),
    Feature("time_cosine", f"coalesce(cos({_TIME_OF_DAY}), 0)", bin_width=2),
)
_ZONE_FEATURES = ("climate.temperature", "climate.humidity")


def train(readings: DataFrame, path: str) -> None:
    """Compute zone climates and fit a linear regression from a single scan of the readings, and save both."""
    labelled = readings.filter(all_valid([TEMPERATURE, HUMIDITY]))
    label = avg(HUMIDITY.name).alias("label")
    with ScratchFolder(readings.sparkSession, "examples") as scratch:
        examples = scratch.store(
            build_binned_examples(labelled, _OWN_FEATURES, ["zone_id"], label)
        )
        _compute_zone_climates(examples).write.parquet(f"{path}/climate")
        features = feature_vector(
            *(feature.name for feature in _OWN_FEATURES), *_ZONE_FEATURES
        )
        estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4)
        fit_and_save(
            estimator,
            _with_climate(examples, path).select(features, "label", "weight"),
            path,
        )


def estimate(readings: DataFrame, path: str) -> DataFrame:
    """Return the readings with a valid temperature, adding observed_pct (the humidity, if valid) and estimated_pct."""
    valid_readings = readings.filter(TEMPERATURE.is_valid())
    model = load_model(LinearRegressionModel, readings.sparkSession, path)
    if model is None:
        scored = valid_readings.withColumn(
            "prediction", lit((HUMIDITY.low + HUMIDITY.high) / 2)
        )
    else:
        features = feature_vector(
            *(feature.sql for feature in _OWN_FEATURES), *_ZONE_FEATURES
        )
        scored = model.transform(
            _with_climate(valid_readings, path).select(*readings.columns, features)
        )
    return scored.select(
        *readings.columns,
        HUMIDITY.if_valid().alias("observed_pct"),
        expr(
            f"greatest({HUMIDITY.low}, least({HUMIDITY.high}, prediction)) AS estimated_pct"
        ),
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the RMSE against observed humidity, and the observations' count and standard deviation."""
    return estimates.selectExpr(
        "count(observed_pct) AS observations",
        "sqrt(avg(pow(estimated_pct - observed_pct, 2))) AS rmse",
        "stddev_pop(observed_pct) AS observed_stddev",
    )


def _compute_zone_climates(examples: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity per zone, plus network-wide means under a null zone_id."""
    climate = struct(
        expr("sum(weight * temperature) / sum(weight) AS temperature"),
        expr("sum(weight * label) / sum(weight) AS humidity"),
    )
    return (
        examples.rollup("zone_id")
        .agg(climate.alias("climate"), grouping("zone_id").alias("is_network"))
        .filter("is_network = 1 OR zone_id IS NOT NULL")
        .select(*_CLIMATE_SCHEMA.names)
    )


def _with_climate(df: DataFrame, path: str) -> DataFrame:
    """Add each row's zone climate. Zones not seen in training fall back to the network-wide climate."""
    climates = df.sparkSession.read.schema(_CLIMATE_SCHEMA).parquet(f"{path}/climate")
    network_climate = climates.filter("zone_id IS NULL").select("climate").scalar()
    return df.join(climates, "zone_id", "left").withColumn(
        "climate", coalesce("climate", network_climate)
    )

"""Ranking sensor days by how unusual they are, to catch faults that no rule names.

A hot day is no fault, so each day is first described relative to the sensor's peers. What is normal for those
signals is learnt per hardware model, and how they normally move together is learnt by PCA. The score is the
Mahalanobis distance under both: it rises with a single extreme signal as well as with an odd mix of mild ones.
"""

from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    grouping,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    var_samp,
    zip_with,
)

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import utc_date
from sensorlake.functions.geo import has_valid_coordinates
from sensorlake.functions.metrics import (
    BATTERY,
    METRICS,
    SMOKE,
    TEMPERATURE,
    WEATHER_METRICS,
    all_valid,
)
from sensorlake.models.store import fit_and_save, load_model
from sensorlake.operators.joins import join_null_safe
from sensorlake.operators.sequences import with_sum_before
from sensorlake.sources import storage
from sensorlake.sources.scratch import materialize

# A zone needs this many sensors on a day to serve as peers.
MIN_PEERS = 3
# Figures from fewer valid values than this vary more by chance, and their tolerance widens accordingly.
MIN_VALUES_PER_FULL_DAY = 24

# The signals, each with the least spread that counts as normal, which keeps a signal that hardly ever varies from
# drowning out the others. Levels, swings, peak and volume are relative to the peers; the last three stand alone.
_RELATIVE_SIGNALS = {
    "temperature_f_level": 0.5,
    "humidity_pct_level": 1.0,
    "wind_speed_mph_level": 0.5,
    "pm25_ugm3_level": 0.1,
    "temperature_f_swing": 0.05,
    "humidity_pct_swing": 0.05,
    "wind_speed_mph_swing": 0.05,
    "pm25_ugm3_swing": 0.1,
    "temperature_f_peak": 1.0,
    "readings_volume": 0.5,
}
SIGNALS = {
    **_RELATIVE_SIGNALS,
    "battery_drop": 1.0,
    "invalid_share": 0.1,
    "lost_position_share": 0.1,
}

_BASELINES_SCHEMA = "model string, quartiles array<array<double>>"
# The distance between the quartiles of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
# Deviations are cut to this for learning, so that the faults themselves don't become the norm.
_MAX_TRAINING_Z_SCORE = 4
_MIN_COMPONENT_VARIANCE = 0.2
_PERCENTILE_ACCURACY = 1000
# A date's sensors are ranked in blocks of similar score, so that no task sorts them all.
_RANKING_BLOCKS_PER_POINT = 64


def build_sensor_day_signals(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor and date, its hardware `model` and its `signals` in the order of `SIGNALS`; unknown ones are 0.

    A sensor without enough peers in its zone is held against the whole network, less its usual distance from that.
    """
    days = materialize(
        _aggregate_daily_signals(readings).join(
            sensors.select("sensor_id", "model"), "sensor_id", "left"
        )
    )
    medians = struct(
        *(
            percentile_approx(name, 0.5, _PERCENTILE_ACCURACY).alias(name)
            for name in _RELATIVE_SIGNALS
        )
    )
    network = days.groupBy("date").agg(medians.alias("network"))
    peers = (
        days.filter("zone IS NOT NULL")
        .groupBy("zone", "date")
        .agg(medians.alias("peers"), count("*").alias("peer_count"))
        .filter(col("peer_count") >= MIN_PEERS)
    )

    def signal(name: str) -> Column:
        if name not in _RELATIVE_SIGNALS:
            return col(name)
        from_peers, from_network = (
            col(name) - col(f"{others}.{name}") for others in ("peers", "network")
        )
        usual = percentile_approx(from_network, 0.5, _PERCENTILE_ACCURACY).over(
            Window.partitionBy("sensor_id")
        )
        subject, _, figure = name.rpartition("_")
        values = (
            lit(MIN_VALUES_PER_FULL_DAY)
            if figure == "volume"
            else col(f"{subject}_values") - int(figure != "level")
        )
        trust = sqrt(least(greatest(values, lit(0)) / MIN_VALUES_PER_FULL_DAY, lit(1)))
        return coalesce(from_peers, from_network - usual, lit(0)) * trust

    compared = join_null_safe(
        join_null_safe(days, network, ["date"]), peers, ["zone", "date"], "left"
    )
    return compared.select(
        "sensor_id", "date", "model", array(*map(signal, SIGNALS)).alias("signals")
    )


def train(signals: DataFrame, path: str) -> None:
    """Learn and save the norms of each hardware model, and the principal components of the deviations from them."""
    quartiles = [
        percentile_approx(get("signals", i), [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
        for i in range(len(SIGNALS))
    ]
    norms = signals.rollup("model").agg(
        array(*quartiles).alias("quartiles"), grouping("model").alias("is_fleet")
    )
    norms.filter("is_fleet = 1 OR model IS NOT NULL").drop("is_fleet").write.parquet(
        f"{path}/norms"
    )
    limited = expr(
        f"transform(deviations, z -> greatest(-{_MAX_TRAINING_Z_SCORE}, least({_MAX_TRAINING_Z_SCORE}, z)))"
    )
    learnt = materialize(
        _with_robust_z_scores(signals, path).select(limited.alias("limited"))
    )
    # The fitted model knows only each component's share of this.
    total_variance = sum(var_samp(get("limited", i)) for i in range(len(SIGNALS)))
    storage.write_text(
        signals.sparkSession,
        f"{path}/total_variance",
        repr(learnt.agg(total_variance).first()[0]),
    )
    examples = learnt.select(array_to_vector(col("limited")).alias("features"))
    # Covariances need more examples than there are signals.
    enough = signals.count() > len(SIGNALS)
    fit_and_save(
        PCA(k=len(SIGNALS), inputCol="features", outputCol="components"),
        examples.filter(lit(enough)),
        path,
    )


def score(signals: DataFrame, path: str) -> DataFrame:
    """Every sensor day with its fault_score, its `place` among its date's sensors, and the signal that is most off."""
    days = _with_robust_z_scores(signals, path)
    pca = load_model(PCAModel, signals.sparkSession, path)
    if pca is None:
        distance = _mahalanobis_distance(col("deviations"), [1.0] * len(SIGNALS))
    else:
        days = pca.transform(
            days.withColumn("features", array_to_vector(col("deviations")))
        )
        total = float(storage.read_text(signals.sparkSession, f"{path}/total_variance"))
        variances = [
            max(_MIN_COMPONENT_VARIANCE, float(share) * total)
            for share in pca.explainedVariance
        ]
        distance = _mahalanobis_distance(vector_to_array(col("components")), variances)
    by_size = expr(
        "transform(deviations, (z, i) -> named_struct('size', abs(z), 'signal', i, 'deviation', z))"
    )
    scored = materialize(
        days.select(
            "sensor_id",
            "date",
            "model",
            distance.alias("fault_score"),
            array_max(by_size).alias("top"),
        )
    ).withColumn("negated", -col("fault_score"))
    block = floor(col("negated") * _RANKING_BLOCKS_PER_POINT)
    return with_sum_before(
        scored, "date", ["negated", "sensor_id"], block, lit(1)
    ).select(
        "sensor_id",
        "date",
        "model",
        "fault_score",
        expr("sum_before + 1 AS place"),
        get(lit(list(SIGNALS)), col("top.signal")).alias("main_signal"),
        col("top.deviation").alias("main_deviation"),
    )


def _aggregate_daily_signals(readings: DataFrame) -> DataFrame:
    """Per sensor and date, the zone it reported from and every signal as an absolute figure."""
    figures = []
    for metric in WEATHER_METRICS:
        value = f"log1p({metric.name})" if metric is SMOKE else metric.name
        valid = f"FILTER (WHERE {metric.valid_sql})"
        figures.append(f"count(*) {valid} AS {metric.name}_values")
        figures.append(f"avg({value}) {valid} AS {metric.name}_level")
        figures.append(f"log1p(stddev_pop({value}) {valid}) AS {metric.name}_swing")
    temperature = TEMPERATURE.if_valid()
    peak = greatest(
        F.max(temperature) - avg(temperature), avg(temperature) - F.min(temperature)
    )
    first, last = (
        f"{end}_by(battery_pct, timestamp) FILTER (WHERE {BATTERY.valid_sql})"
        for end in ("min", "max")
    )
    has_fix = has_valid_coordinates() & expr("latitude != 0 OR longitude != 0")
    return (
        filter_sensor_readings(readings)
        .groupBy("sensor_id", utc_date().alias("date"))
        .agg(
            # Unlike text, a hash keeps this a hash aggregate, which needs no sort.
            expr("min(xxhash64(zone_id)) FILTER (WHERE zone_id IS NOT NULL) AS zone"),
            *map(expr, figures),
            peak.alias("temperature_f_peak"),
            log(count("*")).alias("readings_volume"),
            expr(f"greatest({first} - {last}, 0) AS battery_drop"),
            (1 - count_if(all_valid(METRICS)) / count("*")).alias("invalid_share"),
            (1 - count_if(has_fix) / count("*")).alias("lost_position_share"),
        )
    )


def _with_robust_z_scores(signals: DataFrame, path: str) -> DataFrame:
    """Add each signal's robust z-score. Unknown hardware gets the whole fleet's norms, stored under the null model."""
    norms = signals.sparkSession.read.schema(_BASELINES_SCHEMA).parquet(f"{path}/norms")
    fleet = norms.filter("model IS NULL").select("quartiles").scalar()
    spread = f"greatest((quartiles[i][2] - quartiles[i][0]) / {_STANDARD_NORMAL_IQR}, least_spreads[i])"
    deviations = (
        f"transform(signals, (signal, i) -> (signal - quartiles[i][1]) / {spread})"
    )
    return (
        signals.join(norms, "model", "left")
        .withColumns(
            {
                "quartiles": coalesce("quartiles", fleet),
                "least_spreads": lit(list(SIGNALS.values())),
            }
        )
        .selectExpr("sensor_id", "date", "model", f"{deviations} AS deviations")
    )


def _mahalanobis_distance(values: Column, variances: list[float]) -> Column:
    squares = zip_with(
        values, lit(variances), lambda value, variance: value * value / variance
    )
    return sqrt(aggregate(squares, lit(0.0), lambda total, square: total + square))

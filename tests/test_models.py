"""Tests that the models beat naive baselines on held-out days, avoid data leakage and detect injected faults."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from sensorlake.models import alert_forecast, humidity, queries
from sensorlake.sources.tables import read_table
from tests.builders import (
    DAY_2,
    DAY_3,
    make_dataframe,
    reading,
    sensor,
    values,
    write_data_folder,
)
from tests.compare import assert_same_rows

RISK_LEVELS = ["LOW", "MODERATE", "HIGH", "CRITICAL"]


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def test_classifier_halves_majority_class_baseline_error(spark, data_dir):
    predictions = queries.risk_level_classifier(spark, data_dir).toArrow().to_pandas()
    assert predictions.predicted_risk.isin(RISK_LEVELS).all()
    labelled = predictions[predictions.wildfire_risk.isin(RISK_LEVELS)]
    assert len(labelled) < len(predictions)
    baseline_error = 1 - labelled.wildfire_risk.value_counts(normalize=True).max()
    assert (
        labelled.predicted_risk != labelled.wildfire_risk
    ).mean() <= baseline_error / 2


def test_alert_forecast_meets_auc_threshold(spark, data_dir):
    rows = queries.zone_alert_forecast(spark, data_dir).collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    positives, negatives = (
        [row.probability for row in rows if row.alerted_next_day is label]
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.75


def test_forecast_features_do_not_leak_future_data(spark):
    past_rows = [reading(hours=0, wildfire_risk="HIGH"), reading(hours=24)]
    future_rows = [reading(hours=48, wildfire_risk="CRITICAL", temperature_f=120.0)]
    without_future, with_future = (
        alert_forecast.build_zone_day_features(make_dataframe(spark, rows))
        .where(col("date") == DAY_2)
        .first()
        for rows in (past_rows, past_rows + future_rows)
    )
    assert without_future.features == with_future.features
    assert (without_future.alerted_next_day, with_future.alerted_next_day) == (
        None,
        True,
    )


def test_humidity_estimates_beat_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    readings_df = read_table(spark, data_dir, "readings")
    is_holdout = col("run_date") >= queries.FIRST_SCORED_DAY
    humidity.train(readings_df.where(~is_holdout), str(tmp_path))
    estimates_df = humidity.estimate(readings_df.where(is_holdout), str(tmp_path))

    metrics = humidity.evaluate_estimates(estimates_df).first()
    assert metrics.rmse <= 0.85 * metrics.observed_stddev
    assert estimates_df.where(
        "estimated_pct IS NULL OR estimated_pct NOT BETWEEN 0 AND 100"
    ).isEmpty()
    masked_df = readings_df.where(is_holdout).withColumns(
        {"humidity_pct": lit(1.0), "wildfire_risk": lit("LOW")}
    )
    assert_same_rows(
        *(
            df.select("estimated_pct")
            for df in (estimates_df, humidity.estimate(masked_df, str(tmp_path)))
        )
    )


def test_microclimate_clusters_are_compact_and_converged(spark, data_dir):
    clusters = queries.microclimate_groups(spark, data_dir).toArrow().to_pandas()
    means = clusters.filter(like="avg_")
    z_scores = (means - means.mean()) / means.std(ddof=0)
    centroids = z_scores.groupby(clusters.group_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4]

    distances = pd.DataFrame(
        {
            group: ((z_scores - centroid) ** 2).sum(axis=1)
            for group, centroid in centroids.iterrows()
        }
    )
    assert (distances.idxmin(axis=1) == clusters.group_no).mean() >= 0.98
    within_cluster_sse = (
        (z_scores.to_numpy() - centroids.loc[clusters.group_no].to_numpy()) ** 2
    ).sum()
    assert within_cluster_sse <= (z_scores.to_numpy() ** 2).sum() / 2


def test_two_distinct_climates_form_two_clusters(spark, tmp_path):
    temperatures = {"A": 60.0, "B": 60.0, "C": 90.0}
    rows = [
        reading(sensor_id, hour, temperature_f=value)
        for sensor_id, value in temperatures.items()
        for hour in range(24)
    ]
    input_dir = write_data_folder(
        tmp_path, {"readings": [*rows, reading("too rare"), reading(None)]}
    )
    clusters = dict(
        values(
            queries.microclimate_groups(spark, str(input_dir)), "sensor_id", "group_no"
        )
    )
    assert clusters in ({"A": 1, "B": 1, "C": 2}, {"A": 2, "B": 2, "C": 1})


def test_injected_faults_rank_above_heat_wave(spark, tmp_path):
    rng = random.Random(9)
    sensor_ids = [f"S{i}" for i in range(30)]
    third_day_faults = {
        "S1": {"temperature_f": 70.0},
        "S2": {"humidity_pct": 85.0},
        "S3": {"wind_speed_mph": None},
    }

    def simulate_reading(sensor_id: str, hour: int) -> dict:
        daily_cycle = math.sin(hour * math.tau / 24)
        day = hour // 24
        weather = {
            "temperature_f": rng.gauss(70 + 12 * daily_cycle + 30 * (day == 1), 1),
            "humidity_pct": rng.gauss(40 - 10 * daily_cycle, 2),
            "wind_speed_mph": rng.uniform(2, 12),
            "pm25_ugm3": rng.uniform(5, 15),
        }
        fault = third_day_faults.get(sensor_id, {}) if day == 2 else {}
        return reading(
            sensor_id,
            hour,
            zone_id="lonely" if sensor_id == "S4" else "Z1",
            **weather | fault,
        )

    rows = [
        simulate_reading(sensor_id, hour)
        for sensor_id in sensor_ids
        for hour in range(4 * 24)
    ]
    extreme_values = {
        "temperature_f": 155.0,
        "humidity_pct": 99.0,
        "wind_speed_mph": 190.0,
    }
    failed_sensor_rows = [
        reading("S30", 72 + hour, **extreme_values) for hour in range(11)
    ]
    tables = {
        "readings": [
            *rows,
            *failed_sensor_rows,
            reading(None),
            reading(timestamp=None),
        ],
        "sensors": map(sensor, sensor_ids[1:]),
    }
    scores = queries.sensor_fault_scores(
        spark, str(write_data_folder(tmp_path, tables))
    ).collect()

    assert len(scores) == 30 * 4 + 1
    failed_sensor, *other_faults = sorted(scores, key=lambda row: -row.fault_score)[:4]
    assert (failed_sensor.sensor_id, failed_sensor.place) == ("S30", 1)
    assert [(row.date, row.place) for row in other_faults] == [
        (DAY_3, 1),
        (DAY_3, 2),
        (DAY_3, 3),
    ]
    assert {row.sensor_id: row.main_signal for row in other_faults} == {
        "S1": "temperature_f_swing",
        "S2": "humidity_pct_level",
        "S3": "invalid_share",
    }


@pytest.mark.parametrize(
    "query, expected_rows",
    [
        (queries.risk_level_classifier, 1),
        (queries.zone_alert_forecast, 1),
        (queries.humidity_imputation, 1),
        (queries.microclimate_groups, 0),
        (queries.sensor_fault_scores, 1),
    ],
)
def test_model_queries_run_without_training_history(
    spark, tmp_path, query, expected_rows
):
    input_dir = write_data_folder(tmp_path, {"readings": [reading(hours=10 * 24)]})
    assert len(query(spark, str(input_dir)).collect()) == expected_rows

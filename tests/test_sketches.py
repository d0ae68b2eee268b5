"""Test that sketch estimates stay within their error bounds on inputs that exceed sketch capacity."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.sketches import distributions, queries, reach
from tests.builders import DAY_1, DAY_2, write_data_folder

ROW_COUNT = 150_000


@pytest.fixture(scope="module")
def history() -> pd.DataFrame:
    """Generate readings with date gaps, zone skew, heavy tails, ties, drift on the last day and edge-case values."""
    rng = np.random.default_rng(1)
    day_offsets = rng.choice([0, 1, 2, 4, 9], ROW_COUNT)
    history_pdf = pd.DataFrame(
        {
            "run_date": [DAY_1 + timedelta(days=int(offset)) for offset in day_offsets],
            "sensor_id": rng.choice([None, "", *map(str, range(60_000))], ROW_COUNT),
            "zone_id": rng.choice(
                ["huge", "small", "tiny", None],
                ROW_COUNT,
                p=[0.9, 0.0899, 0.0001, 0.01],
            ),
            "temperature_f": rng.normal(70, 10, ROW_COUNT) + 8 * (day_offsets == 9),
            "humidity_pct": rng.choice([10.0, 50.0, np.nan], ROW_COUNT),
            "wind_speed_mph": rng.choice(
                [0.0, 0.0, 0.0, 3.5, 250.0, np.inf], ROW_COUNT
            ),
            "pm25_ugm3": rng.lognormal(2, 1.5, ROW_COUNT),
            "battery_pct": 90.0,
            "wildfire_risk": rng.choice(["LOW", "HIGH", "high", None], ROW_COUNT),
        }
    )
    history_pdf.loc[day_offsets == 0, "wildfire_risk"] = "LOW"
    return history_pdf


@pytest.fixture(scope="module")
def readings(spark, history):
    columns = {
        name: pa.array(history[name], from_pandas=name not in METRIC_NAMES)
        for name in history
    }
    return spark.createDataFrame(pa.table(columns))


def get_sorted_finite_values(series: pd.Series) -> np.ndarray:
    return np.sort(series[np.isfinite(series)])


def filter_lookback_window(
    history: pd.DataFrame, run_date, max_days_back: int, min_days_back: int
) -> pd.DataFrame:
    return history[
        history.run_date.between(
            run_date - timedelta(days=max_days_back),
            run_date - timedelta(days=min_days_back),
        )
    ]


def test_percentile_rank_error_is_within_one_percent(lake, history, readings):
    distributions.store_zone_sketches(lake, readings)
    estimates = distributions.estimate_zone_percentiles(lake).collect()
    assert len(estimates) == 4 * 3
    for row in estimates:
        exact = get_sorted_finite_values(
            history[
                (
                    history.zone_id == row.zone_id
                    if row.zone_id
                    else history.zone_id.notna()
                )
            ][row.metric]
        )
        assert row.value_count == len(exact)
        assert exact[0] <= row.p50 <= row.p95 <= row.p99 <= exact[-1]
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (exact <= estimate).mean() >= quantile - 0.01 and (
                exact < estimate
            ).mean() <= quantile + 0.01

    single_day_df = distributions.estimate_zone_percentiles(lake, [DAY_2]).where(
        "zone_id = 'huge' AND metric = 'pm25_ugm3'"
    )
    assert (
        single_day_df.first().value_count
        == ((history.run_date == DAY_2) & (history.zone_id == "huge")).sum()
    )


def test_distinct_sensor_estimates_are_within_five_percent(lake, history, readings):
    reach.store_reach_sketches(lake, readings)
    estimates = reach.estimate_trailing_reach(lake).collect()
    assert len(estimates) == 5
    for row in estimates:
        assert (
            row.week_days
            == filter_lookback_window(history, row.run_date, 6, 0).run_date.nunique()
        )
        for period, lookback_days in (("day", 0), ("week", 6)):
            window_pdf = filter_lookback_window(history, row.run_date, lookback_days, 0)
            assert row[f"{period}_sensors"] == pytest.approx(
                window_pdf.sensor_id.nunique(), rel=0.05
            )
            alerting_sensor_count = window_pdf[
                window_pdf.wildfire_risk == "HIGH"
            ].sensor_id.nunique()
            assert row[f"{period}_alerting"] == pytest.approx(
                alerting_sensor_count, rel=0.05
            )

    two_day_sensor_count = filter_lookback_window(
        history, DAY_2, 1, 0
    ).sensor_id.nunique()
    assert reach.estimate_reach(lake, [DAY_1, DAY_2]).first().sensors == pytest.approx(
        two_day_sensor_count, rel=0.05
    )


def test_drift_estimate_matches_exact_ks_distance_within_tolerance(history, readings):
    estimates = distributions.estimate_distribution_drift(readings).collect()
    assert len(estimates) == 4 * 5
    for row in estimates:
        current, baseline = (
            get_sorted_finite_values(
                filter_lookback_window(history, row.run_date, *bounds)[row.metric]
            )
            for bounds in ((0, 0), (7, 1))
        )
        points = np.concatenate([current, baseline])
        current_cdf, baseline_cdf = (
            np.searchsorted(sample, points, "right") / len(sample)
            for sample in (current, baseline)
        )
        assert (row.day_count, row.baseline_count) == (len(current), len(baseline))
        assert row.distance == pytest.approx(
            np.abs(current_cdf - baseline_cdf).max(), abs=0.02
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_zone_percentiles,
        queries.approx_sensor_reach,
        queries.approx_distribution_drift,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, query):
    assert query(spark, str(write_data_folder(tmp_path, {}))).collect() == []

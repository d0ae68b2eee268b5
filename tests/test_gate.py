"""Test cases for the 17 quality checks, each of which should fail only on the defect it targets."""

import math

import pytest

from sensorlake.quality.checks import Expectations
from tests.builders import at, make_clean_day, reading, values


def make_day_with_modified_reading(**overrides) -> list[dict]:
    first, *rest = make_clean_day()
    return [{**first, **overrides}, *rest]


# Each case pairs a day's readings with the checks expected to fail. For two hourly sensors, 38 to 57 rows are valid.
CASES = {
    "clean": (make_clean_day(), []),
    "fewest rows": (make_clean_day()[:38], []),
    "too few rows": (make_clean_day()[:37], [1]),
    "most rows": (make_clean_day(sensors="ABC")[:57], []),
    "too many rows": (make_clean_day(sensors="ABC")[:58], [2]),
    "no sensor": (make_day_with_modified_reading(sensor_id=None), [3]),
    "no zone": (make_day_with_modified_reading(zone_id=None), [4]),
    "no time": (make_day_with_modified_reading(timestamp=None), [5]),
    "no temperature": (make_day_with_modified_reading(temperature_f=None), [6]),
    "no humidity": (make_day_with_modified_reading(humidity_pct=None), [7]),
    "no wind": (make_day_with_modified_reading(wind_speed_mph=None), [8]),
    "no smoke": (make_day_with_modified_reading(pm25_ugm3=None), [9]),
    "no battery": (make_day_with_modified_reading(battery_pct=None), [10]),
    "optional nulls": (
        make_day_with_modified_reading(
            zone_name=None, latitude=None, longitude=None, wildfire_risk=None
        ),
        [],
    ),
    "too cold": (make_day_with_modified_reading(temperature_f=-60.01), [11]),
    "too hot": (make_day_with_modified_reading(temperature_f=160.01), [11]),
    "too humid": (make_day_with_modified_reading(humidity_pct=100.01), [12]),
    "too windy": (make_day_with_modified_reading(wind_speed_mph=200.01), [13]),
    "negative smoke": (make_day_with_modified_reading(pm25_ugm3=-0.01), [14]),
    "overcharged": (make_day_with_modified_reading(battery_pct=100.1), [15]),
    "range ends": (
        make_day_with_modified_reading(
            temperature_f=-60.0, humidity_pct=100.0, wind_speed_mph=200.0, pm25_ugm3=0.0
        ),
        [],
    ),
    "NaN temperature": (make_day_with_modified_reading(temperature_f=math.nan), [11]),
    "NaN smoke": (make_day_with_modified_reading(pm25_ugm3=math.nan), []),
    "repeated key": (make_day_with_modified_reading(timestamp=at(1)), [16]),
    "repeated null key": (make_clean_day() + [reading(None)] * 2, [3, 16]),
    "silent sensor": ([reading("A", half_hours / 2) for half_hours in range(48)], [17]),
    "no rows": ([], [1, 17]),
}


def test_default_row_count_bounds():
    assert (Expectations().min_rows, Expectations().max_rows) == (2764, 4147)


def test_interval_must_be_positive():
    with pytest.raises(ValueError):
        Expectations(interval_seconds=0)

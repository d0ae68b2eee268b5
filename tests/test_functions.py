"""Tests for the parsing, rounding, time and distance functions against hand-calculated or exact decimal results.

The malformed input strings are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.functions import clock, parsing
from sensorlake.functions.geo import distance_km
from sensorlake.functions.ratings import is_alert
from sensorlake.functions.rounding import rounded_mean
from tests.builders import DAY_1, DEGREES_PER_KM, at, settings, values


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def evaluate(spark, expression, inputs, column="text") -> dict:
    result = (
        spark.createDataFrame(pa.table({column: list(inputs)}))
        .select(column, expression.alias("result"))
        .toArrow()
    )
    return dict(zip(result[column].to_pylist(), result["result"].to_pylist()))


def test_parse_timestamp_applies_offsets_and_defaults_to_utc(either_mode):
    expected = {
        "2025-09-01": at(0),
        "2025-09-01T06:30": at(6.5),
        "2025-09-01 06:30:00": at(6.5),
        "2025-09-01T06:30:00Z": at(6.5),
        "2025-09-01T06:30+05:30": at(1),
        "2025-09-01T23:00:00-07:00": at(30),
        "2025-09-01T00:00:00.25+00:00": at(0, milliseconds=250),
    }
    assert evaluate(either_mode, parsing.parse_timestamp("text"), expected) == expected


def test_parse_timestamp_returns_null_for_invalid_iso_strings(either_mode):
    invalid = [
        "",
        "now",
        "2025",
        "2025-9-1",
        "09/01/2025",
        "2025-02-30",
        "2025-09-01T25:00:00",
        "2025-09-01Tx",
        None,
    ]
    assert evaluate(
        either_mode, parsing.parse_timestamp("text"), invalid
    ) == dict.fromkeys(invalid)


def test_parse_date_prefix_ignores_trailing_text(either_mode):
    expected = {
        "2025-09-01T23:00:00-07:00": DAY_1,
        "2025-09-01Tx": DAY_1,
        "2025-02-30": None,
        " 2025-09-01": None,
    }
    assert (
        evaluate(either_mode, parsing.parse_date_prefix("text"), expected) == expected
    )


def test_decimal_strings_round_half_away_from_zero(either_mode):
    expected = {
        "1.005": 1.01,
        "-1.005": -1.01,
        " 2.675 ": 2.68,
        "12e-1": 1.2,
        "1e300": 1e300,
        "-inf": -math.inf,
    }
    expected |= dict.fromkeys(["", "n/a", "4,5", "1d", "0x10", "1 2", None])
    actual = evaluate(either_mode, parsing.parse_rounded("text", 2), [*expected, "NaN"])
    assert math.isnan(actual.pop("NaN"))
    assert actual == expected


def test_is_alert_matches_only_exact_high_and_critical(spark):
    expected = {
        "HIGH": True,
        "CRITICAL": True,
        "MODERATE": False,
        "high": False,
        "HIGH ": False,
        "": False,
        None: None,
    }
    assert evaluate(spark, is_alert(), expected, "wildfire_risk") == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_rounded_mean_matches_decimal_arithmetic_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(3)
    groups = [
        [
            Decimal(rng.randrange(-6000, 16000)) / 100
            for _ in range(rng.choice([2, 4, 10]))
        ]
        for _ in range(2000)
    ]
    table = pa.Table.from_pylist(
        [
            {"key": key, "value": float(v)}
            for key, group in enumerate(groups)
            for v in group
        ]
    )
    repartitioned_df = spark.createDataFrame(table).repartition(partitions)
    means_df = repartitioned_df.groupBy("key").agg(
        rounded_mean("value", 2).alias("mean")
    )
    expected = [
        float((sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group in groups
    ]
    assert values(means_df, "key", "mean") == list(enumerate(expected))


def test_utc_date_rolls_over_at_midnight_including_before_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    expected = {
        at(0): DAY_1,
        at(24, microseconds=-1): DAY_1,
        before_epoch: date(1969, 12, 31),
    }
    assert evaluate(spark, clock.utc_date(), expected, "timestamp") == expected


def test_delivery_deadline_is_1am_next_day(spark):
    assert evaluate(spark, clock.delivery_deadline("day"), [DAY_1], "day") == {
        DAY_1: at(25)
    }


def test_distance_uses_shortest_path_across_antimeridian(spark):
    distance = distance_km("0", "179.5", "0", "-179.5")
    assert spark.range(1).select(F.round(distance * DEGREES_PER_KM, 9)).first()[0] == 1

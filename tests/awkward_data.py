"""Small edge-case dataset: skewed keys, ties, boundary values, polar coordinates, dense clusters and malformed text.

All of the data is synthetic, including the corrupted documents and error pages.
"""

import json
import math
import random
from datetime import date, timedelta

from tests.builders import (
    DEGREES_PER_KM,
    at,
    delivery,
    document,
    element,
    reading,
    sensor,
)

_ZONES = ["Z1", "Z1", "Z1", "Z2", "z2", "", "Zoné \U0001f332", "Zoné \uffee", None]
_RISK_LEVELS = [
    "LOW",
    "MODERATE",
    "HIGH",
    "HIGH",
    "CRITICAL",
    "high",
    "CRITICAL ",
    "",
    None,
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -60.0,
    100.0,
    160.0,
    200.0,
    160.01,
    -0.01,
    20.125,
    1e6,
]
_EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (None, 1.0),
    (-0.01, 0.0),
    (90.0, -180.0),
    (math.nan, 2.0),
]
_METRIC_BASELINES = {
    "temperature_f": 70,
    "humidity_pct": 40,
    "wind_speed_mph": 20,
    "pm25_ugm3": 25,
    "battery_pct": 60,
}
_NUMERIC_STRINGS = [
    *[
        "1.005",
        "-1.005",
        " 2.675 ",
        "+7",
        "1.",
        ".5",
        "12e-1",
        "1E2",
        "-0.001",
        "0.05",
        "1e20",
    ],
    *[
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "",
        " ",
        "n/a",
        "4,5",
        "1d",
        "0x10",
        "1_0",
        "1 2",
        "--",
        None,
    ],
]
_TIMESTAMP_TEMPLATES = [
    *[
        "{day}",
        "{day}T{hour}:00",
        "{day} {hour}:00:00",
        "{day}T{hour}:30+05:30",
        "{day}T{hour}:00:00.000Z",
    ],
    *[
        "{day}T23:30:00-07:00",
        "{day}T00:10:00+05:30",
        "{day}T{hour}:00:00.250731+00:00",
    ],
    *["{day}Tnosync", "{day}T25:00:00Z"],
    *[
        "{day}T{hour}:00:00 PST",
        "{day}1",
        "2025-02-30T10:00:00Z",
        "2025-9-1T01:00:00Z",
        "2025",
        "now",
        "",
        None,
    ],
]
_MALFORMED_PAYLOADS = [
    *[
        "",
        " ",
        "null",
        "[]",
        '[{"readings": [{}]}]',
        "<html>busy</html>",
        '{"readings": [{"sensor_id": "S1"}',
    ],
    *[
        '{"readings": []} and more',
        '{"readings": []}{"readings": []}',
        "{'readings': []}",
        "{}",
        '{"readings": null}',
    ],
    *[
        '{"readings": {"sensor_id": "S1"}, "reading_count": 1}',
        '{"readings": "[1]", "reading_count": "1"}',
    ],
    *[
        '{"Readings": [{}]}',
        '{"readings": [], "reading_count": 0.0, "sensor_count": -3, "interval_seconds": "7"}',
    ],
]


def _sensors(rng: random.Random) -> list[dict]:
    chain = [sensor(f"S{i}", 1.9 * i) for i in range(12)]
    colocated = [
        sensor(sensor_id, 3.0)
        for sensor_id in ("", "s1", "S1 ", "É", "\U0001f525", "\uffee")
    ]
    dense_cluster = [
        sensor(f"C{i}", rng.uniform(-1.5, 1.5), longitude=-110 + rng.uniform(0, 0.02))
        for i in range(20)
    ]
    coords = [
        (89.995, 0),
        (89.995, 180),
        (90, 5),
        (-90, 0),
        (85, 179.99),
        (10, 179.995),
        (10, -179.995),
        (10, 180),
    ]
    coords += [
        (0, 0),
        (DEGREES_PER_KM, -DEGREES_PER_KM),
        (None, 3),
        (91, 0),
        (5, 181),
        (math.nan, 0),
    ]
    remote = [
        sensor(f"R{i}", latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(coords)
    ]
    field_choices = {
        "zone_id": _ZONES,
        "feed_id": ["north", "north", "south", "quiet"],
        "model": ["mast", "pole", None],
    }
    rows = chain + colocated + dense_cluster + remote
    return [
        row | {field: rng.choice(choices) for field, choices in field_choices.items()}
        for row in rows
    ]


def _generate_clean_day_overrides(
    rng: random.Random, sensor_ids: list[str], start_hour: int
) -> list[dict]:
    """Generate row overrides for one day of readings that passes the quality gate."""
    return [
        {
            "sensor_id": sensor_id,
            "hours": start_hour + hour,
            "zone_id": f"Z{i % 3}",
            "wildfire_risk": rng.choice(_RISK_LEVELS + ["LOW"] * 20),
            **{
                metric: round(rng.uniform(0.5, 1.5) * baseline, 2)
                for metric, baseline in _METRIC_BASELINES.items()
            },
            **(
                {"temperature_f": 55.5, "battery_pct": 80 - hour / 10}
                if i % 7 == 2
                else {}
            ),
        }
        for i, sensor_id in enumerate(sensor_ids)
        for hour in range(24)
    ]


def _generate_dirty_reading(rng: random.Random, sensor_ids: list[str]) -> dict:
    hours = rng.choice(
        [rng.randrange(0, 48), rng.randrange(96, 240), rng.uniform(96, 240)]
    )
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    row = reading(
        rng.choice(
            ["S1", rng.choice(sensor_ids), rng.choice(sensor_ids + ["unlisted", None])]
        ),
        hours,
        timestamp=rng.choice([at(hours) + jitter] * 30 + [at(hours - 30), None]),
        zone_id=rng.choice(_ZONES),
        zone_name=rng.choice(["Larch Hollow", 'Quote " and\nbreak', None]),
        wildfire_risk=rng.choice(_RISK_LEVELS),
        ingested_at=at(hours + rng.randrange(2)),
    )
    for metric, baseline in _METRIC_BASELINES.items():
        is_edge_case = rng.random() < 0.08
        row[metric] = (
            rng.choice(_EDGE_CASE_VALUES)
            if is_edge_case
            else round(rng.gauss(baseline, 9), rng.choice([0, 1, 2, 3]))
        )
    if rng.random() < 0.2:
        row["latitude"], row["longitude"] = rng.choice(_EDGE_CASE_COORDINATES)
    return row


def _generate_dirty_string_fields(rng: random.Random, day: date) -> dict:
    event_date = day + timedelta(days=rng.choice([0] * 8 + [-1, -3, 1]))
    template = rng.choice(_TIMESTAMP_TEMPLATES + ["{day}T{hour}:00:00+00:00"] * 20)
    return {
        "timestamp": template
        and template.format(day=event_date, hour=f"{rng.randrange(24):02d}"),
        "zone_id": rng.choice(_ZONES),
        "zone_name": rng.choice(['Back\\slash "and"\r\nbreak', "Zoné", None]),
        "wildfire_risk": rng.choice(_RISK_LEVELS),
        **{
            metric: rng.choice(_NUMERIC_STRINGS)
            for metric in _METRIC_BASELINES
            if rng.random() < 0.2
        },
    }


def _generate_bronze_files(rng: random.Random, sensor_ids: list[str]) -> list[dict]:
    def make_dirty_elements(day: date) -> list:
        rows = [
            element(
                rng.choice(["S1", "S2", None]),
                **_generate_dirty_string_fields(rng, day),
            )
            for _ in range(80)
        ]
        timestamp = f"{day}T05:00:00Z"
        edge_case = element(
            timestamp=timestamp,
            temperature_f=math.nan,
            pm25_ugm3=math.inf,
            latitude=" 1.5",
            battery_pct=True,
        )
        return (
            rows
            + rows[:5]
            + [
                edge_case,
                {},
                {
                    "timestamp": timestamp,
                    "Zone_ID": "Z9",
                    "extra": {"deep": [1]},
                    "tags": [],
                },
            ]
        )

    days = [date(2025, 9, day_of_month) for day_of_month in (1, 3, 20)]
    file_times = ("000000", "060000", "070000")
    files = [
        document(make_dirty_elements(day), day, clock=file_time)
        for day in days
        for file_time in file_times
    ]
    files.append(
        document(
            make_dirty_elements(days[0]) + [None, 7, "text", [1]],
            days[0],
            "south",
            landed_at=at(25),
        )
    )
    multiline_json = json.dumps({"readings": make_dirty_elements(days[1])}, indent=2)
    files.append(document(multiline_json, days[1], "south", landed_at=at(99.9)))
    for i, body in enumerate(_MALFORMED_PAYLOADS):
        files.append(document([element(hours=1)], feed_id=f"broken-{i}"))
        files.append(document(body, feed_id=f"broken-{i}", clock="120000"))
    for hours in (24, 20 * 24):
        files.append(
            document(
                [
                    element(**row)
                    for row in _generate_clean_day_overrides(rng, sensor_ids, hours)
                ],
                at(hours).date(),
            )
        )
    return files


def _generate_feed_readings(rng: random.Random, sensor_ids: list[str]) -> list[dict]:
    day = date(2025, 9, 6)
    dirty_rows = [
        {
            "sensor_id": rng.choice(["S1", "S2", "", None]),
            "hours": 120 + rng.uniform(0, 23.9),
            **_generate_dirty_string_fields(rng, day),
        }
        for _ in range(500)
    ]
    rows = (
        dirty_rows
        + dirty_rows[:60]
        + _generate_clean_day_overrides(rng, sensor_ids, 11 * 24)
    )
    seq_nos = rng.sample(range(-1000, 1_000_000), len(rows))
    feed_ids = ["north", "north", "South 2+"]
    return [
        delivery(seq_no, **row, feed_id=rng.choice(feed_ids))
        for seq_no, row in zip(seq_nos, rows)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sensors = _sensors(rng)
    sensor_ids = [row["sensor_id"] for row in sensors]
    dirty_rows = [_generate_dirty_reading(rng, sensor_ids) for _ in range(3000)]
    clean_rows = [
        reading(**row)
        for hours in (-96, -72, -48, 48)
        for row in _generate_clean_day_overrides(rng, sensor_ids, hours)
    ]
    readings = dirty_rows + dirty_rows[:200] + [dirty_rows[0]] * 300 + clean_rows
    rng.shuffle(readings)
    bounds = [
        (20.0, 80.0),
        (None, 75.0),
        (30.0, None),
        (None, None),
        (80.0, 20.0),
        (math.nan, None),
    ]
    zones = (None, None, "Z1", "", "Z9")
    rules = [
        (metric, zone, *rng.choice(bounds))
        for metric in [*_METRIC_BASELINES, "Ozone"]
        for zone in zones
    ]
    execution_dates = ["2025-09-01", "2025-09-03T23:00:00-07:00", "2025-09-04 01:00"]
    execution_dates += ["2025-09-31", "2025-09-01T25:00", "soon", None]
    jobs = ("transform", "quality_check", "zone_mart", "sensor_mart", "mart")
    requests = [
        (job, execution_date) for job in jobs for execution_date in execution_dates
    ]
    return {
        "sensors": sensors,
        "readings": readings,
        "bronze_files": _generate_bronze_files(rng, sensor_ids),
        "feed_readings": _generate_feed_readings(rng, sensor_ids),
        "quality_rules": [
            dict(
                rule_id=rule_id,
                metric=metric,
                zone_id=zone,
                min_value=min_value,
                max_value=max_value,
            )
            for rule_id, (metric, zone, min_value, max_value) in enumerate(rules)
        ],
        "run_requests": [
            dict(
                request_id=request_id,
                job=job,
                execution_date=execution_date,
                requested_at=at(),
            )
            for request_id, (job, execution_date) in enumerate(requests + requests[:3])
        ],
    }

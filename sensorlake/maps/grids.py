"""Map layers: rating counts per grid cell, and smoke levels interpolated between sensors."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, explode, expr, lit

from sensorlake.fleet.series import filter_sensor_readings
from sensorlake.functions.clock import utc_date
from sensorlake.functions.geo import EARTH_RADIUS_KM, distance_km, has_valid_coordinates
from sensorlake.functions.metrics import SMOKE
from sensorlake.functions.ratings import RATINGS, has_rating

# Closer to the poles, even a small radius would span too many grid columns.
MAX_SURFACE_LATITUDE = 85
# Distances from a sensor to a grid point are clamped to this minimum when computing weights.
MIN_DISTANCE_KM = 0.1


def aggregate_risk_by_cell(
    readings: DataFrame, zoom_levels: Sequence[int] = (2, 8, 32)
) -> DataFrame:
    """Count sensors and ratings per day and cell at each zoom level (cells per degree), which must divide the finest.

    Readings are aggregated once on the finest grid, then rolled up to the coarser ones.
    """
    max_zoom = max(zoom_levels)
    if any(max_zoom % level for level in zoom_levels):
        raise ValueError(f"every zoom level must divide {max_zoom}")
    counts = {
        f"{rating.lower()}_count": count_if(has_rating(rating)) for rating in RATINGS
    }
    counts["other_count"] = F.count("*") - count_if(has_rating(*RATINGS))
    return (
        readings.filter(
            has_valid_coordinates()
            & expr("timestamp IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)")
        )
        .groupBy(
            utc_date().alias("date"),
            expr(f"floor(latitude * {max_zoom}) AS y"),
            expr(f"floor(longitude * {max_zoom}) AS x"),
            "sensor_id",
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            "date",
            "cells_per_degree",
            *(
                expr(
                    f"int(floor({axis} * cells_per_degree / {max_zoom})) AS cell_{axis}"
                )
                for axis in "yx"
            ),
        )
        .agg(
            count_distinct("sensor_id").alias("sensor_count"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def smoke_surface(
    readings: DataFrame,
    sensors: DataFrame,
    points_per_degree: int = 64,
    radius_km: float = 3.0,
) -> DataFrame:
    """Interpolate daily smoke at grid points within `radius_km` of a sensor, weighting by inverse squared distance.

    Each sensor location is exploded into its few nearby grid points and then aggregated, avoiding a join with the grid.
    """
    daily_levels = (
        filter_sensor_readings(readings)
        .filter(SMOKE.is_valid())
        .groupBy("sensor_id", utc_date().alias("date"))
        .agg(avg(SMOKE.name).alias("level"))
    )
    locations = sensors.filter(has_valid_coordinates(MAX_SURFACE_LATITUDE)).select(
        "sensor_id", "latitude", "longitude"
    )
    weights = _grid_points_within_radius(
        locations, points_per_degree, radius_km
    ).selectExpr(
        "sensor_id",
        "grid_y",
        "grid_x",
        f"pow(greatest(distance_km, {MIN_DISTANCE_KM}d), -2) AS weight",
    )
    # Clamping to the observed range only corrects floating-point rounding errors.
    estimate = (
        "greatest(min(level), least(max(level), sum(weight * level) / sum(weight)))"
    )
    return (
        daily_levels.join(weights, "sensor_id")
        .groupBy("date", "grid_y", "grid_x")
        .agg(F.count("*").alias("sensor_count"), expr(f"{estimate} AS pm25_estimate"))
    )


def _grid_points_within_radius(
    locations: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    angular_radius = radius_km / EARTH_RADIUS_KM
    half_height = f"{math.degrees(angular_radius)!r}d"
    half_width = (
        f"degrees(asin({math.sin(angular_radius)!r}d / cos(radians(latitude))))"
    )

    def explode_axis(centre: str, half_span: str) -> str:
        return f"explode(sequence(floor(({centre} - {half_span}) * {points_per_degree}), ceil(({centre} + {half_span}) * {points_per_degree})))"

    return (
        locations.selectExpr("*", f"{explode_axis('latitude', half_height)} AS y")
        .selectExpr("*", f"{explode_axis('longitude', half_width)} AS x")
        .withColumn(
            "distance_km",
            distance_km(
                "latitude",
                "longitude",
                f"y / {points_per_degree}",
                f"x / {points_per_degree}",
            ),
        )
        .filter(col("distance_km") <= radius_km)
        .selectExpr(
            "*",
            "int(y) AS grid_y",
            f"int(pmod(x + {180 * points_per_degree}, {360 * points_per_degree}) - {180 * points_per_degree}) AS grid_x",
        )
    )

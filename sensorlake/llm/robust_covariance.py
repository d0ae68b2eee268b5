"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using only DataFrame functions.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic
initialisations. Models are stored as DataFrame rows with their Cholesky factor as columns, so no group or matrix is
ever collected into a single task or to the client.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, least, lit, row_number

from sensorlake.operators.joins import fits_broadcast
from sensorlake.sources.scratch import ScratchFolder

_SHELLS_PER_DOUBLING = 16


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


class RobustCovariance:
    """Per-`cohort` MCD estimator over numeric `columns` that treats `support_fraction` of the points as inliers.

    `ridge` is added to every variance so that the matrix stays invertible when a column is constant among the
    inliers. Scale the columns so that a difference of sqrt(ridge) is negligible.
    """

    def __init__(
        self, columns: Sequence[str], support_fraction: float = 0.7, ridge: float = 1.0
    ):
        if not 0.5 <= support_fraction < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        self._columns = list(columns)
        self._support = support_fraction
        self._ridge = ridge
        self._axes = range(len(columns))
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        # Consistency correction: the central points of a normal sample underestimate its covariance by a known factor.
        cutoff = chi_square_quantile(support_fraction, len(columns))
        self._consistency = support_fraction / _chi_square_cdf(cutoff, len(columns) + 2)

    def fit(
        self, points: DataFrame, scratch: ScratchFolder, tolerance: float = 0.01
    ) -> DataFrame:
        """Fit one model per cohort, making one pass over all points per step until no determinant decreases."""
        models = scratch.store(self._starts(points))
        maybe_broadcast = broadcast if fits_broadcast(models) else lambda df: df
        while True:
            scored_points = self.with_distance(
                points, maybe_broadcast(models.filter("improving"))
            )
            updated_models = self._factorised(self._inner_moments(scored_points))
            updated_models = updated_models.withColumn(
                "improving", col("log_det") < col("last_log_det") - tolerance
            )
            models = scratch.store(
                updated_models.select(models.columns).union(
                    models.filter("NOT improving")
                )
            )
            if models.filter("improving").isEmpty():
                break
        rank = row_number().over(
            Window.partitionBy("cohort").orderBy(F.round("log_det", 9), "start")
        )
        return scratch.store(
            models.withColumn("rank", rank).filter("rank = 1").drop("rank", "improving")
        )

    def with_distance(
        self, points: DataFrame, models: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join points to their cohort's models and add the Mahalanobis `squared_distance` for each model."""
        joined = points.join(models, "cohort", how)
        for i, column in enumerate(self._columns):
            substitution_terms = "".join(f" - factor_{i}_{j} * z_{j}" for j in range(i))
            joined = joined.selectExpr(
                "*",
                f"({column} - centre_{i}{substitution_terms}) / factor_{i}_{i} AS z_{i}",
            )
        return joined.selectExpr(
            "*",
            " + ".join(f"z_{i} * z_{i}" for i in self._axes) + " AS squared_distance",
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build initial identity-covariance models centred on each cohort's median and mean.

        Rounding limits the number of distinct values that the median aggregate holds in memory.
        """
        resolution = math.sqrt(self._ridge) / 4
        medians = ", ".join(
            f"median(rint({column} / {resolution}D)) * {resolution}D"
            for column in self._columns
        )
        means = ", ".join(f"avg({column})" for column in self._columns)
        centres = points.groupBy("cohort").agg(
            expr(f"array(array({medians}), array({means})) AS centres")
        )
        return centres.selectExpr(
            "cohort", "posexplode(centres) AS (start, centre)"
        ).selectExpr(
            "cohort",
            "start",
            *(f"centre[{i}] AS centre_{i}" for i in self._axes),
            *(f"{int(i == j)}D AS factor_{i}_{j}" for i, j in self._cells),
            "double('Infinity') AS log_det",
            "true AS improving",
        )

    def _inner_moments(self, scored_points: DataFrame) -> DataFrame:
        """Compute the first and second moments of the points nearest to each model, without sorting any cohort.

        Points are aggregated into narrow distance bins (`shell`). Bins are included in order of distance until the
        support fraction is reached, with the last bin weighted fractionally.
        """
        terms = {f"centre_{i}": column for i, column in enumerate(self._columns)}
        terms |= {
            f"product_{i}_{j}": f"{self._columns[i]} * {self._columns[j]}"
            for i, j in self._cells
        }
        model_keys = ["cohort", "start", "last_log_det"]
        distance_bin = expr(
            f"floor(log2(1 + squared_distance) * {_SHELLS_PER_DOUBLING}) AS shell"
        )
        bin_totals = (
            scored_points.withColumnRenamed("log_det", "last_log_det")
            .groupBy(*model_keys, distance_bin)
            .agg(
                count("*").alias("n"),
                *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
            )
        )
        model_window = Window.partitionBy(*model_keys)
        remaining_support = (
            self._support * F.sum("n").over(model_window)
            - F.sum("n").over(model_window.orderBy("shell"))
            + col("n")
        )
        weighted_bins = bin_totals.withColumn(
            "weight", least(lit(1.0), remaining_support / col("n"))
        ).filter("weight > 0")
        means = (
            expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in terms
        )
        return weighted_bins.groupBy(*model_keys).agg(*means)

    def _factorised(self, moments: DataFrame) -> DataFrame:
        for i, j in self._cells:
            covariance = (
                f"{self._consistency}D * (product_{i}_{j} - centre_{i} * centre_{j})"
            )
            residual = covariance + "".join(
                f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
            )
            entry = (
                f"sqrt({self._ridge}D + {residual})"
                if i == j
                else f"({residual}) / factor_{j}_{j}"
            )
            moments = moments.selectExpr("*", f"{entry} AS factor_{i}_{j}")
        return moments.selectExpr(
            "*",
            " + ".join(f"2 * ln(factor_{i}_{i})" for i in self._axes) + " AS log_det",
        )

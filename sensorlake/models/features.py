"""Helpers for building MLlib feature vectors and binning historical readings into weighted training examples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, floor


@dataclass(frozen=True)
class Feature:
    """A feature defined by a non-null SQL expression over a reading, binned by `bin_width` for training."""

    name: str
    sql: str
    bin_width: float


def feature_vector(*expressions: str) -> Column:
    """Build the MLlib `features` vector column from non-null SQL expressions."""
    values = expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")
    # Set the vector size in the metadata; otherwise MLlib runs a job to infer it.
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(expressions)}}
    )


def build_binned_examples(
    readings: DataFrame,
    features: Sequence[Feature],
    group_cols: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate readings by group and feature bins into examples with mean features and the row count as `weight`.

    This uses every reading in a single scan, and gives the optimizer a much smaller table to iterate over.
    """
    bins = [
        floor(expr(feature.sql) / feature.bin_width).alias(f"{feature.name}_bin")
        for feature in features
    ]
    means = [avg(expr(feature.sql)).alias(feature.name) for feature in features]
    examples = readings.groupBy(*group_cols, *bins).agg(
        count("*").alias("weight"), *means, *aggregates
    )
    return examples.drop(*(f"{feature.name}_bin" for feature in features))

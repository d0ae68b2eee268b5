"""Toxicity severity scoring using ordinal regression on bag-of-words features."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    get,
    lit,
    log,
    map_from_arrays,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from sensorlake.llm.arrays import sizes_to_offsets
from sensorlake.llm.corpus import select_texts, workspace
from sensorlake.llm.ordinal import fit_cumulative_link
from sensorlake.operators.joins import broadcast_if_small

# G-test critical value at p = 0.001 with one degree of freedom (two grades).
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending `grades`, the `thresholds` between them, and term `weights` shared by all thresholds."""

    grades: list[int]
    thresholds: list[float]
    weights: dict[str, float]


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(F.lower(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _string_array_literal(values: list[str]) -> Column:
    return (
        split(lit(" ".join(values)), " ") if values else array().cast("array<string>")
    )


def _select_informative_terms(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> dict[str, float]:
    """Return the terms most strongly associated with the grade, mapped to their G statistics."""
    total = sum(grade_counts.values())
    doc_freq_by_grade = [count_if(col("grade") == grade) for grade in grade_counts]
    doc_freq = count("*")

    def g_component(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = sum(
        g_component(observed, doc_freq * (size / total))
        + g_component(size - observed, (total - doc_freq) * (size / total))
        for observed, size in zip(doc_freq_by_grade, grade_counts.values())
    )
    terms = examples.select("grade", explode("terms").alias("term"))
    term_scores = terms.groupBy("term").agg(F.round(g_statistic, 6).alias("evidence"))
    return dict(
        term_scores.filter(col("evidence") >= MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .take(max_features)
    )


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 1_000,
    ridge: float = 1.0,
) -> SeverityModel:
    """Fit a model to documents (doc_id, text) and labels (doc_id, grade), where higher integer grades are more severe.

    Samples at most `max_examples` labelled documents by id hash. Spark selects the `max_features` most informative
    terms and aggregates the examples into distinct feature patterns; only those are collected to the driver for
    fitting. The `ridge` penalty decreases as a term's G statistic grows, which suppresses the weights of terms that
    appear in a few toxic texts by chance.

    Labels with a null id or grade, or no matching document, are ignored. Duplicate ids are reduced to their highest
    grade and a single text. With only one grade the model always predicts it; with none it predicts 0.
    """
    texts = select_texts(documents)
    labels_by_doc = (
        labels.select("doc_id", col("grade").cast("int")).dropna().groupBy("doc_id")
    )
    max_grades = labels_by_doc.agg(F.max("grade").alias("grade")).join(
        texts, "doc_id", "left_semi"
    )
    with workspace(documents.sparkSession, "severity") as work:
        sampled_labels = work.store(
            max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        grade_counts = dict(sorted(sampled_labels.groupBy("grade").count().collect()))
        if len(grade_counts) < 2:
            return SeverityModel(list(grade_counts) or [0], [], {})
        sampled_texts = texts.join(broadcast_if_small(sampled_labels), "doc_id")
        deduplicated = sampled_texts.groupBy("doc_id", "grade").agg(
            F.max("text").alias("text")
        )
        examples = work.store(
            deduplicated.select(
                "grade", array_distinct(_extract_terms(col("text"))).alias("terms")
            )
        )
        g_statistics = _select_informative_terms(examples, grade_counts, max_features)
        vocabulary = _string_array_literal(list(g_statistics))
        feature_indices = transform(
            array_intersect("terms", vocabulary),
            lambda term: (array_position(vocabulary, term) - 1).cast("int"),
        )
        patterns = examples.groupBy(
            "grade", sort_array(feature_indices).alias("features")
        ).count()
        table = patterns.orderBy("grade", "features").toArrow()
    features = table["features"].combine_chunks()
    weights, thresholds = fit_cumulative_link(
        features.flatten().to_numpy(),
        sizes_to_offsets(features.value_lengths().to_numpy()),
        np.searchsorted(list(grade_counts), table["grade"].to_numpy()),
        table["count"].to_numpy(),
        ridge * (MIN_G_STATISTIC / np.array(list(g_statistics.values()))) ** 4,
    )
    return SeverityModel(
        list(grade_counts),
        thresholds.tolist(),
        dict(zip(g_statistics, weights.tolist())),
    )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return doc_id, expected_severity, grade, probabilities and the matched terms for each (doc_id, text) row.

    `probabilities` is ordered like the model's grades. `expected_severity` is the mean of that distribution and
    `grade` its median (the lower grade on a tie). Null and empty texts have no terms and get the model's base rates.
    Rows are scored independently and without a shuffle, so null or duplicate ids are safe.
    """
    vocabulary = _string_array_literal(list(model.weights))
    weights = map_from_arrays(
        vocabulary,
        _string_array_literal([*map(repr, model.weights.values())]).cast(
            "array<double>"
        ),
    )
    matched_terms = select_texts(documents).select(
        "doc_id",
        sort_array(array_intersect(_extract_terms(col("text")), vocabulary)).alias(
            "terms"
        ),
    )
    scored = matched_terms.withColumn(
        "score", aggregate("terms", lit(0.0), lambda acc, term: acc + weights[term])
    )
    exceedance_probs = [
        1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds
    ]
    grade_probs = [
        upper - lower
        for upper, lower in pairwise([lit(1.0), *exceedance_probs, lit(0.0)])
    ]
    median_idx = sum(((prob > 0.5).cast("int") for prob in exceedance_probs), lit(0))
    return scored.select(
        "doc_id",
        sum(grade * prob for grade, prob in zip(model.grades, grade_probs)).alias(
            "expected_severity"
        ),
        get(lit(model.grades), median_idx).alias("grade"),
        array(*grade_probs).alias("probabilities"),
        "terms",
    )

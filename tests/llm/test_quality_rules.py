import random
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm.corpus import workspace
from sensorlake.llm.quality_rules import (
    BASE_STATISTIC_COLUMNS,
    evaluate_quality,
    compute_text_statistics,
)
from sensorlake.llm.queries import quality_verdicts
from sensorlake.llm.robust_covariance import RobustCovariance
from tests.llm.texts import collect_by_id, documents, prose, split_words, words


def brute_force_quality_metrics(text: str | None) -> tuple:
    tokens = split_words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "\n"], [9, 2, 1], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "é😀\xa0#|\x0bb\r\nb\r\nb",
        "x " * 8,
        "x " * 9,
        "x " * 100_000,
        prose(100_000, 1),
    ]
    texts += [
        f"{prose(15, 1)} {prose(filler_count, 2)} {prose(15, 1)}"
        for filler_count in (69, 70)
    ]
    stats_df = compute_text_statistics(documents(spark, enumerate(texts)))
    result = collect_by_id(
        stats_df.select("doc_id", *BASE_STATISTIC_COLUMNS, "base_failed")
    )
    assert [result[n][1:] for n in range(len(texts))] == [
        brute_force_quality_metrics(text) for text in texts
    ]
    assert [result[len(texts) - n].base_failed for n in (2, 1)] == [True, False]


def test_per_cohort_covariance_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(1)
    true_params = {1: ([0, 0], [[4, 3], [3, 4]]), 2: ([50, -9], [[1, 0], [0, 9]])}
    samples_by_cohort = {
        cohort: rng.multivariate_normal(*params, 4_000)
        for cohort, params in true_params.items()
    }
    samples_by_cohort[1][:1_000] = rng.normal([8, -8], 1, (1_000, 2))
    rows = [
        (cohort, *point)
        for cohort, samples in samples_by_cohort.items()
        for point in samples.tolist()
    ]
    points_df = spark.createDataFrame(rows, "cohort long, x double, y double").coalesce(
        2
    )
    estimator = RobustCovariance("xy", ridge=1e-4)
    with workspace(spark, "test") as scratch:
        points_df = scratch.store(points_df)
        models_df = estimator.fit(points_df, scratch)
        models_by_cohort = collect_by_id(models_df)
        outlier_count = (
            estimator.with_distance(points_df, models_df)
            .filter("squared_distance > 20")
            .count()
        )
    assert outlier_count == pytest.approx(1_000, abs=3)
    for cohort, (mean, covariance) in true_params.items():
        model = models_by_cohort[cohort]
        cholesky_factor = np.array(
            [[model.factor_0_0, 0], [model.factor_1_0, model.factor_1_1]]
        )
        estimate = cholesky_factor @ cholesky_factor.T
        assert [model.centre_0, model.centre_1] == pytest.approx(mean, abs=0.25)
        assert estimate / np.trace(estimate) == pytest.approx(
            covariance / np.trace(covariance), abs=0.04
        )
    assert np.trace(estimate) == pytest.approx(10, rel=0.1)


def test_outliers_are_detected_per_language_and_source(spark):
    def make_table_text(seed):
        return " | ".join(words(100, seed))

    rows = [(n, prose(100 + n, n), "en", "prose") for n in range(70)]
    rows += [(100 + n, make_table_text(n), "en", None) for n in range(60)]
    rows += [(200 + n, prose(90, -n), None, f"s{n}") for n in range(60)]
    outliers = [
        (300, make_table_text("x"), "en", "prose"),
        (301, prose(100, "x"), "en", None),
    ]
    outliers += [(302, prose(99, 1).upper(), None, "s1")]
    edge_cases = [
        (400, None, None, None),
        (401, "", "en", "prose"),
        (None, prose(50, 1), "en", "prose"),
        rows[0],
    ]
    result = evaluate_quality(documents(spark, rows + outliers + edge_cases)).collect()
    assert len(result) == len(rows + outliers + edge_cases)
    assert sorted((row.doc_id, row.base_failed) for row in result if not row.kept) == [
        (300, False),
        (301, False),
        (302, False),
        (400, True),
        (401, True),
    ]


def test_tiny_or_empty_corpus_uses_only_base_rules(spark):
    result = collect_by_id(
        evaluate_quality(
            documents(spark, [(1, prose(30, 1).upper()), (2, prose(19, 2))])
        )
    )
    assert [(row.kept, row.distance) for row in (result[1], result[2])] == [
        (True, None),
        (False, None),
    ]
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_match_sample_labels(spark, sample_data):
    labels_df = spark.read.parquet(str(sample_data / "sf0.01/labels.parquet"))
    rows = (
        quality_verdicts(spark, str(sample_data / "sf0.01"))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label] for label in (1, 0)
    )
    assert np.mean(high_quality_kept) >= 0.98 and np.mean(low_quality_kept) <= 0.1

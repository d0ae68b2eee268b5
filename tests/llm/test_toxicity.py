import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sensorlake.llm.arrays import sizes_to_offsets
from sensorlake.llm.ordinal import fit_cumulative_link
from sensorlake.llm.queries import toxicity_severity
from sensorlake.llm.toxicity import SeverityModel, score_severity, train_severity_model
from tests.llm.texts import collect_by_id, documents, prose

# Placeholder words representing insults of increasing severity.
INSULTS = {0: "", 1: "grumblewick", 2: "snarlfang", 5: "doomspittle"}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int").withColumn(
        "text", lit("extra")
    )


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5, 0.0, 3.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    feature_matrix = rng.random((40_000, 5)) < 0.3
    ranks = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    feature_indices = np.nonzero(feature_matrix)[1]
    row_offsets = sizes_to_offsets(feature_matrix.sum(1))
    fitted_params = fit_cumulative_link(
        feature_indices,
        row_offsets,
        ranks,
        counts=np.ones(len(ranks)),
        penalties=np.zeros(5),
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.08
    )


def test_scores_match_cumulative_link_model(spark):
    model = SeverityModel(
        [0, 1, 3], [0.0, float(np.log(9))], {"grumblewick": float(np.log(3))}
    )
    result = collect_by_id(
        score_severity(
            documents(spark, [(1, "GrumbleWick, grumblewick!"), (2, None)]), model
        )
    )
    assert result[1].probabilities == pytest.approx([0.25, 0.5, 0.25]) and result[
        1
    ].terms == ["grumblewick"]
    assert (result[1].expected_severity, result[1].grade) == (pytest.approx(1.25), 1)
    assert (result[2].expected_severity, result[2].grade) == (pytest.approx(0.7), 0)


def test_learns_four_grades_from_bounded_sample_with_edge_cases(spark):
    grades = random.Random(1).choices(list(INSULTS), [5, 1, 1, 1], k=600)
    rows = [(n, f"{prose(40, n)} {INSULTS[grade]}") for n, grade in enumerate(grades)]
    labels_df = labels(
        spark,
        [
            *enumerate(grades),
            (0, grades[0]),
            (None, 5),
            (700, None),
            (701, 9),
            (702, 0),
        ],
    )
    model = train_severity_model(
        documents(spark, [*rows, rows[0], (702, None), (None, "x")]),
        labels_df,
        max_examples=400,
    )
    assert model.grades == list(INSULTS) and model.thresholds == sorted(
        model.thresholds
    )

    holdout_rows = [
        (grade, f"{word} {prose(60, word)}") for grade, word in INSULTS.items()
    ]
    holdout_rows += [
        (10, None),
        (11, ""),
        (12, f"{'calm ' * 300_000} snarlfang"),
        (None, "snarlfang"),
        (None, "snarlfang"),
    ]
    result = (
        score_severity(documents(spark, holdout_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.grade for row in result] == [2, 2, 0, 1, 2, 5, 0, 0, 2]
    assert all(
        row.expected_severity == pytest.approx(row.grade, abs=0.3) for row in result
    )


@pytest.mark.parametrize(
    ("known", "grade"), [([], 0), ([(1, 2)], 2), ([(1, 0), (2, 0), (3, 1)], 0)]
)
def test_uninformative_labels_yield_constant_prediction(spark, known, grade):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    model = train_severity_model(docs_df, labels(spark, known))
    assert {row.grade for row in score_severity(docs_df, model).collect()} == {grade}
    assert score_severity(documents(spark, []), model).collect() == []


def test_precision_and_recall_on_held_out_sample_data(spark, sample_data):
    docs_df = spark.read.parquet(
        str(sample_data / "sf0.1/documents.parquet")
    ).repartition(8)
    labels_df = spark.read.parquet(
        str(sample_data / "sf0.1/labels.parquet")
    ).withColumn("grade", col("toxic"))
    scored_df = score_severity(
        docs_df, train_severity_model(docs_df, labels_df.filter("doc_id % 3 != 0"))
    )
    rows = scored_df.join(
        labels_df.filter("doc_id % 3 = 0").drop("grade"), "doc_id"
    ).collect()
    assert np.mean([row.toxic for row in rows if row.grade]) >= 0.98
    # Low-quality documents labelled toxic often contain no toxic terms, so they are excluded from recall.
    recall = np.mean([row.grade for row in rows if row.toxic and row.quality])
    assert recall >= 0.95


def test_query_scores_every_document(spark, sample_data):
    rows = toxicity_severity(spark, str(sample_data / "sf0.01")).collect()
    assert len(rows) == 1_000 and {row.toxic for row in rows} == {True, False}

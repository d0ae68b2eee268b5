import pytest

from sensorlake.llm import line_dedup
from sensorlake.sources.scratch import materialize


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_postings_self_join_reuses_one_shuffle(shuffling):
    signatures = [
        (doc_id, 0, 10, doc_id, 5, 9, 0, [7, 100 + doc_id]) for doc_id in (1, 2, 3)
    ]
    lines_df = materialize(
        shuffling.createDataFrame(signatures, line_dedup._SIGNATURE_SCHEMA)
    )
    duplicates_df = materialize(lines_df.filter("doc_id = 3"))
    candidates_df = line_dedup._suspects(
        line_dedup._postings(lines_df, duplicates_df), 80
    )
    assert [(row.doc_id, row.token) for row in candidates_df.collect()] == [(2, 7)]
    plan = (
        candidates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert sorted("ReusedExchange" in line for line in shuffles) == [False, True], plan

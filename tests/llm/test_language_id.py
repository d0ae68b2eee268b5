import pytest

from sensorlake.llm.language_id import identify_languages, train_dictionaries
from sensorlake.llm.queries import language_predictions
from tests.llm.texts import SYLLABLES, collect_by_id, documents, prose

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ung keit ver ein lich ge zu auf ür".split(),
    "cc": "ка ни то ре мо жу ль".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(80, n, SYLLABLES_BY_LANGUAGE[lang]), lang, None)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(60)
    ]
    return documents(
        spark,
        [
            *rows,
            rows[0],
            (1, None, "dd", None),
            (2, "123", "dd", None),
            (3, "words", None, None),
        ],
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled):
    dictionaries = train_dictionaries(labelled, max_examples=10, excerpt_chars=100)
    assert list(dictionaries) == list(SYLLABLES_BY_LANGUAGE)
    assert all(len(content.decode()) <= 10 * 101 for content in dictionaries.values())
    assert dictionaries == train_dictionaries(
        labelled.repartition(5), max_examples=10, excerpt_chars=100
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(labelled, max_languages=2)


def test_handles_edge_case_rows(spark, labelled):
    mostly_cc = (
        prose(3_000, 1, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + prose(200_000, 2, SYLLABLES_BY_LANGUAGE["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 !"),
        (4, prose(30, "x", SYLLABLES_BY_LANGUAGE["bb"]).upper()),
        (5, mostly_cc),
    ]
    rows += [(6, "語彙の無い言葉"), (None, prose(30, "y")), (None, prose(30, "y"))]
    predictions_df = identify_languages(
        documents(spark, rows), train_dictionaries(labelled)
    )
    result = collect_by_id(predictions_df)
    assert predictions_df.count() == len(rows)
    assert [result[n].lang for n in (1, 2, 3, 4, 5, 6, None)] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "und",
        "aa",
    ]
    assert result[1][1:4] == ("und", 0, True)
    assert result[6][1:4] == ("aa", 0, True)


def test_handles_empty_training_set_or_input(spark):
    dictionaries = train_dictionaries(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "word")]), dictionaries).first().lang
        == "und"
    )
    assert (
        identify_languages(documents(spark, []), {"aa": b"some words"}).collect() == []
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_data):
    labels_df = spark.read.parquet(str(sample_data / "sf0.01/documents.parquet"))
    rows = (
        language_predictions(spark, str(sample_data / "sf0.01"))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 200
    assert sum(row.rejected for row in rows) <= 0.05 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)

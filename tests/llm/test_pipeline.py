import textwrap

import numpy as np
import pytest

import corpus_pipeline
from sensorlake.llm import latent_space
from sensorlake.llm.bpe import decode_documents, load_tokenizer
from sensorlake.sources import storage
from sensorlake.sources.scratch import get_shared_folder
from tests.llm.texts import documents, prose

ITEM = prose(30, "item")
FOOTER = "all rights reserved by nobody"
CLEAN_TEXTS = {n: prose(120, n) for n in range(70)}
ROWS = [
    *((n, f"{text}\n{FOOTER}") for n, text in CLEAN_TEXTS.items()),
    (1, f"{CLEAN_TEXTS[1]}\n{FOOTER}"),
    (100, "too short"),
    (101, None, None, None),
    (102, prose(120, "shouting").upper()),
    (103, CLEAN_TEXTS[3]),
    (104, textwrap.fill(CLEAN_TEXTS[4], 200)),
    (105, f"{prose(50, 'before')} {ITEM} {prose(50, 'after')}"),
    (106, prose(50_000, "long"), None, None),
    (None, prose(120, "no id")),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, data_dir, tmp_path
):
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.schema == source_df.schema
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[100, 101, 102], [103], [1, 104], [105]]
    assert docs_df.filter(
        "n_chars != length(text) OR kept != 'extra' OR `row` != 'extra'"
    ).isEmpty()


def test_run_tokenizes_retained_documents_and_cleans_up_intermediate_data(
    spark, data_dir
):
    paths_before = storage.list_matches(spark, get_shared_folder(spark), "*")
    result = decode_documents(
        corpus_pipeline.run(spark, data_dir), load_tokenizer()
    ).collect()
    expected = CLEAN_TEXTS | {
        0: f"{CLEAN_TEXTS[0]}\n{FOOTER}",
        106: prose(50_000, "long"),
        None: prose(120, "no id"),
    }
    assert len(result) == len(expected) and dict(result) == expected
    assert (
        len(storage.list_matches(spark, get_shared_folder(spark), "*"))
        == len(paths_before) + 1
    )


def test_drops_contaminated_document_after_line_dedup_removes_part_of_benchmark_item(
    spark, tmp_path
):
    item = "\n".join([prose(4, "opening"), prose(40, "middle"), prose(6, "close")])
    contaminated_rows = [
        (n, f"{prose(50, f'before {n}')} {item} {prose(50, f'after {n}')}")
        for n in (100, 101)
    ]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = documents(spark, [*CLEAN_TEXTS.items(), *contaminated_rows])
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        texts_by_stage[name] = dict(docs_df.select("doc_id", "text").collect())
    assert [
        prose(40, "middle") in texts_by_stage["minhash_near_dedup"][n]
        for n in (100, 101)
    ] == [True, False]
    assert texts_by_stage["benchmark_decontamination"] == CLEAN_TEXTS


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input_and_null_or_empty_text(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty_text_df = documents(
        spark, [(1, None, None, None), (2, ""), (3, ""), (None, None)]
    )
    assert stage(spark, documents(spark, []), data_dir).collect() == []
    assert len(stage(spark, empty_text_df, data_dir).collect()) == (
        0 if name == "quality_rules" else 4
    )


def test_decontamination_fits_on_all_input_passages(spark, tmp_path, monkeypatch):
    original_fit = latent_space.right_singular_vectors
    passage_counts = []

    def fit_spy(passages, *args, **kwargs):
        bands = (
            kwargs["corpus"].select("scales").collect() if "corpus" in kwargs else []
        )
        band_passage_count = sum(
            np.count_nonzero(np.frombuffer(band.scales, np.float32)) for band in bands
        )
        passage_counts.append(passages.count() + band_passage_count)
        return original_fit(passages, *args, **kwargs)

    monkeypatch.setattr(latent_space, "right_singular_vectors", fit_spy)
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    thousand_passage_text = prose(1_001 * latent_space.STRIDE, "filler")
    docs_df = documents(spark, enumerate([ITEM, *[thousand_passage_text] * 80]))
    assert (
        corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path)).count() == 80
    )
    assert passage_counts == [80_002]

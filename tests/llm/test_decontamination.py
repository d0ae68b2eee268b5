import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.llm import latent_space
from sensorlake.llm.decontamination import (
    LeakCriteria,
    common_subsequence_length,
    find_leaks,
    flag_contaminated,
)
from sensorlake.llm.queries import benchmark_contamination
from sensorlake.llm.words import term_hashes
from tests.llm.texts import collect_by_id, documents, replace_random_words, prose


def benchmark(spark, rows, schema="item_id long, text string"):
    return spark.createDataFrame(list(rows), schema).selectExpr("*", "0 AS doc_id")


@pytest.mark.parametrize("sizes", [(0, 5), (1, 1), (30, 45), (70, 20), (4_300, 4_500)])
def test_lcs_length_matches_dynamic_programming_reference(sizes):
    left, right = (np.random.default_rng(size).integers(0, 6, size) for size in sizes)
    dp_row = np.zeros(len(right) + 1, int)
    for word in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == word))
        )
    assert common_subsequence_length(left, right) == dp_row[-1]


def test_idf_counts_all_documents_and_ignores_case(spark):
    docs_df = documents(
        spark, enumerate(["Été, été!", "“ÉTÉ” b", "c", ""])
    ).repartition(3)
    idf, n_words = latent_space.compute_idf(docs_df)
    feature_indices = latent_space.to_feature_indices(
        term_hashes(pa.array(["été b absent"]))[0]
    )
    assert n_words == 5 and np.exp(idf[feature_indices]) == pytest.approx([2, 3, 6])


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(1)
    feature_indices = rng.integers(0, 10, (400, 32)) + 10 * rng.choice(
        4, (400, 1), p=[0.4, 0.3, 0.2, 0.1]
    )
    idf = np.linspace(1, 3_000, latent_space.NUM_FEATURES + 1, dtype=np.float32)
    matrix = (
        np.stack([np.bincount(row, minlength=40) for row in feature_indices]) * idf[:40]
    )
    expected = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[2][
        :4
    ]
    passages_df = spark.createDataFrame(
        [(row, 1.0) for row in feature_indices.tolist()],
        "slots array<int>, weight double",
    )
    actual = latent_space.right_singular_vectors(
        passages_df, np.arange(40), idf, rank=4
    )
    assert np.abs(expected @ actual) == pytest.approx(np.eye(4), abs=0.03)


@pytest.mark.parametrize("block_chars", [30_000, 100_000])
def test_retrieval_has_high_recall_against_exhaustive_search(spark, block_chars):
    rng = random.Random(1)
    items = [prose(rng.randint(12, 70), f"item {n}") for n in range(260)]
    leaked_texts = [
        replace_random_words(item, (item.count(" ") + 1) * (n % 4) // 10, n)
        for n, item in enumerate(items[:120])
    ]
    rows = [
        (n, f"{prose(n % 37, n)} {text} {prose(n % 29, -n)}")
        for n, text in enumerate(leaked_texts)
    ]
    corpus_df = documents(
        spark, rows + [(1_000 + n, prose(90, f"clean {n}")) for n in range(20)]
    )
    tables = corpus_df, benchmark(spark, enumerate(items))
    retrieved = {
        row[:2] for row in find_leaks(*tables, block_chars=block_chars).collect()
    }
    exhaustive = {
        row[:2]
        for row in find_leaks(*tables, LeakCriteria(min_cosine=-np.inf)).collect()
    }
    assert retrieved <= exhaustive <= {(n, n) for n in range(120)}
    assert len(retrieved) >= 0.97 * len(exhaustive) > 110


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = prose(30, "question")
    paraphrase = replace_random_words(question, 10, 1)
    rows = enumerate(
        [
            f"{paraphrase} it is Marbleton Bridge.",
            f"{paraphrase} nobody knows",
            question,
            "Marbleton Bridge",
        ],
        1,
    )
    benchmark_df = benchmark(
        spark,
        [(7, question, "marbleton bridge")],
        "item_id long, text string, answer string",
    )
    assert sorted(
        row.doc_id for row in find_leaks(documents(spark, rows), benchmark_df).collect()
    ) == [1, 3]


@pytest.mark.parametrize("item_words", [40, 3_000])
def test_exact_ngram_match_is_flagged_regardless_of_item_length(spark, item_words):
    item = prose(item_words, "item")
    ngram = item.split()[20:33]
    rows = [
        (1, f"{prose(70, 1)} {', '.join(ngram).upper()} {prose(70, 2)}"),
        (2, " ".join(ngram)),
    ]
    rows += [
        (3, f"{prose(70, 3)} {' '.join(ngram[:-1])}"),
        (4, f"{ngram[-1]} {prose(70, 4)}"),
        (5, " ".join(ngram[::-1])),
    ]
    rows += [(6, " ".join([*ngram, "and", *item.split()[:15]]))]
    leaks = collect_by_id(
        find_leaks(documents(spark, rows).coalesce(1), benchmark(spark, [(7, item)]))
    )
    assert {
        doc_id: (row.start_word, row.end_word) for doc_id, row in leaks.items()
    } == {1: (70, 83), 2: (0, 13), 6: (14, 29)}
    assert leaks[1].lcs_share == 13 / item_words


def test_handles_edge_case_rows(spark):
    first = prose(20, "a")
    second = prose(20, "b")
    long_item = prose(3_000, "essay")
    items = [(n, f"{first} {second}") for n in (2, 1, 1)] + [
        (3, None),
        (4, "?"),
        (5, "ba"),
        (6, long_item),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(200_000, 1)} {first.upper()},\n{second}!"),
        (4, f"{second}. {first}"),
    ]
    rows += [
        (5, "ba " * 99),
        (6, f"so {long_item}"),
        (6, f"so {long_item}"),
        (None, f"{first} {second}"),
        (7, first[:60]),
    ]
    flagged_df = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    result = collect_by_id(flagged_df)
    assert flagged_df.count() == len(rows)
    leaks = {
        doc_id: (row.n_items, row.item_id)
        for doc_id, row in result.items()
        if row.contaminated
    }
    assert leaks == {3: (2, 1), 4: (2, 1), 6: (1, 6), None: (2, 1)}
    assert (
        result[3].start_word <= 200_000 < 200_040 == result[3].end_word
        and result[3].lcs_share == 1
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, prose(20, 1))])
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(documents(spark, [(1, "a")]), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    items = pq.read_table(sample_data / "sf0.01/benchmark.parquet")["text"].to_pylist()
    rows = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    exact_match_ids = {
        row["doc_id"] for row in rows if any(item in row["text"] for item in items)
    }
    flagged_ids = set(
        collect_by_id(
            benchmark_contamination(spark, str(sample_data / "sf0.01")).filter(
                "contaminated"
            )
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_large_corpus_latent_space_is_independent_of_doc_ids(spark):
    items = [prose(30, f"item {n}") for n in range(6)]
    texts = [prose(20_000, n) for n in range(60)] + [
        f"{replace_random_words(item, 4, 1)} {prose(9, 1)}" for item in items
    ]

    def compute_similarities(first_id: int) -> dict:
        tables = documents(spark, enumerate(texts, first_id)), benchmark(
            spark, enumerate(items)
        )
        return {
            row.item_id: row.cosine for row in find_leaks(*tables, rank=4).collect()
        }

    baseline = compute_similarities(0)
    assert len(baseline) == 6 and baseline == pytest.approx(
        compute_similarities(1_000), abs=1e-4
    )


def test_corpus_svd_matches_exact_svd_of_all_passages(spark):
    texts = [prose(size, size, ["a", "b"]) for size in (0, 1, 16, 17, 33, 150_000)]
    terms, offsets = term_hashes(pa.array(texts))
    vocabulary = np.unique(latent_space.to_feature_indices(terms))[:10]
    idf = np.ones(latent_space.NUM_FEATURES + 1, np.float32)
    feature_indices = np.vstack(
        [passages.slots() for passages in latent_space.iter_passages(terms, offsets)]
    )
    matrix = (feature_indices[:, :, None] == vocabulary).sum(
        1
    ) / latent_space.compute_tfidf_norms(feature_indices, idf)[:, None]
    corpus = latent_space.build_passage_matrix(
        documents(spark, enumerate(texts)), vocabulary, idf, 1.0
    )
    empty_passages_df = spark.createDataFrame([], "slots array<int>, weight double")
    actual = latent_space.right_singular_vectors(
        empty_passages_df, vocabulary, idf, rank=3, corpus=corpus
    )
    assert np.abs(
        np.linalg.svd(matrix, full_matrices=False)[2][:3] @ actual
    ) == pytest.approx(np.eye(3), abs=1e-3)

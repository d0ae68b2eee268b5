import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorlake.llm import arrays, line_dedup
from sensorlake.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from sensorlake.llm.queries import deduplicated_lines
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    split_words,
)


def tokenize_lines(rows) -> dict[tuple[int, int], set[str]]:
    lines = (
        ((doc_id, n), line)
        for doc_id, text in rows
        for n, line in enumerate((text or "").split("\n"))
    )
    return {
        line_key: set(split_words(line))
        for line_key, line in sorted(lines)
        if split_words(line)
    }


def brute_force_duplicate_lines(rows, threshold_pct: int) -> set[tuple[int, int]]:
    token_sets = list(tokenize_lines(rows).items())
    return {
        line_key
        for i, (line_key, tokens) in enumerate(token_sets)
        if any(
            (100 + threshold_pct) * len(tokens & earlier)
            >= threshold_pct * (len(tokens) + len(earlier))
            for _, earlier in token_sets[:i]
        )
    }


def test_removes_later_lines_at_or_above_similarity_threshold(spark):
    rows = [
        (2, "a b c d e\n\nq r s\nq  s r r\n \nz"),
        (1, "a b c d"),
        (3, "a b c x\nA B C D\nz"),
        (4, "d c b a"),
    ]
    result = collect_by_id(remove_repeated_lines(documents(spark, rows)))
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        "a b c d",
        "\nq r s\n \nz",
        "a b c x\nA B C D",
        "",
    ]
    assert (result[2].n_lines, result[2].n_removed) == (6, 2)
    assert result[2].removed == [(0, 1, 0, 0.8), (3, 2, 2, 1.0)]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_dense_random_sets_match_brute_force(spark, percent):
    rng = random.Random(percent)
    base_texts = [prose(rng.randint(5, 300), n) for n in range(8)]

    def generate_line():
        if rng.random() < 0.5:
            return " ".join(rng.choices("abcdefghijklmné", k=rng.randrange(14)))
        base_text = rng.choice(base_texts)
        return replace_random_words(
            base_text, rng.randrange(1 + base_text.count(" ") // 6), rng.random()
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(9))))
        for n in range(200)
    ]
    duplicates = find_repeated_lines(
        documents(spark, rows), percent, block_bytes=30_000
    ).collect()
    token_sets = tokenize_lines(rows)
    assert sorted(row[:2] for row in duplicates) == sorted(
        brute_force_duplicate_lines(rows, percent)
    )
    for row in duplicates:
        tokens = token_sets[row[:2]]
        earlier = token_sets[row[2:4]]
        assert (
            row[2:4] < row[:2]
            and row.similarity
            == len(tokens & earlier) / len(tokens | earlier)
            >= percent / 100
        )


def test_large_cluster_of_similar_lines_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verify", count_and_verify)
    base_text = prose(80, "group")
    rows = [
        (n, replace_random_words(base_text, 2, n) + "\nall rights reserved")
        for n in range(2_000)
    ]
    assert find_repeated_lines(documents(spark, rows)).count() == 2 * 1_999
    assert sum(pair_counts) < 10 * len(rows)


def test_joins_only_frequent_token_postings_without_changing_matches(
    spark, monkeypatch
):
    posting_counts = []
    find_candidates = line_dedup._suspects

    def count_and_find_candidates(postings_df, threshold_pct):
        posting_counts.append(postings_df.count())
        return find_candidates(postings_df, threshold_pct)

    monkeypatch.setattr(line_dedup, "_suspects", count_and_find_candidates)
    rng = random.Random(1)
    base_text = prose(60, "base")
    letter_lines = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(6, 9)))
        for _ in range(1_200)
    ]
    rows = [
        (
            n - 150,
            "\n".join(
                [*letter_lines[n::300], replace_random_words(base_text, n % 9, n)]
            ),
        )
        for n in range(300)
    ]
    baseline = sorted(find_repeated_lines(documents(spark, rows)).collect())
    assert posting_counts == [0] and {
        row[:2] for row in baseline
    } == brute_force_duplicate_lines(rows, 80)
    for max_rare_count in (350, 1):
        monkeypatch.setattr(line_dedup, "_MAX_RARE_COUNT", max_rare_count)
        assert sorted(find_repeated_lines(documents(spark, rows)).collect()) == baseline
    assert 0 < posting_counts[1] < posting_counts[2]


def test_handles_edge_case_rows(spark):
    long_text = prose(150_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "a b\na b"),
        (4, "b a"),
        (5, long_text),
        (6, f"{long_text} more"),
    ]
    rows += [(7, "\n".join(["same"] * 30_000))]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.text, row.n_lines, row.n_removed) for row in result] == [
        ("a b\na b", 2, 0),
        (None, 0, 0),
        ("", 1, 0),
        ("a b", 1, 0),
        ("a b", 1, 0),
        ("", 1, 1),
        (long_text, 1, 0),
        ("", 1, 1),
        ("same", 30_000, 29_999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet")
    expected = brute_force_duplicate_lines(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 80
    )
    result = deduplicated_lines(spark, str(sample_data / "sf0.001")).collect()
    assert {
        (row.doc_id, line.line_no) for row in result for line in row.removed
    } == expected


@pytest.mark.parametrize(
    "kind, top", [(np.uint64, 2**64), (np.uint64, 50), (np.uint32, 2**32)]
)
@pytest.mark.parametrize("size", [0, 1, 4_096])
def test_distinct_indexes_tokens_exactly_even_when_only_low_bits_differ(
    kind, top, size
):
    rng = np.random.default_rng(size)
    tokens = rng.choice(rng.integers(0, top, 300, kind), size)
    keys, inverse = arrays.distinct(tokens)
    assert (
        keys.dtype == kind
        and np.array_equal(keys, np.unique(tokens))
        and np.array_equal(keys[inverse], tokens)
    )


@pytest.mark.parametrize("top", [1, 9, 2**30, 2**32])
@pytest.mark.parametrize("longest", [0, 12])
def test_sorts_and_deduplicates_tokens_per_line(top, longest):
    rng = np.random.default_rng(top)
    lines = [
        top - 1 - rng.integers(0, min(top, 9), size)
        for size in rng.integers(0, longest + 1, 50)
    ]
    tokens, offsets = arrays.sort_unique_segments(
        np.concatenate(lines).astype(np.uint32),
        arrays.sizes_to_offsets([*map(len, lines)]),
    )
    assert [line.tolist() for line in np.split(tokens, offsets[1:-1])] == [
        sorted(set(line)) for line in lines
    ]

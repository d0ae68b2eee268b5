import random
from itertools import combinations

import pytest

from sensorlake.llm import near_duplicates
from sensorlake.llm.near_duplicates import find_near_duplicates, miss_probability
from tests.llm.texts import collect_by_id, documents, replace_random_words, prose, words


def brute_force_clusters(rows, threshold_pct: int) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles}


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    tokens = [f"w{n}" for n in range(104)]
    rows = [
        (9, " ".join(tokens)),
        (5, " ".join(tokens[:89])),
        (7, " ".join(tokens[:77])),
        (1, " ".join(tokens[16:])),
    ]
    result = collect_by_id(find_near_duplicates(documents(spark, rows), 85))
    assert [result[n][1:] for n in (1, 5, 7, 9)] == [
        (84, 1, True),
        (85, 5, True),
        (73, 5, False),
        (100, 5, False),
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_clusters_near_threshold_match_brute_force(spark, percent):
    rng, rows = random.Random(percent), []
    for group_id, size in enumerate([2, 3, 10, 40, 130]):
        texts = [prose(rng.randint(100, 900), group_id)]
        while len(texts) < size:
            source = rng.choice(texts[:3] + texts[-3:])
            texts.append(
                replace_random_words(
                    source, rng.randint(0, source.count(" ") // 35), rng.random()
                )
            )
        rows += texts
    rows = list(zip(rng.sample(range(10**12), len(rows)), rows))
    result = collect_by_id(find_near_duplicates(documents(spark, rows), percent))
    assert {doc_id: row[1:3] for doc_id, row in result.items()} == brute_force_clusters(
        rows, percent
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    verified_counts = []
    original_map_batches = near_duplicates.map_batches

    def count_and_map_batches(df, batch_fn, *args, **kwargs):
        verified_counts.append(df.count() if batch_fn is near_duplicates._verify else 0)
        return original_map_batches(df, batch_fn, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "map_batches", count_and_map_batches)
    base_text = prose(200, "group")
    rows = [(n, replace_random_words(base_text, n % 2, n)) for n in range(2_000)]
    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == 1
    assert sum(verified_counts) < 10 * len(rows)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"{word}{n}" for n, word in enumerate(words(200_004, "long")))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO\n"),
        (6, "one two three"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, "a b"),
        (9, "a b"),
        (None, "a b"),
        (10, long_text),
        (11, replace_random_words(long_text, 50, 1)),
        (12, "x " * 50),
        (13, ""),
    ]
    result = find_near_duplicates(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.component_id for row in result] == [
        None,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        10,
        10,
        12,
        13,
    ]
    assert [row.n_shingles for row in result] == [
        1,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        200_000,
        200_000,
        1,
        0,
    ]
    assert [row.doc_id for row in result if not row.kept] == [5, 11]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_miss_probability_with_18_half_keys_is_about_one_in_a_million():
    assert miss_probability(85, 18, 3) < 2e-6 < miss_probability(85, 17, 3)

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm import suffix_sort
from sensorlake.llm.queries import deduplicated_passages
from sensorlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import collect_by_id, documents, replace_random_words, prose


def brute_force_substring_dedup(rows, min_length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[offset : offset + min_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[offset : offset + min_length]] < doc_id:
                removed_mask[offset : offset + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                tuple((run[0], run[-1] + 1) for run in runs),
                retained_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_length: int = 50, **options) -> None:
    result = remove_repeated_passages(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, min_length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 32, 255]), min_size=12, max_size=150),
    st.integers(1, 9),
    st.integers(0, 3),
)
def test_suffix_sort_is_stable_within_buckets(symbols, depth, first_bucket_size):
    text = bytes(symbols)
    suffix_count = len(symbols) - depth + 1
    bucket_sizes = np.array([first_bucket_size, suffix_count - first_bucket_size])
    order, bounds = suffix_sort.sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(suffix_count), bucket_sizes, depth
    )

    def sort_key(offset):
        return offset >= first_bucket_size, text[offset : offset + depth]

    assert order.tolist() == sorted(range(suffix_count), key=sort_key)
    assert np.diff(bounds).tolist() == [
        len(list(run)) for _, run in groupby(order, sort_key)
    ]


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    attempts, original = [], suffix_sort.PrefixHashes
    monkeypatch.setattr(
        suffix_sort, "PrefixHashes", lambda *args: attempts.append(1) or original(*args)
    )
    for seed in range(10):
        text = bytes(random.Random(seed).choices(b"abc", k=40))
        symbols = np.frombuffer(text, np.uint8)
        order, _ = suffix_sort.sort_suffixes(
            symbols, np.arange(33), np.array([33]), depth=8, modulus=251
        )
        assert order.tolist() == sorted(
            range(33), key=lambda offset: text[offset : offset + 8]
        )
    assert len(attempts) > 10


def test_removes_50_byte_match_from_later_document_but_keeps_49_byte_match(spark):
    passage = prose(30, 1)[:50]
    rows = [
        (5, f"<{passage}>"),
        (7, f"[[{passage}]]"),
        (6, f"({passage[:49]})"),
        (4, None),
    ]
    result = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert {doc_id: row.n_removed for doc_id, row in result.items()} == {
        4: 0,
        5: 0,
        6: 0,
        7: 50,
    }
    assert (result[7].spans, result[7].kept) == ([(2, 52)], b"[[]]")


@pytest.mark.parametrize("crowd", [1, 5, 2048])
def test_edge_cases_and_frequent_passages_match_brute_force(spark, crowd):
    common_text = prose(25, "common")
    long_text = prose(30_000, "long")
    rows = [
        (
            n,
            f"{prose(n % 9, n)} {common_text} {prose(n % 7, -n)} {common_text * (n % 3)}",
        )
        for n in range(10, 90)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "é€😀" * 40),
        (4, "€😀é" * 30),
        (5, "a" * 400),
        (6, "a" * 70 + "\0" * 60),
    ]
    rows += [
        (None, common_text),
        (None, common_text),
        (7, prose(40, 7)),
        (7, prose(40, 7)),
        (7, common_text),
        (-(2**62), common_text[:70]),
    ]
    rows += [
        (100, long_text),
        (101, replace_random_words(long_text, 2_000, 1)),
        (102, "\0" * 55),
        (103, common_text),
        (104, common_text),
    ]
    assert_matches_brute_force(spark, rows, crowd=crowd, block_bytes=20_000)


@pytest.mark.parametrize("length", [2, 7, 19, 120])
def test_custom_min_lengths_match_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=length)) for _ in range(6)]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(5)))[rng.randrange(length) :])
        for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, length, crowd=12)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet")
    expected = brute_force_substring_dedup(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 50
    )
    result = deduplicated_passages(spark, str(sample_data / "sf0.001")).collect()
    assert sorted(map(tuple, result)) == sorted(
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest()) for row in expected
    )

import struct
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm.bpe import decode_documents, encode_documents, load_tokenizer
from sensorlake.llm.byte_pairs import TOKEN_DTYPE, Vocabulary
from sensorlake.llm.queries import token_round_trip
from tests.llm.texts import documents, prose

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "'ll",
    "l",
    "a",
    "the",
    "0",
    "12",
    "!",
    "=",
    "é",
    "語",
    "😀",
]
EDGE_CASE_FRAGMENTS += [
    "\xa0",
    "\x85",
    "<|endoftext|>",
    "<|",
    "\0",
    "a" * 90,
    " " * 70,
    "\n" * 77,
    "0" * 301,
    "-" * 999,
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return load_tokenizer()


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer) -> Vocabulary:
    return Vocabulary(spark.sparkContext, tokenizer)


@pytest.fixture(scope="module")
def packed(tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    return lambda text: np.array(
        reference.encode(text or "", add_special_tokens=False).ids, TOKEN_DTYPE
    ).tobytes()


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=80).map(
        "".join
    ),
    st.floats(0, 1),
)
def test_concatenate_matches_reference_encoding_for_any_split(
    vocabulary, packed, text, split_fraction
):
    split_at = int(split_fraction * len(text))
    left, right = (
        np.frombuffer(vocabulary.encode_leaf(chunk), TOKEN_DTYPE)
        for chunk in (text[:split_at], text[split_at:])
    )
    assert vocabulary.concatenate(left, right).tobytes() == packed(text)


@pytest.mark.parametrize("leaf_bytes", [37, 16 * 1024])
def test_edge_case_rows_match_reference_encoding_and_round_trip(
    spark, tokenizer, packed, leaf_bytes
):
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_FRAGMENTS) * 15,
        "a" * 40_001,
        " " * 20_003,
        "語😀" * 4_000,
        prose(60_000, 1),
    ]
    texts += [
        prose(5_000, 2).replace(" ", ""),
        "<|endoftext|>" * 1_500,
        "x" + "0" * 33_333,
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, texts[5]),
        (None, texts[3]),
        (None, texts[3]),
        (None, "short"),
    ]
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer, leaf_bytes
    ).selectExpr("*", "tokens AS ids")
    result = decode_documents(encoded_df, tokenizer, "n_tokens", "ids").collect()
    expected = [
        (doc_id, len(packed(text)) // 4, packed(text), text or "")
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_decode_handles_null_unknown_and_truncated_tokens(spark, tokenizer, packed):
    rows = [
        (1, None),
        (2, packed("hi") + struct.pack("<I", 4_000_000_000)),
        (3, packed("😀")[:4]),
    ]
    result = decode_documents(
        spark.createDataFrame(rows, "doc_id long, tokens binary"), tokenizer
    ).collect()
    assert dict(result) == {1: "", 2: "hi", 3: "\N{REPLACEMENT CHARACTER}"}


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), load_tokenizer("word_bpe_49k.json"))


def test_round_trip_query_matches_reference_digests(spark, sample_data, packed):
    rows = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    expected = [
        (
            row["doc_id"],
            len(token_bytes) // 4,
            sha256(token_bytes).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in rows
        for token_bytes in [packed(row["text"])]
    ]
    assert sorted(
        map(tuple, token_round_trip(spark, str(sample_data / "sf0.01")).collect())
    ) == sorted(expected)

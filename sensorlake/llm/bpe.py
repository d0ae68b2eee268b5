"""Byte-pair encoding (BPE) and decoding for documents of any length, using a tree merge of encoded chunks."""

import os
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, sha2

from sensorlake.llm.arrays import get_binary_buffers
from sensorlake.llm.byte_pairs import TOKEN_DTYPE, Vocabulary
from sensorlake.llm.corpus import select_texts
from sensorlake.llm.tasks import map_batches, slice_batches

_LEAF_SCHEMA = "doc_id long, digest string, leaf int"


def load_tokenizer(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a `tokenizers` JSON file as a string. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def encode_documents(
    documents_df: DataFrame, tokenizer_json: str, leaf_bytes: int = 16 * 1024
) -> DataFrame:
    """Tokenize each (doc_id, text) row into doc_id, n_tokens and `tokens`, packed as little-endian 32-bit integers.

    The token ids match those from tokenizing the whole text at once, without added tokens, truncation or padding.
    Texts longer than `leaf_bytes` are recursively split in half at character boundaries, ignoring word boundaries.
    The resulting leaves are repartitioned across the cluster and encoded in parallel. Adjacent leaves are then
    merged up the tree, re-encoding a window around each boundary that grows until it matches both sides.

    Null and empty texts have no tokens. Every input row produces an output row, even if its id is null or duplicated.
    """
    texts_df = select_texts(documents_df)
    vocabulary = Vocabulary(documents_df.sparkSession.sparkContext, tokenizer_json)
    is_long = octet_length("text") > leaf_bytes
    short_encoded_df = map_batches(
        texts_df.filter(~is_long),
        _encode_batches,
        "doc_id long, tokens binary",
        vocabulary=vocabulary,
    )

    long_texts_df = texts_df.filter(is_long).withColumn("digest", sha2("text", 256))
    leaves_df = map_batches(
        long_texts_df,
        _split_into_leaves,
        f"{_LEAF_SCHEMA}, text string",
        leaf_bytes=leaf_bytes,
    )
    repartitioned_df = leaves_df.repartition("doc_id", "digest", "leaf")
    encoded_leaves_df = map_batches(
        repartitioned_df,
        _encode_batches,
        f"{_LEAF_SCHEMA}, tokens binary",
        vocabulary=vocabulary,
    )
    sorted_leaves_df = encoded_leaves_df.repartition(
        "doc_id", "digest"
    ).sortWithinPartitions("doc_id", "digest", "leaf")
    long_encoded_df = map_batches(
        sorted_leaves_df,
        _merge_leaf_tokens,
        "doc_id long, tokens binary",
        vocabulary=vocabulary,
    )
    return short_encoded_df.union(long_encoded_df).selectExpr(
        "doc_id", f"length(tokens) div {TOKEN_DTYPE.itemsize} AS n_tokens", "tokens"
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_json: str, *passthrough_cols: str
) -> DataFrame:
    """Decode each (doc_id, tokens) row into doc_id, `passthrough_cols` and `text`, keeping special tokens.

    Null or empty tokens decode to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = Vocabulary(encoded_df.sparkSession.sparkContext, tokenizer_json)
    tokens_df = encoded_df.select(
        "doc_id", *passthrough_cols, coalesce("tokens", lit(b"")).alias("tokens")
    )
    return map_batches(
        tokens_df,
        _decode_batches,
        f"{tokens_df.drop('tokens').schema.toDDL()}, text string",
        vocabulary=vocabulary,
    )


def _passthrough_columns(batch, excluded_col: str) -> dict:
    return {name: batch[name] for name in batch.schema.names if name != excluded_col}


def _encode_batches(batches, vocabulary: Vocabulary) -> Iterator[dict]:
    for batch in slice_batches(batches):
        yield _passthrough_columns(batch, "text") | {
            "tokens": [
                vocabulary.encode_leaf(text) for text in batch["text"].to_pylist()
            ]
        }


def _split_into_leaves(batches, leaf_bytes: int) -> Iterator[dict]:
    def split_text(text: str) -> list[str]:
        if (
            len(text) == 1
            or len(text) <= leaf_bytes
            and len(text.encode()) <= leaf_bytes
        ):
            return [text]
        return split_text(text[: len(text) // 2]) + split_text(text[len(text) // 2 :])

    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        indexed_leaves = (
            (row_idx, *leaf)
            for row_idx, text in enumerate(texts)
            for leaf in enumerate(split_text(text))
        )
        row_indices, leaf_indices, leaf_texts = zip(*indexed_leaves)
        yield _passthrough_columns(
            batch.drop_columns(["text"]).take(list(row_indices)), "text"
        ) | {"leaf": leaf_indices, "text": leaf_texts}


def _merge_leaf_tokens(batches, vocabulary: Vocabulary) -> Iterator[dict]:
    def merge_leaves(leaves: list[np.ndarray]) -> np.ndarray:
        mid = len(leaves) // 2
        return (
            vocabulary.concatenate(
                merge_leaves(leaves[:mid]), merge_leaves(leaves[mid:])
            )
            if mid
            else leaves[0]
        )

    rows = (
        row
        for batch in slice_batches(batches, by="tokens")
        for row in batch.to_pylist()
    )
    for (doc_id, _), doc_rows in groupby(rows, itemgetter("doc_id", "digest")):
        # An input row that occurs n times produces n copies of each leaf.
        copies_by_leaf = [
            [row["tokens"] for row in leaf_rows]
            for _, leaf_rows in groupby(doc_rows, itemgetter("leaf"))
        ]
        tokens = merge_leaves(
            [np.frombuffer(copies[0], TOKEN_DTYPE) for copies in copies_by_leaf]
        ).tobytes()
        for _ in copies_by_leaf[0]:
            yield {"doc_id": [doc_id], "tokens": [tokens]}


def _decode_batches(batches, vocabulary: Vocabulary) -> Iterator[dict]:
    for batch in slice_batches(batches, by="tokens"):
        packed, row_offsets = get_binary_buffers(batch["tokens"])
        text_bytes, token_offsets = vocabulary.spell(packed.view(TOKEN_DTYPE))
        text_spans = pairwise(token_offsets[row_offsets // TOKEN_DTYPE.itemsize])
        yield _passthrough_columns(batch, "tokens") | {
            "text": [
                text_bytes[start:end].tobytes().decode(errors="replace")
                for start, end in text_spans
            ]
        }

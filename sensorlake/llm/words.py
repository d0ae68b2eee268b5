"""Vectorized word tokenization and hashing of Arrow text columns, without a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    sizes_to_offsets,
    get_binary_buffers,
    reduce_segments,
    concat_ranges,
    scramble,
)

# Translation tables that map every word delimiter byte to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ASCII_LOWER_TABLE = CASE_SENSITIVE_TABLE.lower()
_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_letters + string.digits else 32
    for b in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def word_hashes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and each text's offsets into that array."""
    data, text_offsets = get_binary_buffers(pc.binary_replace_slice(texts, 0, 0, " "))
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    is_word_byte = np.frombuffer(normalized, np.uint8) != 32
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[0::2].copy()
    sizes = edges[1::2] - starts
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return scramble(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_words], tail_counts) + tail_offsets,
        np.repeat(sizes[long_words], tail_counts) - tail_offsets,
    )
    hashes[long_words] += reduce_segments(
        np.add, tail_hashes, sizes_to_offsets(tail_counts)
    )
    return hashes, np.searchsorted(starts, text_offsets)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_hashes`, but for case-insensitive runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "
    )
    return word_hashes(normalized, _ALPHANUMERIC_TABLE)

"""Jaccard similarity bounds that prefilter pairs using a small sketch of each set, with no false negatives.

Thresholds are integer percentages, so all comparisons use integer arithmetic. The columns on one side of a pair are
prefixed with `other_`, unless `prefixes` specifies both prefixes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, pmod, shiftright

from sensorlake.llm.arrays import reduce_segments

PAIR_PREFIXES = ("", "other_")


def add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def bitmap_columns(bitmap_words: int) -> list[str]:
    return [f"bits_{i}" for i in range(bitmap_words)]


def build_parity_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray, bitmap_words: int
) -> dict[str, np.ndarray]:
    """Build a bitmap of `bitmap_words` longs for each set of 64-bit hashes, in which every element flips one bit."""
    bit_masks = np.uint64(1) << (hashes & 63)
    word_indices = (hashes >> 6).astype(np.uint8) % bitmap_words
    parity_words = (
        reduce_segments(np.bitwise_xor, bit_masks * (word_indices == i), offsets).view(
            np.int64
        )
        for i in range(bitmap_words)
    )
    return dict(zip(bitmap_columns(bitmap_words), parity_words))


def pair_columns(name: str, prefixes: tuple[str, str]) -> list[Column]:
    return [col(prefix + name) for prefix in prefixes]


def meets_similarity_threshold(
    overlap: Column, percent: int, prefixes: tuple[str, str] = PAIR_PREFIXES
) -> Column:
    """Check whether sets of `size` and `other_size` that share `overlap` elements meet the Jaccard threshold."""
    size, other_size = pair_columns("size", prefixes)
    return overlap.cast("long") * (100 + percent) >= percent * (
        size.cast("long") + other_size
    )


def length_filter(percent: int, prefixes: tuple[str, str] = PAIR_PREFIXES) -> Column:
    return meets_similarity_threshold(
        least(*pair_columns("size", prefixes)), percent, prefixes
    )


def bitmap_filter(
    percent: int, bitmap_words: int, prefixes: tuple[str, str] = PAIR_PREFIXES
) -> Column:
    """Check whether a pair can meet the threshold given the Hamming distance between its parity bitmaps.

    Each differing bit implies an element that belongs to only one of the sets (Sandes et al., 2020).
    """
    hamming_distance = sum(
        expr(f"bit_count({prefixes[0]}{name} ^ {prefixes[1]}{name})")
        for name in bitmap_columns(bitmap_words)
    )
    size, other_size = pair_columns("size", prefixes)
    return meets_similarity_threshold(
        shiftright(size + other_size - hamming_distance, 1), percent, prefixes
    )


def in_group_sample(member: Column, group_size: Column, sample_size: int) -> Column:
    """Return a filter that deterministically samples about `sample_size` members per group, or all of a smaller one."""
    return pmod(member, group_size) < sample_size

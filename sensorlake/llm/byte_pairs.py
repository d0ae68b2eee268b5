"""A byte-level BPE vocabulary as tasks use it: to encode, to spell out ids, and to mend the seam of two encodings."""

import json
from collections.abc import Callable
from functools import partial
from operator import methodcaller

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkContext
from tokenizers import Tokenizer

from sensorlake.llm.arrays import get_binary_buffers

TOKEN_DTYPE = np.dtype("<u4")

# How a byte-level tokenizer splits a text into words, which are merged each by itself.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a vocabulary file writes as themselves. The others are written, in order, as the characters from 256 on.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# The split looks at most four characters around a place, so this many equal tokens rule out its effects.
_AGREEING_TOKENS = 16


def _check_supported(parts: dict) -> None:
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    byte_level = (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
    )
    stripping = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in parts["added_tokens"]
    )
    if (
        not byte_level
        or stripping
        or parts["normalizer"]
        or splitter["add_prefix_space"]
        or model.get("dropout")
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be used"
        )
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged != sorted(merged):
        raise ValueError("the token ids must rise in the order of the merges")


class _LazyBroadcastValue:
    """Stands for `build(*args, **kwargs)` in a broadcast, so that only the workers that read it hold the object."""

    def __init__(self, build: Callable, *args, **kwargs):
        self._build = partial(build, *args, **kwargs)

    def __reduce__(self) -> tuple:
        return self._build, ()


class Vocabulary:
    """The definition of a `tokenizers` file, broadcast in parts that each worker loads once and only if needed."""

    def __init__(self, context: SparkContext, definition: str):
        parts = json.loads(definition)
        _check_supported(parts)
        unprintable = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        ordinary = (
            (token, at)
            for token, at in parts["model"]["vocab"].items()
            if token not in special
        )
        ranks = {
            token.translate(unprintable).encode("latin-1"): at for token, at in ordinary
        }
        spelled = {at: token for token, at in ranks.items()} | {
            at: token.encode() for token, at in special.items()
        }
        unbounded = json.dumps(parts | {"truncation": None, "padding": None})

        self._agreeing = max(
            [_AGREEING_TOKENS, *(len(token.encode()) for token in special)]
        )
        by_id = [spelled.get(at, b"") for at in range(max(spelled) + 2)]
        self._spellings = context.broadcast(pa.array(by_id, pa.large_binary()))
        # Both give the same ids. The first is three times as fast, but only the second copes with words of any length.
        self._fast = context.broadcast(
            _LazyBroadcastValue(
                tiktoken.Encoding,
                "leaves",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special,
            )
        )
        self._sturdy = context.broadcast(
            _LazyBroadcastValue(methodcaller("from_str", unbounded), Tokenizer)
        )

    def encode_leaf(self, text: str) -> bytes:
        """The packed ids of a text of bounded length."""
        return (
            self._fast.value.encode_to_numpy(text, allowed_special="all")
            .astype(TOKEN_DTYPE)
            .tobytes()
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the tokens, and each token's bounds among them. An unknown id has no bytes."""
        spellings = self._spellings.value
        return get_binary_buffers(spellings.take(np.minimum(ids, len(spellings) - 1)))

    def _is_within_character(self, token: int) -> bool:
        return self._spellings.value[token].as_py()[0] & 0xC0 == 0x80

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts in a row, from the encoding of each.

        A window around the seam is encoded anew, and doubled until the result begins as the left side did and ends
        as the right side did. That suffices, because a sequence is a word's encoding exactly if every two
        neighbouring tokens are the encoding of their own text.
        """
        ids = np.concatenate([left, right])
        agreeing = self._agreeing
        reach = 2 * agreeing
        while True:
            start = max(0, len(left) - reach)
            end = min(len(ids), len(left) + reach)
            while start > 0 and self._is_within_character(ids[start]):
                start -= 1
            while end < len(ids) and self._is_within_character(ids[end]):
                end += 1
            old = ids[start:end]
            window = self.spell(old)[0].tobytes().decode()
            new = np.array(
                self._sturdy.value.encode(window, add_special_tokens=False).ids,
                TOKEN_DTYPE,
            )
            left_agrees = start == 0 or np.array_equal(new[:agreeing], old[:agreeing])
            right_agrees = end == len(ids) or np.array_equal(
                new[-agreeing:], old[-agreeing:]
            )
            if left_agrees and right_agrees:
                return np.concatenate([ids[:start], new, ids[end:]])
            reach *= 2

"""Secret scanning for text, including credentials nested in URL, Unicode, base64 or compressed encodings."""

import re
from collections import deque
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame

from sensorlake.llm.corpus import select_texts
from sensorlake.llm.encodings import Layer, unwrap
from sensorlake.llm.tasks import map_batches, slice_batches

# Secret kind -> (regex pattern, minimum length of the pattern's last capture group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_SCHEMA = (
    "doc_id long, findings array<struct<start long, kind string, end long, encodings array<string>>>,"
    " n_layers long, is_bomb boolean"
)
_MAX_OPEN_WINDOWS = 4


def scan_secrets(documents: DataFrame, bomb_chars: int = 32 * 1024 * 1024) -> DataFrame:
    """Return one row per (doc_id, text) row, with the `findings` that match `RULES` in the text or its decoded layers.

    Layers waiting to be scanned are held in a queue. Encoded content in each layer is decoded and enqueued, to any
    depth, until nothing new appears. Content already seen at the same span is skipped, which prevents cycles.

    Each finding gives the code point range to redact in the original text (end exclusive) and the `encodings` that
    were decoded, outermost first; the list is empty for plaintext secrets. Findings are ordered by start and kind.

    `is_bomb` flags a text whose decoded layers exceed its budget: 16 times its length plus `bomb_chars`. Compressed
    streams are still scanned to the end, in overlapping windows of that size, and do not consume the budget of
    sibling layers. A flagged text should still be treated as unsafe because the scan bounds its memory use: escapes
    and base64 in a text or window are decoded only up to its own budget, nested streams are decompressed only while
    the open ones fit in four windows, and a secret or stream longer than the overlap may be truncated at a window
    boundary.

    Null and empty texts have no findings. Rows are scanned independently, so null or duplicate ids are safe.
    """
    return map_batches(
        select_texts(documents), _scan_batches, _SCHEMA, bomb_chars=bomb_chars
    )


def _scan_batches(batches, bomb_chars: int) -> Iterator[dict]:
    for batch in slice_batches(batches):
        findings, n_layers, is_bomb = zip(
            *(_scan_layers(text, bomb_chars) for text in batch["text"].to_pylist())
        )
        yield {
            "doc_id": batch["doc_id"],
            "findings": findings,
            "n_layers": n_layers,
            "is_bomb": is_bomb,
        }


def _iter_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        yield from (
            (kind, match)
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        )


def _max_decoded_chars(text: str, bomb_chars: int) -> int:
    return 16 * len(text) + bomb_chars


def _iter_nested_layers(
    root: Layer, remaining_chars: int, window_size: int, seen: set
) -> Iterator[Layer]:
    """Yield the unseen layers nested in `root`, breadth first.

    Decompressed layers do not count against `remaining_chars` and are not decoded further here.
    """
    queue = deque([root])
    while queue:
        for child in unwrap(queue.popleft(), window_size):
            dedup_key = (
                sha256(child.text.encode()).digest(),
                child.original_span(0, len(child.text)),
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                yield child
                if not child.is_inflated() and len(child.text) <= remaining_chars:
                    queue.append(child)
                    remaining_chars -= len(child.text)


def _iter_all_layers(text: str, bomb_chars: int) -> Iterator[Layer]:
    """Yield the text and its decoded layers, finishing each decompressed window before the next to limit memory use."""
    root = Layer(text)
    seen = set()
    budget = _max_decoded_chars(text, bomb_chars)
    yield root
    stack = [(_iter_nested_layers(root, budget, budget + 1, seen), 0)]
    while stack:
        layers, buffered_chars = stack[-1]
        if (layer := next(layers, None)) is None:
            stack.pop()
            continue
        yield layer
        if layer.is_inflated() and buffered_chars < _MAX_OPEN_WINDOWS * budget:
            layer_budget = max(budget, _max_decoded_chars(layer.text, bomb_chars))
            stack.append(
                (
                    _iter_nested_layers(layer, layer_budget, budget + 1, seen),
                    buffered_chars + len(layer.text),
                )
            )


def _scan_layers(text: str, bomb_chars: int) -> tuple[list[tuple], int, bool]:
    findings, n_layers, n_chars = {}, 0, 0
    for layer in _iter_all_layers(text, bomb_chars):
        n_layers = n_layers + 1
        n_chars = n_chars + len(layer.text)
        for kind, match in _iter_rule_matches(layer.text):
            start, end = layer.original_span(*match.span())
            encodings = layer.encodings()
            findings[start, kind, end] = min(
                findings.get((start, kind, end), encodings), encodings, key=len
            )
    kinds = list(RULES)
    sorted_spans = sorted(
        findings, key=lambda span: (span[0], kinds.index(span[1]), span[2])
    )
    return (
        [(*span, findings[span]) for span in sorted_spans],
        n_layers,
        n_chars - len(text) > _max_decoded_chars(text, bomb_chars),
    )

"""Decode one layer of encoding at a time, mapping decoded characters back to their source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so binary layers can be scanned like text layers.
"""

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import zstandard

_PERCENT_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
# JSON, JavaScript and Python escapes, HTML character references, full-width forms and zero-width characters.
_UNICODE_ESCAPE = re.compile(
    r"(?=[\\%&\uff01-\uff5e\u200b-\u200d\u2060\ufeff])"
    r"(?:[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|\\u\{([0-9A-Fa-f]{1,6})\}"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|(?P<wide>[\uff01-\uff5e])|[\u200b-\u200d\u2060\ufeff])"
)
_ESCAPE_MARKER = re.compile(r"[\\%&\uff01-\uff5e\u200b-\u200d\u2060\ufeff]")
# Standard or URL-safe Base64, optionally line-wrapped as in MIME and PEM. The shortest secret encodes to 16 digits.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_BASE64_DIGITS = re.compile(r"[\w+/-]+", re.ASCII)
# Magic bytes of each supported compression format.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>^\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
    r"|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_COMPRESSION_MARKERS = ("\x1f", "\x28\xb5", "1AY&SY", "7zXZ")
_CHUNKS_PER_WINDOW = 4


@dataclass(frozen=True)
class Layer:
    """A text, the outer layer it was decoded from, and a function that maps its spans to the outer layer."""

    text: str
    outer: "Layer | None" = None
    encoding: str = ""
    outer_span: Callable[[int, int], tuple[int, int]] | None = None

    def _outward(self) -> Iterator["Layer"]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        for layer in self._outward():
            start, end = layer.outer_span(start, end)
        return start, end

    def is_inflated(self) -> bool:
        return self.encoding in _COMPRESSION_MAGIC.groupindex

    def encodings(self) -> list[str]:
        return [layer.encoding for layer in self._outward()][::-1]


def unwrap(layer: Layer, window_size: int) -> Iterator[Layer]:
    """Yield every non-empty layer produced by a single decoding step.

    Decompressed output longer than `window_size` characters is split into windows of that size with 25% overlap.
    """
    for decoded in (
        _decode_escaped_lines(layer),
        _decode_base64_runs(layer),
        _decompress_streams(layer, window_size),
    ):
        yield from (inner for inner in decoded if inner.text)


def _decode_escaped_lines(layer: Layer) -> Iterator[Layer]:
    """Unescape whole lines, since a secret may be only partially escaped but never spans lines."""
    if not _ESCAPE_MARKER.search(layer.text):
        return
    for line in re.finditer(r"[^\n]+", layer.text):
        for encoding, pattern in (
            ("url", _PERCENT_ESCAPE),
            ("unicode", _UNICODE_ESCAPE),
        ):
            if escapes := list(pattern.finditer(layer.text, *line.span())):
                yield _build_unescaped_layer(layer, encoding, escapes, *line.span())


def _decode_escape(escape: re.Match) -> str:
    if escape.lastindex is None:
        return ""
    if escape.lastgroup == "wide":
        return chr(ord(escape[0]) - 0xFEE0)
    code_point = int(
        escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16
    )
    return (
        "\ufffd"
        if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF
        else chr(code_point)
    )


def _build_unescaped_layer(
    layer: Layer, encoding: str, escapes: list[re.Match], line_start: int, line_end: int
) -> Layer:
    parts = []
    inner_offsets = [0]
    outer_offsets = [line_start]
    for escape in escapes:
        parts.append(
            layer.text[outer_offsets[-1] : escape.start()] + _decode_escape(escape)
        )
        inner_offsets.append(inner_offsets[-1] + len(parts[-1]))
        outer_offsets.append(escape.end())

    def to_outer_span(start: int, end: int) -> tuple[int, int]:
        first_part = bisect_right(inner_offsets, start) - 1
        last_part = bisect_right(inner_offsets, end - 1) - 1
        outer_end = outer_offsets[last_part] + end - inner_offsets[last_part]
        if last_part < len(escapes) and outer_end > escapes[last_part].start():
            outer_end = escapes[last_part].end()
        return outer_offsets[first_part] + start - inner_offsets[first_part], outer_end

    return Layer(
        "".join(parts) + layer.text[outer_offsets[-1] : line_end],
        layer,
        encoding,
        to_outer_span,
    )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each Base64 run at all four alignments, since it may be prefixed by a path or a name."""
    for run in _BASE64.finditer(layer.text):
        if run[0].isalpha() and (run[0][1:].islower() or run[0].isupper()):
            continue
        lines = list(_BASE64_DIGITS.finditer(layer.text, *run.span()))
        for alignment in range(4):
            yield _build_base64_layer(layer, lines, alignment, run.end())


def _build_base64_layer(
    layer: Layer, lines: list[re.Match], alignment: int, padded_end: int
) -> Layer:
    digits = "".join(line[0] for line in lines)[alignment:]
    line_offsets = [-alignment]
    for line in lines[:-1]:
        line_offsets.append(line_offsets[-1] + len(line[0]))
    decoded = base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )

    def to_outer_offset(digit_idx: int) -> int:
        line_idx = bisect_right(line_offsets, digit_idx) - 1
        return lines[line_idx].start() + digit_idx - line_offsets[line_idx]

    def to_outer_span(start: int, end: int) -> tuple[int, int]:
        return to_outer_offset(start * 4 // 3), (
            padded_end
            if end == len(decoded)
            else to_outer_offset((end * 4 - 1) // 3) + 1
        )

    return Layer(decoded.decode("latin-1"), layer, "base64", to_outer_span)


def _decompress_chunks(
    encoding: str, data: bytes, chunk_size: int
) -> Iterator[tuple[bytes, int]]:
    """Decompress the stream at the start of `data` in `chunk_size`-byte chunks, until EOF or a corrupt chunk.

    Yields (chunk, compressed size of the stream). The size is `len(data)` until the end of the stream is known.
    """
    with suppress(OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        if encoding == "zstd":
            reader = zstandard.ZstdDecompressor().stream_reader(data)
            while len(chunk := reader.read(chunk_size)) == chunk_size:
                yield chunk, len(data)
            yield chunk, len(data)
            return
        codecs = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}
        decompressor = (
            codecs[encoding]()
            if encoding in codecs
            else zlib.decompressobj(zlib.MAX_WBITS | 32)
        )
        unconsumed = data
        while (
            chunk := decompressor.decompress(unconsumed, chunk_size)
        ) and not decompressor.eof:
            yield chunk, len(data)
            unconsumed = b"" if encoding in codecs else decompressor.unconsumed_tail
        yield chunk, len(data) - len(decompressor.unused_data)


def _windows(chunks: Iterator[bytes]) -> Iterator[str]:
    """Concatenate chunks into sliding windows that overlap by one chunk."""
    buffer = []
    for chunk in filter(None, chunks):
        if len(buffer) == _CHUNKS_PER_WINDOW:
            yield "".join(buffer)
            del buffer[:-1]
        buffer.append(chunk.decode("latin-1"))
    yield "".join(buffer)


def _decompress_streams(layer: Layer, window_size: int) -> Iterator[Layer]:
    """Decompress each embedded stream into windows.

    Every decompressed span maps to the whole compressed stream, so a first pass finds where the stream ends.
    """
    if not layer.text.startswith("\x78") and not any(
        marker in layer.text for marker in _COMPRESSION_MARKERS
    ):
        return
    chunk_size = -(-window_size // _CHUNKS_PER_WINDOW)
    for magic in _COMPRESSION_MAGIC.finditer(layer.text):
        encoding, data = magic.lastgroup, layer.text[magic.start() :].encode(
            "latin-1", "replace"
        )
        if compressed_size := min(
            (size for _, size in _decompress_chunks(encoding, data, chunk_size)),
            default=0,
        ):
            stream_span = (magic.start(), magic.start() + compressed_size)
            for text in _windows(
                chunk for chunk, _ in _decompress_chunks(encoding, data, chunk_size)
            ):
                yield Layer(
                    text,
                    layer,
                    encoding,
                    lambda start, end, stream_span=stream_span: stream_span,
                )

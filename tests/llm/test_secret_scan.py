import base64
import bz2
import gzip
import lzma
import re
import zlib
from hashlib import sha256
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest
import zstandard

from sensorlake.llm import secret_scan
from sensorlake.llm.encodings import Layer
from sensorlake.llm.queries import secret_spans
from sensorlake.llm.secret_scan import scan_secrets
from tests.llm.texts import collect_by_id, documents, prose

# All credentials in this file are fake test values.
ASSIGNMENT = "password=madeUp123"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX_KEY = "0123456789abcdef" * 2


def encode_base64(content: str | bytes) -> str:
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def escape_characters(text: str, template: str) -> str:
    return "".join(template.format(ord(character)) for character in text)


def scan(text: str) -> list[tuple[str, str, list[str]]]:
    findings, _, _ = secret_scan._scan_layers(text, 10**6)
    return [
        (kind, text[start:end], encodings) for start, kind, end, encodings in findings
    ]


def test_plaintext_secrets_require_minimum_length():
    text = f"😀 API_KEY\": 'abcdef' token=short {ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX_KEY[:24]} {HEX_KEY[:23]}"
    assert scan(text) == [
        ("assign", "API_KEY\": 'abcdef", []),
        ("access", ACCESS_KEY, []),
        ("hex", HEX_KEY[:24], []),
    ]


def test_rejected_match_still_consumes_input():
    assert scan("secret: token: abcdefgh") == []


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (quote(ASSIGNMENT), ["url"]),
        (quote(quote(escape_characters(ASSIGNMENT, "%{:02x}"))), ["url"] * 3),
        (escape_characters(ASSIGNMENT, "\\u{:04X}"), ["unicode"]),
        (escape_characters(ASSIGNMENT, "&#{};"), ["unicode"]),
        (
            "".join(chr(ord(character) + 0xFEE0) for character in ASSIGNMENT),
            ["unicode"],
        ),
        ("\N{ZERO WIDTH SPACE}".join(ASSIGNMENT), ["unicode"]),
        (encode_base64(ASSIGNMENT), ["base64"]),
        (encode_base64(encode_base64(encode_base64(ASSIGNMENT + "4"))), ["base64"] * 3),
        (
            encode_base64(gzip.compress(ASSIGNMENT.encode(), mtime=0)),
            ["base64", "gzip"],
        ),
        (
            encode_base64(zlib.compress(encode_base64(ASSIGNMENT).encode())),
            ["base64", "zlib", "base64"],
        ),
        (
            encode_base64(
                zstandard.compress(
                    b"mad " * 99 + b"password " * 99 + ASSIGNMENT.encode()
                )
            ),
            ["base64", "zstd"],
        ),
        (
            encode_base64(bz2.compress(lzma.compress(ASSIGNMENT.encode() + b" " * 99))),
            ["base64", "bzip2", "xz"],
        ),
        (
            escape_characters(
                encode_base64(
                    gzip.compress(
                        escape_characters(ASSIGNMENT, "\\x{:02x}").encode(), mtime=0
                    )
                ),
                "%{:02X}",
            ),
            ["url", "base64", "gzip", "unicode"],
        ),
    ],
)
def test_encoded_secret_maps_to_source_span(hidden, encodings):
    assert scan(f"é😀 100% sure\nsee ({hidden}) there") == [
        ("assign", hidden, encodings)
    ]


def test_base64_span_covers_only_characters_encoding_the_secret():
    assert scan("/files/" + encode_base64(f"say {ACCESS_KEY} aloud")) == [
        ("access", encode_base64(f"say {ACCESS_KEY}")[5:], ["base64"])
    ]


def test_line_wrapped_base64_is_decoded_as_one_payload():
    wrapped = base64.encodebytes(b" " * 48 + ASSIGNMENT.encode() + b" " * 60).decode()
    assert scan(wrapped) == [("assign", wrapped[64:89], ["base64"])]


def test_plaintext_secret_next_to_escape_sequence_is_reported_once():
    assert scan(f"a%20b {ACCESS_KEY}") == [("access", ACCESS_KEY, [])]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer: Layer, _: int) -> list[Layer]:
        return [Layer(layer.text[::-1], layer, "mirror", lambda *span: span)]

    monkeypatch.setattr(secret_scan, "unwrap", reverse_layer)
    assert secret_scan._scan_layers("to and fro", 10**6) == ([], 3, False)


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, zstandard.compress, bz2.compress, lzma.compress],
)
def test_stream_exceeding_size_limit_is_fully_scanned(compress):
    tail = f"{prose(300, 1)} {ASSIGNMENT} {encode_base64(gzip.compress(ACCESS_KEY.encode(), mtime=0))}"
    encoded = encode_base64(compress(b" " * 3_000_000 + tail.encode()))
    assert [finding[:2] for finding in scan(f"see ({encoded}) there")] == [
        ("assign", encoded),
        ("access", encoded),
    ]


def test_decompression_bomb_does_not_block_decoding_of_sibling_layers():
    bomb = encode_base64(gzip.compress(b" " * 3_000_000))
    nested = encode_base64(encode_base64(encode_base64(ASSIGNMENT)))
    assert scan(f"{bomb} {nested}") == [("assign", nested, ["base64"] * 3)]


def test_secret_is_detected_across_window_boundaries():
    for offset in range(0, 8_000, 7):
        encoded = encode_base64(
            gzip.compress((" " * offset + ACCESS_KEY).ljust(8_000).encode())
        )
        findings, _, is_bomb = secret_scan._scan_layers(encoded, 1_000)
        assert is_bomb and findings == [(0, "access", len(encoded), ["base64", "gzip"])]


def test_scan_handles_edge_case_rows(spark):
    bomb = encode_base64(gzip.compress(b" " * 20_000_000))
    long_text = prose(400_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{bomb} {HEX_KEY}"),
        (4, f"{long_text} {encode_base64(HEX_KEY)}"),
    ]
    rows += [
        (5, "%ff \\ud800 H4sIAAAAAAAAAAAAAA"),
        (None, ASSIGNMENT),
        (None, ASSIGNMENT),
    ]
    scanned_df = scan_secrets(documents(spark, rows), bomb_chars=1_000_000)
    result = collect_by_id(scanned_df)
    assert scanned_df.count() == len(rows)
    assert {doc_id: len(row.findings) for doc_id, row in result.items()} == {
        1: 0,
        2: 0,
        3: 1,
        4: 1,
        5: 0,
        None: 1,
    }
    assert [doc_id for doc_id, row in result.items() if row.is_bomb] == [3]
    assert result[4].findings == [
        (len(long_text) + 1, "hex", len(rows[3][1]), ["base64"])
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes_on_sample_data(spark, sample_data):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_regex = re.compile(
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    result = collect_by_id(secret_spans(spark, str(sample_data / "sf0.01")))
    for row in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist():
        spans_by_kind = [
            [
                match.span()
                for match in assignment_regex.finditer(row["text"])
                if len(match[2]) >= 6
            ],
            [
                match.span()
                for match in re.finditer("AKIA[A-Z0-9]+", row["text"])
                if len(match[0]) >= 20
            ],
            [
                match.span()
                for match in re.finditer("[0-9a-f]+", row["text"])
                if len(match[0]) >= 24
            ],
        ]
        spans = sorted(
            (start, kind, end)
            for kind, kind_spans in enumerate(spans_by_kind)
            for start, end in kind_spans
        )
        serialized = ",".join(
            f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
            for start, kind, end in spans
        )
        assert result[row["doc_id"]][1:6] == (
            *map(len, spans_by_kind),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert any(row.spans for row in result.values())

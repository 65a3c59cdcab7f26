from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random
import re
import tracemalloc
import zlib
from contextlib import suppress
from urllib.parse import quote, unquote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import decoding, text_streams
from leadline.llm.secret_scan import find_secrets, scan_text_for_secrets
from tests.llm.corpus import documents, random_text

# All credentials in this file are synthetic test data.
SECRET = "password=made-up-value"
NAMES = ["Token", "api_KEY", "to\N{KELVIN SIGN}en", "secret"]
FRAGMENTS = [
    *NAMES,
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "AKIA",
    "MADEUP00",
    "0123456789ab",
    "🙂",
]


def b64(data: bytes | str) -> str:
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_plaintext_findings_equal_regex_matches_meeting_min_length(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (kind, match, min_length)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
    ]
    expected = {
        (kind, *match.span())
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    }
    assert {
        finding[:3] for finding in scan_text_for_secrets(text) if not finding[3]
    } == expected


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (quote(SECRET), ["url"]),
        (quote(quote(quote(SECRET))), ["url"] * 3),
        ("".join(f"\\u{ord(char):04x}" for char in SECRET), ["unicode"]),
        ("ｐａｓｓ\N{ZERO WIDTH SPACE}word&#61;made-up-valu\\x65", ["unicode"]),
        (b64(SECRET), ["base64"]),
        (b64(b64(quote(SECRET))), ["base64", "base64", "url"]),
        ("".join(f"%{ord(char):02X}" for char in b64(SECRET)), ["url", "base64"]),
        (b64(gzip.compress(b64(SECRET).encode())), ["base64", "gzip", "base64"]),
        (b64(gzip.compress(SECRET.encode())[:-6]), ["base64", "gzip"]),
        (
            base64.urlsafe_b64encode(zlib.compress(SECRET.encode())).decode(),
            ["base64", "zlib"],
        ),
        (b64(bz2.compress(SECRET.encode())), ["base64", "bzip2"]),
        (
            base64.encodebytes(lzma.compress(SECRET.encode())).decode().strip(),
            ["base64", "xz"],
        ),
        (b64(zstandard.compress(SECRET.encode())), ["base64", "zstd"]),
        (
            b64(gzip.compress(b" " * (2**20 - 10) + SECRET.encode() + b" " * 2**20)),
            ["base64", "gzip"],
        ),
    ],
    ids=lambda value: "-".join(value) if isinstance(value, list) else "",
)
def test_encoded_secrets_map_to_source_offsets(hidden, encodings):
    first_finding, *verbatim_findings = scan_text_for_secrets(f"🙂 é {hidden} end")
    assert first_finding == ("assign", 4, 4 + len(hidden), encodings)
    # xz and zstd store payloads this short uncompressed, so the secret is also detected before decompression.
    assert [finding[3] for finding in verbatim_findings] == [["base64"]] * (
        encodings[-1] in ("xz", "zstd")
    )


def test_reports_only_secret_span_within_base64_run():
    assert scan_text_for_secrets(b64(f"{' ' * 30}token=made-up-1{' ' * 30}")) == [
        ("assign", 40, 60, ["base64"])
    ]


@pytest.mark.parametrize("prefix", ["https://example.org/p/", "sig-", "id_", "x"])
def test_base64_is_found_after_any_prefix(prefix):
    assert scan_text_for_secrets(prefix + b64(SECRET)) == [
        ("assign", len(prefix), len(prefix + b64(SECRET)), ["base64"])
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_layer(layer, _limits):
        yield layer.child(
            lambda: [layer.head()[::-1]], lambda start, end: (start, end), "mirror"
        )

    monkeypatch.setattr(decoding, "_unwrap", reverse_layer)
    assert [layer.head() for layer in decoding.decode_layers("abc")] == ["abc", "cba"]


def test_decompression_bomb_is_reported_without_masking_adjacent_secrets():
    bomb = b64(gzip.compress(gzip.compress(bytes(50_000_000))))
    limits = decoding.DecodingLimits(max_stream_bytes=1 << 20)
    text = f"{bomb} {b64(SECRET)}"
    assert [finding[:3] for finding in scan_text_for_secrets(text, limits)] == [
        ("opaque", 0, len(bomb)),
        ("assign", len(bomb) + 1, len(text)),
    ]
    assert [
        finding[0]
        for finding in scan_text_for_secrets(b64(gzip.compress(text.encode())), limits)
    ] == ["assign", "opaque"]


def test_excessive_nesting_is_reported_without_masking_adjacent_secrets():
    assert [
        finding[0]
        for finding in scan_text_for_secrets(f"&{'amp;' * 10_000} {b64(b64(SECRET))}")
    ] == ["opaque", "assign"]


def test_secret_in_large_stream_is_found_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(decoding, "BLOCK_CHARACTERS", 1 << 18)
    encoded = b64(
        bz2.compress(b" " * 10_000_000 + b"token" + b" " * 10_000_000 + b"=made-up")
    )
    tracemalloc.start()
    findings = scan_text_for_secrets(encoded)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        findings == [("assign", 0, len(encoded), ["base64", "bzip2"])]
        and peak_bytes < 5_000_000
    )


def test_nested_stream_spanning_many_blocks_is_decompressed(monkeypatch):
    monkeypatch.setattr(decoding, "BLOCK_CHARACTERS", 1 << 16)
    inner = gzip.compress(f"{random_text(random.Random(0), 60_000)} {SECRET}".encode())
    findings = scan_text_for_secrets(b64(gzip.compress(base64.encodebytes(inner))))
    assert [(kind, encodings) for kind, _, _, encodings in findings] == [
        ("assign", ["base64", "gzip"] * 2)
    ]


def reference_decode(text, visited):
    """Return every text reachable by recursive decoding, processing each layer in memory without streaming."""
    if not text or text in visited:
        return visited
    visited.add(text)
    children = [
        unquote(text, "latin-1"),
        decoding.UNICODE_ESCAPE.sub(decoding.plain_character, text),
    ]
    for run in decoding.BASE64.findall(text):
        digits = re.sub(r"[\r\n=]", "", run)
        with suppress(ValueError):
            children.append(base64.urlsafe_b64decode(digits + "==").decode("latin-1"))
    for module in (gzip, zlib, bz2, lzma, zstandard):
        with suppress(Exception):
            children.append(module.decompress(text.encode("latin-1")).decode("latin-1"))
    for child in children:
        reference_decode(child, visited)
    return visited


@pytest.mark.parametrize("seed", range(40))
def test_nested_decoding_covers_reference_regardless_of_block_size(monkeypatch, seed):
    rng, text = random.Random(seed), SECRET
    for _ in range(rng.randint(1, 4)):
        data = f"{random_text(rng, rng.randint(0, 60), 'xyz')} {text} {random_text(rng, 5, 'xyz')}".encode()
        payload = rng.choice(
            [
                bytes,
                gzip.compress,
                zlib.compress,
                bz2.compress,
                lzma.compress,
                zstandard.compress,
            ]
        )(data)
        variants = [
            b64(payload),
            base64.encodebytes(payload).decode().replace("\n", "\r\n"),
            quote(b64(payload), safe=""),
        ]
        text = rng.choice(
            [*variants, "".join(rng.choice([f"&#{n};", f"\\x{n:02x}"]) for n in data)]
        )

    def collect_layers():
        return {"".join(layer.blocks()) for layer in decoding.decode_layers(text)}

    baseline_layers = collect_layers()
    findings = scan_text_for_secrets(text)
    assert baseline_layers >= reference_decode(text, set()) and "assign" in {
        finding[0] for finding in findings
    }
    monkeypatch.setattr(decoding, "BLOCK_CHARACTERS", 50)
    decompress = text_streams.inflated
    monkeypatch.setattr(
        text_streams,
        "inflated",
        lambda *args: re.findall("(?s).{1,37}", "".join(decompress(*args))),
    )
    assert (
        collect_layers() == baseline_layers and scan_text_for_secrets(text) == findings
    )


def test_scans_full_text_and_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "%zz \\ud800 &#9999999; x^ BZh AAAAAAAAAAAAAAAAA"),
        (4, SECRET),
        (4, SECRET),
    ]
    docs = documents(
        spark, [*rows, (None, "word " * 400_000 + SECRET)]
    ).withColumnRenamed("found", "secrets")
    scanned = find_secrets(docs).select("secrets").collect()
    assert [[finding.start for finding in row.secrets] for row in scanned] == [
        [],
        [],
        [],
        [0],
        [0],
        [2_000_000],
    ]
    assert find_secrets(documents(spark, [])).collect() == []

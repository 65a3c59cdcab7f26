from __future__ import annotations

import hashlib
import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadline.llm.backtracking import BacktrackingTokenizer
from leadline.llm.piece_model import PieceModel, format_byte_piece
from leadline.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    round_trip,
)
from leadline.llm.queries import piece_round_trip, read_corpus_table
from leadline.llm.tokens import resolve_vocabulary_file
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    sorted_rows,
    physical_plan,
    random_text,
)

FRAGMENTS = [
    *" \n\r\t\0▁.a制😀\ufffd\ufeff",
    "  ",
    " " * 15,
    "the",
    "ing",
    "<s>",
    "</s>",
    "<0x41>",
    "<unk>",
    "12",
    "===",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_file(None, DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PieceModel.read(resolve_vocabulary_file(None, DEFAULT_MODEL)))


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe_merge(text, scores):
    parts = list(text)
    while candidates := [
        n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in scores
    ]:
        pos = max(candidates, key=lambda n: (scores[parts[n] + parts[n + 1]], -n))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def write_model(
    path,
    scores,
    model_type=2,
    adds_space=1,
    drops_spaces=0,
    byte_fallback=1,
    user_defined=(),
):
    """Write a synthetic SentencePiece model with the given pieces and return its path."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    def encode_field(number, value):
        if isinstance(value, float):
            return encode_varint(number * 8 + 5) + struct.pack("<f", value)
        if isinstance(value, int):
            return encode_varint(number * 8) + encode_varint(value)
        return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value

    pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("</s>", 0, 3),
        *((text, 0, 4) for text in user_defined),
    ]
    pieces += [(format_byte_piece(n), 0, 6) for n in range(256) if byte_fallback]
    pieces += [(text, score, 1) for text, score in scores.items()]
    piece_fields = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + encode_field(2, float(score))
            + encode_field(3, kind),
        )
        for text, score, kind in pieces
    )
    trainer = encode_field(3, model_type) + encode_field(35, byte_fallback)
    normaliser = encode_field(3, adds_space) + encode_field(4, drops_spaces)
    path.write_bytes(
        b"".join(piece_fields) + encode_field(2, trainer) + encode_field(3, normaliser)
    )
    return str(path)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 3), max_size=25
    ),
    st.text("abc", max_size=60),
)
def test_backtracking_matches_reference_bpe_including_ties(scores, text):
    assert BacktrackingTokenizer(scores).split(text) == reference_bpe_merge(
        text, scores
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=30).map("".join)
)
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(text) == packed(library.encode(text))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 229, 153, 132, 259, 28705])
        | st.integers(0, 31_999),
        max_size=12,
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(packed(ids)) == (library.decode(ids) or "")


@pytest.mark.parametrize("adds_space", [0, 1])
def test_pieces_spanning_words_or_containing_unknown_characters(tmp_path, adds_space):
    scores = {"a": -9, "▁": -9, "a▁": -1, "a▁a": -2, "▁a": -3, "ab": -4, "bbb": -5}
    path = write_model(tmp_path / "small.model", scores, adds_space=adds_space)
    rng = random.Random(0)
    codec = PieceCodec(PieceModel.read(path))
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ("".join(rng.choices("ab ", k=12)) for _ in range(300)):
        assert codec.encode(text) == packed(reference.encode(text))
        assert codec.decode(codec.encode(text)) == reference.decode(
            reference.encode(text)
        )


@pytest.mark.parametrize("user_defined", [(), ("<t>", "<t>a", "▁▁", "b▁b", "+")])
@pytest.mark.parametrize("has_bytes", [0, 1])
@pytest.mark.parametrize("drops_spaces", [0, 1])
@pytest.mark.parametrize("adds_space", [0, 1])
def test_codec_respects_model_options(
    tmp_path, adds_space, drops_spaces, has_bytes, user_defined
):
    scores = {
        "a": -9,
        "b": -9,
        "▁": -9,
        "▁a": -1,
        "ab": -2,
        "▁ab": -3,
        "bb": -4,
        "a<": -5,
    }
    path = write_model(
        tmp_path / "small.model",
        scores,
        2,
        adds_space,
        drops_spaces,
        has_bytes,
        user_defined,
    )
    codec = PieceCodec(PieceModel.read(path))
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    fragments = [*"aabb   ▁+é制\t\n", "<t>", "<t", "<s>", "<unk>"]
    candidate_ids = [
        n
        for n in range(len(reference))
        if not reference.is_byte(n) or reference.id_to_piece(n) == "<0x20>"
    ]
    for _ in range(1000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        ids = rng.choices(candidate_ids, k=rng.randint(1, 4))
        assert codec.encode(text) == packed(reference.encode(text))
        assert codec.decode(packed(ids)) == reference.decode(ids)


def test_rejects_user_defined_piece_with_plain_space(tmp_path):
    with pytest.raises(ValueError, match="plain space"):
        PieceModel.read(
            write_model(tmp_path / "spaced.model", {"a": -1}, user_defined=["a  a"])
        )


def test_rejects_non_bpe_model(tmp_path):
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.read(
            write_model(tmp_path / "unigram.model", {"a": -1}, model_type=1)
        )


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_rows_and_long_texts_round_trip(spark, library):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        random_text(rng, 40_000),
        random_text(rng, 20_000).replace(" ", ""),
        " " * 50_001,
    ]
    rows = [(None if n == 1 else n // 2, text) for n, text in enumerate(texts)]
    docs = documents(spark, rows).withColumns({"ids": F.lit(1), "decoded": F.lit(2)})
    result = decode_pieces(encode_pieces(docs))
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES, "ids", "decoded"]
    assert "Exchange" not in physical_plan(result)
    expected = sorted_rows(
        (
            doc_id,
            packed(library.encode(text or "", add_bos=True, add_eos=True)),
            text or "",
        )
        for doc_id, text in rows
    )
    assert sorted_rows(result.select("doc_id", "ids", "decoded").collect()) == expected
    assert sorted_rows(round_trip(docs).collect()) == expected
    assert (
        decode_pieces(encode_pieces(documents(spark, []))).isEmpty()
        and round_trip(documents(spark, [])).isEmpty()
    )


def test_bos_and_eos_are_optional_and_invalid_ids_decode_to_null(spark, library):
    encoded = encode_pieces(documents(spark, [(1, "a b")]), begin=False, end=False)
    assert encoded.first().ids == packed(library.encode("a b"))
    df = spark.createDataFrame(
        [(None,), (b"\1\0\0",), (packed([32_000]),), (b"",)], "ids binary"
    )
    assert [row.decoded for row in decode_pieces(df).collect()] == [
        None,
        None,
        None,
        "",
    ]


def test_round_trip_query_digests_match_sentencepiece(spark, small_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc.text or "", add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        )
        return doc.doc_id, len(ids), *digests

    docs = read_corpus_table(spark, small_dir).collect()
    assert sorted_rows(piece_round_trip(spark, small_dir).collect()) == sorted_rows(
        map(build_expected_row, docs)
    )

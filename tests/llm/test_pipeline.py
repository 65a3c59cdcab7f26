from __future__ import annotations

import hashlib
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadline.llm import queries
from leadline.llm.tasks import store
from leadline.llm.tokens import resolve_vocabulary_file
from tests.llm.corpus import apply_random_edits, random_text, with_clashing_columns

RNG = random.Random(1)
CLEAN, COPIED, HOST, LETTER, ITEM = (
    random_text(RNG, word_count) for word_count in (30_000, 200, 200, 200, 20)
)
# The email address and token are synthetic test data.
TEXTS = [
    CLEAN,
    COPIED,
    COPIED,
    apply_random_edits(RNG, COPIED, 1),
    f"{HOST} {ITEM}",
    ITEM,
    f"a@b.org token=made-up {LETTER}",
    "123",
    "",
    None,
]


def write_tables(spark, folder, rows):
    rows = [
        (doc_id, text, "xx", None, text and len(text) or 0) for doc_id, text in rows
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    with_clashing_columns(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*enumerate(TEXTS), (1, COPIED), (None, COPIED)],
    )


def test_pipeline_applies_every_stage(spark, folder):
    docs = queries.read_corpus_table(spark, folder)
    input_dtypes, doc_ids_per_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name)
        assert docs.dtypes == input_dtypes
        doc_ids_per_stage.append(
            sorted((row.doc_id for row in docs.collect()), key=str)
        )
    assert doc_ids_per_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, None],
        [0, 1, 4, 5, 6],
        [0, 1, 4, 6],
        [0, 1, 4, 6],
    ]
    texts = {
        0: CLEAN,
        1: COPIED,
        4: f"{HOST} […]",
        6: f"[EMAIL] token=made-up {LETTER}",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in texts.items()
    }

    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    chunks = corpus_pipeline.run(spark, folder).collect()
    token_ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }
    assert {row.doc_id for row in chunks} == set(texts)
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(
                f"<{row.length}I", *token_ids[row.doc_id][row.start :][: row.length]
            )
        )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.document_secrets, (6, 1, 0, 0, sha256("assign:8:21"), "assign:8:21")),
        (queries.personal_data, (6, 1, 0, 0, 0, sha256("email:0:7"), "email:0:7")),
        (
            queries.repeated_passages,
            (2, len(COPIED.encode()), len(COPIED.encode()), 1, sha256("")),
        ),
        (queries.benchmark_overlap, (4, 220, 20, 1, sha256("7"), True)),
        (queries.near_duplicate_classes, (3, 196, 1)),
        (
            queries.document_shards,
            (0, len(CLEAN.encode()) + 8, zlib.crc32(CLEAN.encode()), "rows"),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports(spark, folder, query, expected):
    rows = query(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 2
    assert expected in [row[: len(expected)] for row in rows]

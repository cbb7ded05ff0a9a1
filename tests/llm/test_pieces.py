"""Encoding by backtracking gives the ids of the sentencepiece library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from eventide.llm import pieces, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: nulls, blanks, control and rare characters, text that looks
# like special pieces, and long runs without a word's end.
TEXTS = [None, "", " ", "  a  b ", "▁", "\n\n a\r\n\tb", "\0", "<s> </s> <unk> <0x41>", "ÀÉ ß 日本語 ☃ 𝒳𝒴",
         "é ​", " " * 70_000, "\n" * 5_000 + "\t" * 5_000, "ab" * 30_000, "the " * 20_000, "日本" * 9_000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return pieces.PieceModel(file.read())


def test_whole_texts_encode_and_decode_as_in_the_library(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.encode_and_decode(documents, MODEL).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["ids"] == library.encode(TEXTS[row["doc_id"]] or "")
        assert row["text"] == library.decode(row["ids"])
    apart = pieces.decode_documents(pieces.encode_documents(documents, MODEL), MODEL).collect()
    assert sorted(apart) == sorted(found)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_and_decode(documents, MODEL).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="ab .\n▁eth", max_size=40), st.text(max_size=30)), max_size=5))
def test_any_text(model, library, texts):
    assert [i.tolist() for i in model.encode(texts)] == [library.encode(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 600), max_size=12))
def test_any_ids_decode(model, library, ids):
    assert model.decode(ids) == library.decode(ids)


def test_pieces_stand_beside_each_other_as_merging_leaves_them(model, library):
    """Of every two common pieces, also ones that the merging would never leave so."""
    common = range(200, 320)
    for left in common:
        for right in common:
            text = model.pieces[left] + model.pieces[right]
            stay = [int(model.ids[n]) for n in (left, right)]
            # A leading line end keeps the library's own blank away from the text.
            merged = library.encode("\n" + text.replace("▁", " "))[2:]
            assert model.side_by_side(left * (model.other + 1) + right) == (merged == stay)


def test_query_gives_checksums(spark, scratch_dir, library):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    for row in queries.document_pieces(spark, scratch_dir).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coder():
    with open(FILE) as f:
        return bpe.ChunkEncoder(bpe.Vocabulary(f.read()), reuse_bytes=20_000)


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(FILE)


PARTS = ["the ", "don't", "  ", "\n", "\t", " \r\n ", "é", "日本", " ", "\u0085", "\x1c", "1234", "!?",
         "<|endoftext|>", "<|end", "word " * 20, "x" * 50, "‍", "😀", "\0", " ", "'S"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40), st.integers(1, 9))
def test_same_ids_as_the_whole_text(coder, plain, parts, bits):
    text = "".join(parts)
    old, bpe.CHUNK_BITS = bpe.CHUNK_BITS, bits
    try:
        ids = coder.ids(text)
    finally:
        bpe.CHUNK_BITS = old
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert coder.vocabulary.text(ids) == plain.decode(ids.tolist(), skip_special_tokens=False) == text


def test_shared_passages_give_shared_chunks():
    draw = random.Random(4)
    passage = " ".join(str(draw.random()) for _ in range(400))
    a, b = ("".join(map(str, (draw.random(), " ", passage, draw.random()))) for _ in range(2))
    assert "".join(bpe.chunks(a)) == a
    assert len(set(bpe.chunks(a)) & set(bpe.chunks(b))) >= len(bpe.chunks(a)) - 3


def test_bytes_that_are_no_text(coder, plain):
    ids = np.array([coder.vocabulary.ids("é")[0], 230, 97], dtype="<u4")
    assert coder.vocabulary.text(ids) == plain.decode(ids.tolist(), skip_special_tokens=False)


def test_documents_come_back(spark):
    rows = [(1, "One\ntwo  three"), (2, None), (3, ""), (3, ""), (4, "word " * 50_000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'n' as ids")
    back = bpe.decode_documents(bpe.encode_documents(docs, FILE), FILE).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(d), t or "") for d, t in rows)
    assert bpe.encode_documents(docs.limit(0), FILE).count() == 0


@pytest.mark.parametrize("blanks", [" " * 1_000_000, "\n" * 1_000_001, "\t" * 1_000_000, " \n" * 20_000, " " * 12_001])
def test_long_runs_of_white_space(coder, plain, blanks):
    for text in (blanks, f"two{blanks}words", f"a {blanks}<|endoftext|>{blanks}b\n", f"{blanks}\x1c{blanks}"):
        assert coder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids

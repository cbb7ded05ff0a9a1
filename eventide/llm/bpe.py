"""Byte-pair encoding with content-defined chunk reuse, and decoding.

A rolling hash over the last bytes cuts every text into chunks, so a passage
that several documents share gives the same chunks in each of them. A chunk is
encoded once and its ids are used again. Documents with common lines are
brought into the same tasks for that.

A cut may fall inside a word, where the ids of the parts are not those of the
whole. The joins are therefore repaired: from the last place before a cut to
the first place after it at which every encoding must break, the text is
encoded anew. Such a place lies between a character that isn't white space and
a blank or line end. The ids are thus exactly those of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import mixed, text_slices

# The split pattern that byte-level vocabularies of this kind are made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space too long for the coder's search to turn back in.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
BREAK = re.compile(r"(?<=\S)[ \n\r\t]")
CHUNK_BITS = 10
REUSE_BYTES = 32 << 20
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its tokens as bytes.

    A byte-level file writes each byte as a printable character: itself where
    it is printable in Latin-1, else the next one from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


@lru_cache(maxsize=1)
class Vocabulary:
    """A byte-level tokenizer file, given as its JSON text. A worker process
    builds it once, for all its tasks."""

    def __init__(self, tokenizer: str):
        import tiktoken

        held = json.loads(tokenizer)
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        ranks = token_bytes({t: i for t, i in held["model"]["vocab"].items() if t not in self.special})
        self.coder = tiktoken.Encoding(
            "file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.bytes_of = {i: t for t, i in ranks.items()} | {
            i: t.encode() for t, i in self.special.items()}

    def ids(self, text: str) -> np.ndarray:
        found, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The last blank goes with the word after it, the others stay together.
            alone = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            end = run.end() if alone else run.end() - 1
            found += self.short_ids(text[start:run.start()])
            found += self.coder._encode_single_piece(text[run.start():end])
            start = end
        return np.array(found + self.short_ids(text[start:]), dtype="<u4")

    def short_ids(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.coder.encode(text, allowed_special="all")
        return self.coder.encode_ordinary(text)

    def text(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def chunks(text: str) -> list[str]:
    """Cut a text where a hash of the 32 bytes before is 0 in its highest bits."""
    data = np.frombuffer(text.encode(), np.uint8)
    rolled = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        older = rolled[:-step] << np.uint32(step)
        rolled = rolled.copy()
        rolled[step:] += older
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    cuts = [c for c in cuts.tolist() if c < len(data) and data[c] & 0xC0 != 0x80]
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip([0, *cuts], [*cuts, len(raw)])]


class ChunkEncoder:
    """Encodes texts and keeps the ids of their chunks, up to a number of bytes."""

    def __init__(self, vocabulary: Vocabulary, reuse_bytes: int = REUSE_BYTES):
        self.vocabulary, self.reuse_bytes = vocabulary, reuse_bytes
        self.known: dict[str, tuple[str, np.ndarray | None, str]] = {}
        self.held = 0

    def parts(self, chunk: str) -> tuple[str, np.ndarray | None, str]:
        """The text before the first break, the ids from there to the last
        break, and the text after it; no ids if there are no two breaks."""
        if chunk not in self.known:
            breaks = [m.start() for m in BREAK.finditer(chunk)]
            if len(breaks) < 2:
                return chunk, None, ""
            ids = self.vocabulary.ids(chunk[breaks[0]:breaks[-1]])
            if self.held > self.reuse_bytes:
                self.known.clear()
                self.held = 0
            self.known[chunk] = chunk[:breaks[0]], ids, chunk[breaks[-1]:]
            self.held += 4 * len(chunk) + ids.nbytes
        return self.known[chunk]

    def ids(self, text: str) -> np.ndarray:
        found, open_text = [], ""
        for chunk in chunks(text):
            head, ids, tail = self.parts(chunk)
            open_text += head
            if ids is not None:
                found += [self.vocabulary.ids(open_text), ids]
                open_text = tail
        return np.concatenate([*found, self.vocabulary.ids(open_text)])


def encoder(tokenizer: str):
    """Task code: (doc_id, text) to (doc_id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkEncoder(Vocabulary(tokenizer))
        for batch in text_slices(batches):
            ids = [coder.ids(t or "").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return run


def decoder(tokenizer: str):
    """Task code: (doc_id, ids) to (doc_id, ids, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tokenizer)
        for batch in text_slices(batches, "ids"):
            texts = [vocabulary.text(np.frombuffer(i, "<u4")) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"])
    return run


def round_trip(tokenizer: str):
    """Task code: (doc_id, text) to (doc_id, ids, text), the text decoded from
    the ids. One process does both, so it holds the vocabulary once."""
    encode, decode = encoder(tokenizer), decoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode(encode(batches))
    return run


def by_common_lines(documents: DataFrame) -> DataFrame:
    """doc_id and text, with texts that share lines in the same tasks."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    return (documents.select("doc_id", "text").withColumn("likeness", F.array_min(lines))
            .hint("rebalance", F.col("likeness")).select("doc_id", "text"))


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: doc_id and ids, the ids in one binary
    value as little-endian unsigned 32-bit integers.

    Needs doc_id and text; other columns are ignored. A null text has no
    tokens, like an empty one; repeated rows give repeated results. The
    tokenizer's own special tokens are found in texts, none are added.
    ``tokenizer_file`` is read by the driver.
    """
    return by_common_lines(documents).mapInArrow(
        encoder(Path(tokenizer_file).read_text()), "doc_id long, ids binary")


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """As encode_documents, with the texts that decode_documents gives back."""
    return by_common_lines(documents).mapInArrow(
        round_trip(Path(tokenizer_file).read_text()), "doc_id long, ids binary, text string")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts of encoded documents, beside doc_id and ids. Bytes that are
    no UTF-8 become U+FFFD."""
    return encoded.select("doc_id", "ids").mapInArrow(
        decoder(Path(tokenizer_file).read_text()), "doc_id long, ids binary, text string")

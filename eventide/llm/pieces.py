"""Encoding and decoding with the merge-type models of the sentencepiece library.

Such a model joins neighbouring symbols, the best-scored piece first, until no
two neighbours form a piece. The result is the only row of pieces in which each
two neighbours, joined on their own, stay the same two pieces. So no text has
to be merged as a whole: an Aho-Corasick automaton finds the longest piece at
each place, a piece is taken if it stands beside the one before, and otherwise a
shorter one is tried. Where none fits, the place is marked as failed and the
piece before it is given back. A place fails for good, since only one row of
pieces leads to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.text import text_slices

BLANK = "▁"  # stands for a space in pieces
SLICE_CHARS = 1 << 20
KEPT_WORDS = 800_000
FEW = 50
NEXT_WORD = re.compile(f"(?<!{BLANK}){BLANK}")


@lru_cache(maxsize=1)
class PieceModel:
    """A sentencepiece model of the merge type, given as the bytes of its file.
    A worker process builds it once, for all its tasks."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        self.byte_ids = np.array([i for i in numbers if library.is_byte(i)], "<i4")
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes")
        ids = {library.id_to_piece(i): i for i in numbers
               if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece and len(piece) > 1 for piece in ids):
            raise ValueError("the model has pieces of several words or lines")
        self.rank = {piece: -library.get_score(i) for piece, i in ids.items()}

        # Pieces by number. The last one stands for any character in no piece.
        formed = {piece: self.merges(piece) for piece in ids}
        self.pieces = [piece for piece in ids if formed[piece] is not None]
        self.steps = [formed[piece] for piece in self.pieces]
        self.number = {piece: n for n, piece in enumerate(self.pieces)}
        self.other = len(self.pieces)
        self.ids = np.array([*map(ids.get, self.pieces), -1], "<i4")
        self.length = np.array([*map(len, self.pieces), 1])
        self.shorter = np.array([*map(self.longest_start, self.pieces), -1])

        # Single characters are looked up in a table, longer pieces by the automaton.
        self.single = np.full(0x110000, self.other, np.int32)
        self.automaton = ahocorasick.Automaton()
        for piece, n in self.number.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, n)
            else:
                self.single[ord(piece)] = n
        self.automaton.make_automaton()

        # No piece goes on after a blank that follows another character, nor
        # beside some ASCII characters, so words are encoded one by one.
        joined = {c for piece in ids if len(piece) > 1 for c in piece}
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joined))
        self.words = re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+|[{alone}]")
        self.known: dict[str, bytes] = {}
        self.surface = {i: bytes([b]) for b, i in enumerate(self.byte_ids.tolist())}
        self.surface |= {i: piece.replace(BLANK, " ").encode() for piece, i in ids.items()}

    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that form a piece from its characters, in order: rank,
        and the outer symbols on both sides after it. None if it never forms."""
        symbols, found = list(piece), []
        while len(symbols) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == np.inf:
                return None
            place = ranks.index(best)
            symbols[place:place + 2] = [symbols[place] + symbols[place + 1]]
            found.append((best, symbols[0], symbols[-1]))
        return found

    def longest_start(self, piece: str) -> int:
        """The longest other piece that a piece begins with, or -1."""
        starts = (self.number.get(piece[:n], -1) for n in range(len(piece) - 1, 0, -1))
        return next((n for n in starts if n >= 0), -1)

    @lru_cache(maxsize=1 << 19)
    def side_by_side(self, pair: int) -> bool:
        """Whether two pieces stay as they are when their characters are merged
        together. Both are formed again, the better merge first, unless a merge
        across their border comes before the next one inside."""
        if self.other in divmod(pair, self.other + 1):
            return True
        left, right = divmod(pair, self.other + 1)
        ending, beginning = self.pieces[left][-1], self.pieces[right][0]
        end = (np.inf, "", "")
        inside_left, inside_right = iter(self.steps[left]), iter(self.steps[right])
        a, b = next(inside_left, end), next(inside_right, end)
        while True:
            across = self.rank.get(ending + beginning, np.inf)
            # Of equal ranks, the merge further left comes first.
            if across < a[0] and across <= b[0]:
                return False
            if a is end and b is end:
                return True
            if a[0] <= b[0]:
                ending, a = a[2], next(inside_left, end)
            else:
                beginning, b = b[1], next(inside_right, end)

    def fitting(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pairs, which = np.unique(before * (self.other + 1) + piece, return_inverse=True)
        return np.fromiter(map(self.side_by_side, pairs.tolist()), bool, len(pairs))[which]

    def finish(self, place: int, piece: int, first: int, end: int,
               longest: np.ndarray, before: np.ndarray, failed: np.ndarray) -> None:
        """Go on with one word from a place, where a piece is to be tried."""
        while place < end:
            while piece >= 0 and (failed[place + self.length[piece]] or place > first and not self.side_by_side(
                    int(before[place]) * (self.other + 1) + piece)):
                piece = int(self.shorter[piece])
            if piece >= 0:
                place += int(self.length[piece])
                before[place] = piece
                piece = int(longest[place])
            else:
                failed[place] = True
                given_back = before[place]
                place -= int(self.length[given_back])
                piece = int(self.shorter[given_back])

    def learn(self, words: list[str]) -> None:
        """Encode words and keep their packed ids. All words advance together,
        each by one piece tried or given back at a time, until few are left."""
        text = "\n".join(words) + "\n"
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        place = starts = ends - sizes

        longest = self.single[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        last, match = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2).T
        # Longer matches from the same place come later and replace the others.
        longest[last + 1 - self.length[match]] = match
        longest[ends] = -1

        failed = np.zeros(len(text), bool)
        before = np.full(len(text), -1)  # the piece that ends at a place
        piece, first, end = longest[place], starts, ends
        while len(place) > FEW:
            tried = piece >= 0
            after = place + np.where(tried, self.length[piece], 0)
            fits = tried & ~failed[after]
            inner = np.flatnonzero(fits & (place > first))
            fits[inner] = self.fitting(before[place[inner]], piece[inner])
            failed[place[~tried]] = True
            given_back = before[place]
            before[after[fits]] = piece[fits]
            place = np.where(fits, after, np.where(tried, place, place - self.length[given_back]))
            piece = np.where(fits, longest[after], self.shorter[np.where(tried, piece, given_back)])
            still = place < end
            place, piece, first, end = place[still], piece[still], first[still], end[still]

        for word in zip(place.tolist(), piece.tolist(), first.tolist(), end.tolist()):
            self.finish(*word, longest, before, failed)

        # Follow the pieces back from the end of each word.
        taken = np.full(len(text), -1)
        place, first = ends, starts
        while len(place):
            last = before[place]
            place = place - self.length[last]
            taken[place] = last
            still = place > first
            place, first = place[still], first[still]
        places = np.flatnonzero(taken >= 0)
        ids, size = self.ids[taken[places]], np.ones(len(places), np.int64)
        other = np.flatnonzero(ids < 0)
        if len(other):
            bare = [text[p].encode() for p in places[other].tolist()]
            size[other] = [*map(len, bare)]
            ids = np.repeat(ids, size)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(bare), np.uint8)]
        cuts = 4 * np.concatenate([[0], np.cumsum(size)])[np.searchsorted(places, [*starts, len(text)])]
        packed = ids.tobytes()
        self.known.update(zip(words, (packed[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist()))))

    def parts(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """The texts as the model reads them, each with its number. Long ones
        come in parts that end before a new word."""
        for number, text in enumerate(map(self.library.normalize, texts)):
            start = 0
            while start < len(text):
                word = NEXT_WORD.search(text, start + SLICE_CHARS)
                end = word.start() if word else len(text)
                yield number, text[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, as the library gives them."""
        found: list[list[bytes]] = [[] for _ in texts]
        held, size = [], 0

        def finish() -> None:
            if len(self.known) > KEPT_WORDS:
                self.known.clear()
            new = set().union(*(words for _, words in held)).difference(self.known)
            if new:
                self.learn(list(new))
            for number, words in held:
                found[number].append(b"".join(map(self.known.__getitem__, words)))

        for number, part in self.parts(texts):
            held.append((number, self.words.findall(part)))
            size += len(part)
            if size >= SLICE_CHARS:
                finish()
                held, size = [], 0
        finish()
        return [np.frombuffer(b"".join(f), "<i4") for f in found]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, as the library gives it. Only ids that stand for no
        text, and bytes that are no UTF-8, are left to the library."""
        try:
            text = b"".join(map(self.surface.__getitem__, ids)).decode()
        except (KeyError, UnicodeDecodeError):
            return self.library.decode(ids)
        # The model puts a blank before each text.
        return text.removeprefix(" ") if ids and self.surface[ids[0]][:1] == b" " else text


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*ids, np.empty(0, "<i4")]))


def encoder(model: bytes):
    """Task code: (doc_id, text) to (doc_id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceModel(model)
        for batch in text_slices(batches):
            ids = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(ids)], ["doc_id", "ids"])
    return run


def decoder(model: bytes):
    """Task code: (doc_id, ids) to (doc_id, ids, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceModel(model)
        for batch in batches:
            ids = batch.column("ids")
            texts = [coder.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"])
    return run


def round_trip(model: bytes):
    """Task code: (doc_id, text) to (doc_id, ids, text), the text decoded from
    the ids. One process does both, so it holds the model once."""
    encode, decode = encoder(model), decoder(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode(encode(batches))
    return run


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every whole text: doc_id and ids, without begin and
    end ids.

    Needs doc_id and text; other columns are ignored. A null text has no ids,
    like an empty one; repeated rows give repeated results. The model must be
    of the merge type, with pieces for single bytes and without user-defined
    symbols. ``model_file`` is read by the driver.
    """
    return documents.select("doc_id", "text").mapInArrow(
        encoder(Path(model_file).read_bytes()), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts of encoded documents, beside doc_id and ids. Null ids have a
    null text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        decoder(Path(model_file).read_bytes()), "doc_id long, ids array<int>, text string")


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """As encode_documents, with the texts that decode_documents gives back."""
    return documents.select("doc_id", "text").mapInArrow(
        round_trip(Path(model_file).read_bytes()), "doc_id long, ids array<int>, text string")

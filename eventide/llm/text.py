"""Words and word windows of many texts at once, as arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SPACE = r"[ \t-\r]+"
MIX = np.uint64(0xBF58476D1CE4E5B9)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``most`` bytes of text,
    or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all places."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of other characters than ASCII white space)
    in order, and the number of words in each text. A-Z count as a-z."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SPACE)
    words = lists.flatten()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(
        np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    filled = (pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0)[codes]
    before = np.concatenate([[0], np.cumsum(filled)])[np.concatenate([[0], ends])]
    return distinct[codes][filled], np.diff(before)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words. A
    shorter text's words count as one run; a text without words has none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    # The factor of a word depends on its place in the run.
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for place, factor in enumerate(factors):
        runs += words[place:place + len(runs)] * factor
    runs = mixed(runs)
    sets = []
    for start, end in zip(ends - counts, ends):
        if end - start >= width:
            sets.append(np.unique(runs[start:end - width + 1]))
        else:
            short = words[start:end]
            sets.append(mixed((short * factors[:len(short)]).sum(keepdims=True, dtype=np.uint64))
                        if len(short) else short)
    return sets


_letters: list[np.ndarray] = []


def letter_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all lower-cased texts on end, 0 for all but letters, and
    the number of the text that each belongs to. A 0 stands after each text."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    lowered = [(t or "").lower() for t in texts] + [""]
    codes = np.frombuffer("\0".join(lowered).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered[:-1]])
    return np.where(_letters[0][codes], codes, 0), owner


def letter_runs(codes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` >= 3 places within a text whose inner
    places are letters, with their texts. The outer places may be a word's edge."""
    edged = np.concatenate([[0], codes]).astype(np.uint64)
    count = max(0, len(edged) - width + 1)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs, whole = np.zeros(count, dtype=np.uint64), np.ones(count, dtype=bool)
    for place, factor in enumerate(factors):
        here = edged[place:place + count]
        runs += here * factor
        if 0 < place < width - 1:
            whole &= here > 0
    return mixed(runs[whole]), owner[:count][whole]

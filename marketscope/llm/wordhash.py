"""Words and word shingles of whole Arrow text batches.

Words are the longest runs of characters outside space and tab..carriage return. Arrow finds the
distinct words of a batch exactly; each is hashed once, with SipHash, from its own bytes. Equal words
therefore hash equally in any batch, task or run, and there is no family of words that collide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit SipHash of each string's bytes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its rows in them (null: empty)."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]: bounds[-1]], bounds - bounds[0]


class Words:
    """The words of every row of a text batch, as numbers into the list of distinct words."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pa.concat_arrays([texts.fill_null("").cast(pa.large_string())]))
        words, ends = split.flatten(), np.append(0, np.cumsum(np.asarray(pc.list_value_length(split))))
        # White space at either end of a text leaves an empty piece there.
        full = np.asarray(pc.binary_length(words)) > 0
        coded = words.filter(pa.array(full)).dictionary_encode()
        self.distinct = coded.dictionary
        self.codes = np.asarray(coded.indices)
        #: words of row i are those from self.rows[i] to self.rows[i + 1]
        self.rows = np.append(0, np.cumsum(full))[ends]

    def hashes(self) -> np.ndarray:
        """One hash a word, with ``A-Z`` lowered."""
        return string_hashes(pc.ascii_lower(self.distinct))[self.codes]

    def joined(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The words of ``codes``, cut at ``offsets``, with one space between those of each run."""
        words = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), self.distinct.take(pa.array(codes)))
        return pc.binary_join(words, pa.scalar(" ", pa.large_string()))

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Per row the sorted distinct hashes of its runs of ``size`` words.

        A row with fewer words has its whole word sequence as the one shingle; a row without words
        has none.
        """
        words = self.hashes()
        steps = mix(np.arange(1, size + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs += words[k: k + len(runs)] * steps[k]
        runs = mix(runs)
        sets = []
        for begin, end in zip(self.rows[:-1].tolist(), self.rows[1:].tolist()):
            if end - begin >= size:
                sets.append(np.unique(runs[begin: end - size + 1]))
            elif end > begin:
                short = words[begin:end] * steps[: end - begin]
                sets.append(mix(np.array([short.sum(dtype=np.uint64) + np.uint64(end - begin)])))
            else:
                sets.append(np.zeros(0, dtype=np.uint64))
        return sets

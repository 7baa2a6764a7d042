"""Fill-in-the-middle training texts, made and undone with a piece table.

A text is never copied while it is rearranged. It is a list of pieces, each a span of one of two
immutable buffers: the texts of an Arrow batch and the sentinels. Cutting splits a piece,
an arrangement puts pieces in another order between sentinels, and the inverse order restores the
text. Texts are written, and their digests computed, by reading the pieces one after another.

Arrangements, with the sentinels' default strings:

- ``plain``: the text as it is;
- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketscope.llm.batches import binaries, with_text_columns
from marketscope.llm.wordhash import text_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Parts of the text (0 prefix, 1 middle, 2 suffix) in the order in which a form shows them.
_ORDER = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


@dataclass(frozen=True)
class Sentinels:
    """What stands before the prefix, the middle and the suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


class PieceTable:
    """Pieces of rows: (buffer, start, end), in reading order."""

    def __init__(self, buffers: Sequence[np.ndarray]):
        self.buffers = [memoryview(np.ascontiguousarray(b)) for b in buffers]
        self.rows: list[list[tuple[int, int, int]]] = []

    def digests(self) -> list[str]:
        """SHA-256 of each row in lowercase hex."""
        found = []
        for row in self.rows:
            digest = hashlib.sha256()
            for buffer, start, end in row:
                digest.update(self.buffers[buffer][start:end])
            found.append(digest.hexdigest())
        return found

    def texts(self) -> pa.Array:
        sizes = [sum(end - start for _, start, end in row) for row in self.rows]
        data = b"".join(self.buffers[buffer][start:end] for row in self.rows for buffer, start, end in row)
        return binaries(np.frombuffer(data, dtype=np.uint8), np.append(0, np.cumsum(sizes, dtype=np.int64)), pa.string())


def _sentinel_buffer(sentinels: Sentinels) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """All sentinels end to end, and the piece of each in that buffer (number 1)."""
    parts = sentinels.encoded()
    ends = np.cumsum([len(x) for x in parts]).tolist()
    return np.frombuffer(b"".join(parts), dtype=np.uint8), [(1, end - len(x), end) for x, end in zip(parts, ends)]


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which a unit of a text begins: a run of ``A-Za-z`` or any other character."""
    letter = _LETTER[data]
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(start)


def _draws(seed: int, key: object) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document's key alone."""
    text = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(text[k: k + 8], 16) for k in range(0, 32, 8)]


def _characters(data: np.ndarray, start: int, end: int) -> int:
    return int(np.count_nonzero((data[start:end] & 0xC0) != 0x80))


def fill_in_middle(
    documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, sentinels: Sentinels = Sentinels(), key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Cut every whole text in three and put the middle last: ``key``, n, form, prefix_chars, middle_chars, output, output_sha256.

    Cuts fall between units (runs of ``A-Za-z``, or single other characters), of which a text has ``n``.
    Where they fall and which form a text gets depends on ``seed`` and ``key`` alone: about ``percent``
    of 100 texts are rearranged, ``suffix_first`` of 100 of those as ``spm``. NULL and empty texts and texts
    that hold a sentinel's string stay plain, with NULL lengths. Rows with equal keys are cut by the
    same draws; a NULL key draws like an empty one.
    """
    marks, before = _sentinel_buffer(sentinels)

    def add(texts: pa.Array, names: pa.Array) -> list[pa.Array]:
        keys, (data, bounds) = names.to_pylist(), text_bytes(texts)
        units = unit_starts(data, bounds)
        first = np.searchsorted(units, bounds)
        edges = np.append(units, len(data))
        table = PieceTable([data, marks])
        counts, forms, prefixes, middles = np.diff(first), [], [], []
        blob = data.tobytes()
        for row, (begin, end, n) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), counts.tolist())):
            h1, h2, h3, h4 = _draws(seed, keys[row])
            if not n or h3 % 100 >= percent or any(blob.find(s, begin, end) >= 0 for s in sentinels.encoded()):
                forms.append(PLAIN)
                prefixes.append(None)
                middles.append(None)
                table.rows.append([(0, begin, end)])
                continue
            cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
            # The unit after a text's last one begins where the next text does.
            a, b = (end if cut == n else int(edges[first[row] + cut]) for cut in cuts)
            parts = ((0, begin, a), (0, a, b), (0, b, end))
            form = SPM if h4 % 100 < suffix_first else PSM
            forms.append(form)
            prefixes.append(_characters(data, begin, a))
            middles.append(_characters(data, a, b))
            table.rows.append([piece for part in _ORDER[form] for piece in (before[part], parts[part])])
        return [pa.array(counts.astype(np.int64)), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), table.texts(), pa.array(table.digests())]

    return with_text_columns(documents, add, "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string", keep=[key], text=text, given=[key])


def restore(outputs: DataFrame, sentinels: Sentinels = Sentinels(), output: str = "output", form: str = "form") -> DataFrame:
    """``outputs`` with the original texts in place of ``output``: restored, restored_sha256.

    Only the output text and its form are read. The sentinels are found in the order in which the form
    shows them; texts that held one themselves were left plain, so each is found where it was put.
    """
    encoded = sentinels.encoded()

    def add(texts: pa.Array, shapes: pa.Array) -> list[pa.Array]:
        forms, (data, bounds) = shapes.to_pylist(), text_bytes(texts)
        table, blob = PieceTable([data]), data.tobytes()
        for shape, begin, end in zip(forms, bounds[:-1].tolist(), bounds[1:].tolist()):
            order = _ORDER.get(shape)
            if order is None:
                table.rows.append([(0, begin, end)])
                continue
            places, at = [], begin
            for part in order:
                at = blob.index(encoded[part], at, end)
                places.append(at)
                at += len(encoded[part])
            shown = [(0, start + len(encoded[part]), stop) for part, start, stop in zip(order, places, [*places[1:], end])]
            table.rows.append([shown[order.index(part)] for part in range(3)])
        return [table.texts(), pa.array(table.digests())]

    keep = [c for c in outputs.columns if c != output]
    return with_text_columns(outputs, add, "restored string, restored_sha256 string", keep=keep, text=output, given=[form])

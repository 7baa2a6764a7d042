"""Byte-level BPE over whole Arrow batches, with a word automaton in front of the merges.

A text is cut into words (contractions, letters, digits, other signs, each with one leading space,
and white space) from character classes, all rows of a batch at once. Words of a lexicon are looked
up in a minimal acyclic automaton whose transitions carry numeric outputs: their sum along a path is
the word's place in a list of token ids. Every other word goes through the exact merges, once per
distinct word. Ids therefore never depend on which words the lexicon holds.
"""

from __future__ import annotations

import json
import sys
import unicodedata
import zlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import pre_tokenizers

from marketscope.llm.batches import binaries
from marketscope.llm.wordhash import text_bytes

_LETTER, _NUMBER, _WHITE, _OTHER = 1, 2, 3, 4
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Merged words, and ids of them, that a worker remembers before it starts anew.
_MEMO_WORDS, _MEMO_IDS = 300_000, 8_000_000


def take_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[start : start + length]`` of every pair, one after another."""
    if not len(starts):
        return pool[:0]
    ends = np.cumsum(lengths)
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def byte_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as a binary array."""
    lengths = ends - starts
    return binaries(take_runs(data, starts, lengths), np.append(0, np.cumsum(lengths)), pa.binary())


class Table:
    """Byte strings by number, stored end to end."""

    def __init__(self, strings: Iterable[bytes]):
        strings = list(strings)
        self.lengths = np.array([len(x) for x in strings], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings of ``numbers`` end to end, and the offset of each in them."""
        lengths = self.lengths[numbers]
        offsets = np.zeros(len(numbers) + 1, dtype=np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return take_runs(self.data, self.starts[numbers], lengths), offsets


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Token bytes, merges and special tokens of a byte-level BPE file in the tokenizers format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = _byte_alphabet()
        self.ids = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {x["content"].encode(): x["id"] for x in spec["added_tokens"]}
        strings = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            strings[i] = token
        self.tokens = Table(strings)
        # The whole input is one piece: words are cut before they get here.
        self._merges = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=self.ids, special_tokens={})

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word by the merges alone."""
        known = self.ids.get(word)
        return [known] if known is not None else self._merges.encode_ordinary(word.decode())


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class by code point; 0 for characters that Python's Unicode tables don't know yet."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    names = (unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1))
    classes = np.fromiter((0 if x == "Cn" else kinds.get(x[0], _OTHER) for x in names), np.uint8, sys.maxunicode + 1)
    classes[_WHITE_SPACE] = _WHITE
    return classes


def _learn_classes(points: np.ndarray) -> None:
    """Fill in the class of newer characters by how the tokenizers library splits around them."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
    for point in np.unique(points).tolist():
        joins = [len(split(sign + chr(point))) == 1 for sign in "a1"]
        _character_classes()[point] = _LETTER if joins[0] else _NUMBER if joins[1] else _OTHER


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and class of every character of UTF-8 ``data``."""
    classes = _character_classes()
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    kinds = classes[lead]
    wide = np.flatnonzero(lead >= 0x80)
    if len(wide):
        where = at[wide]
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
        first, (b, c, d) = padded[where], (padded[where + k] & 0x3F for k in (1, 2, 3))
        points = np.where(first < 0xE0, (first & 0x1F) << 6 | b, np.where(first < 0xF0, (first & 0x0F) << 12 | b << 6 | c, (first & 0x07) << 18 | b << 12 | c << 6 | d))
        if not classes[points].all():
            _learn_classes(points[classes[points] == 0])
        kinds[wide] = classes[points]
    return at, kinds


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which a word begins; no word crosses a position in ``bounds``."""
    at, kinds = _characters(data)
    n = len(at)
    if not n:
        return at
    row = np.zeros(n + 1, dtype=bool)
    row[np.searchsorted(at, bounds)] = True
    row[0] = row[n] = True
    run = row.copy()
    run[1:n] |= kinds[1:] != kinds[:-1]
    start = run.copy()
    signs = data[at]
    # White space before a word: its last character stands alone or, if a space, joins the word.
    last = np.flatnonzero((kinds == _WHITE) & run[1:] & ~row[1:])
    start[last] = True
    start[last[signs[last] == 0x20] + 1] = False
    # A contraction takes an apostrophe and one or two letters.
    mark = np.flatnonzero((signs == 0x27) & start[:n] & run[1:] & ~row[1:])
    mark = mark[kinds[mark + 1] == _LETTER]
    one = mark[np.isin(signs[mark + 1], np.frombuffer(b"stmd", np.uint8))]
    two = mark[(mark + 2 < n)]
    two = two[~run[two + 2]]
    pair = signs[two + 1].astype(np.int32) << 8 | signs[two + 2]
    two = two[np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])]
    start[one + 1] = start[two + 1] = False
    start[one + 2] = start[two + 3] = True
    return at[start[:n]]


class Lexicon:
    """Minimal acyclic automaton from words to places in a list of token ids.

    ``step`` and ``output`` hold, by state and byte class, the next state (0: none) and how many
    words of the state come before that transition in byte order, itself counted where it is final.
    """

    FIELDS = ("classes", "step", "output", "final", "starts", "ids")

    def __init__(self, **arrays: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])
        self.width = int(self.classes.max()) + 1

    @classmethod
    def compile(cls, words: Iterable[bytes], vocabulary: Vocabulary) -> Lexicon:
        words = sorted({w for w in words if w})
        # States on the path of the last word stay open; a closed state with the same endings as an
        # earlier one is replaced by it, so endings are shared.
        edges: list[dict[int, int]] = [{}, {}]
        final = [False, False]
        known: dict[tuple, int] = {}
        path = [1]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = path.pop()
                same = known.setdefault((final[state], *edges[state].items()), state)
                if same != state:
                    parent = edges[path[-1]]
                    parent[next(reversed(parent))] = same

        before = b""
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
            close(shared)
            for byte in word[shared:]:
                edges.append({})
                final.append(False)
                edges[path[-1]][byte] = len(edges) - 1
                path.append(len(edges) - 1)
            final[path[-1]] = True
            before = word
        close(0)

        order, place, stack = [], {1: 1}, [1]
        while stack:
            order.append(state := stack.pop())
            for child in edges[state].values():
                if child not in place:
                    place[child] = len(place) + 1
                    stack.append(child)
        used = sorted({byte for state in order for byte in edges[state]})
        classes = np.zeros(256, dtype=np.uint8 if len(used) < 255 else np.uint16)
        classes[used] = np.arange(1, len(used) + 1)
        counts: dict[int, int] = {}

        def count(top: int) -> None:
            todo = [top]
            while todo:
                state = todo[-1]
                if missing := [c for c in edges[state].values() if c not in counts]:
                    todo.extend(missing)
                else:
                    counts[todo.pop()] = final[state] + sum(counts[c] for c in edges[state].values())

        count(1)
        step = np.zeros((len(place) + 1, len(used) + 1), dtype=np.uint32 if len(place) >= 1 << 16 else np.uint16)
        output = np.zeros(step.shape, dtype=np.uint32)
        ends = np.zeros(len(place) + 1, dtype=bool)
        for state in order:
            ends[place[state]] = final[state]
            passed = int(final[state])
            for byte, child in edges[state].items():
                step[place[state], classes[byte]] = place[child]
                output[place[state], classes[byte]] = passed
                passed += counts[child]
        ids = [vocabulary.merge(w) for w in words]
        starts = np.zeros(len(ids) + 1, dtype=np.int64)
        np.cumsum([len(x) for x in ids], out=starts[1:])
        return cls(classes=classes, step=step, output=output, final=ends, starts=starts, ids=np.array([i for x in ids for i in x], dtype=np.uint32))

    def save(self, path: str) -> None:
        """One file: a line with names, types and shapes, then the arrays, each on an 8-byte bound."""
        head, at, parts = {}, 0, []
        for name in self.FIELDS:
            array = np.ascontiguousarray(getattr(self, name))
            head[name] = [array.dtype.str, array.shape, at]
            parts.append(array.tobytes() + b"\0" * (-array.nbytes % 8))
            at += len(parts[-1])
        line = json.dumps(head).encode()
        with open(path, "wb") as file:
            file.write(line + b" " * (-(len(line) + 1) % 8) + b"\n")
            file.writelines(parts)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """The saved automaton, memory-mapped: workers of one machine share its pages."""
        with open(path, "rb") as file:
            head = json.loads(line := file.readline())
        return cls(**{
            name: np.memmap(path, dtype=kind, mode="r", offset=len(line) + at, shape=tuple(shape)) if np.prod(shape) else np.zeros(shape, kind)
            for name, (kind, shape, at) in head.items()
        })

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's place in the sorted word list, -1 for words the lexicon lacks."""
        found = np.full(len(starts), -1, dtype=np.int64)
        step, output = self.step.reshape(-1), self.output.reshape(-1)
        live, at, until = np.arange(len(starts)), starts, ends
        state, place = np.ones(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        while len(live):
            edge = state * self.width + self.classes[data[at]]
            state = step[edge].astype(np.int64)
            place = place + output[edge]
            at = at + 1
            done = (at == until) & self.final[state]
            found[live[done]] = place[done]
            go = np.flatnonzero((state > 0) & (at < until))
            live, at, until, state, place = live[go], at[go], until[go], state[go], place[go]
        return found


@lru_cache(maxsize=2)
def vocabulary_lexicon(path: str) -> Lexicon:
    """The automaton of the vocabulary's own tokens that are whole words of frequent text."""
    vocabulary = load_vocabulary(path)
    return Lexicon.compile([w for w, i in vocabulary.ids.items() if i < 20_000 and _is_text(w)], vocabulary)


def _is_text(word: bytes) -> bool:
    try:
        return bool(word.decode())
    except UnicodeDecodeError:
        return False


class Encoder:
    """Encodes string arrays to token ids and back."""

    def __init__(self, path: str, lexicon: Lexicon | None = None):
        self.vocabulary = load_vocabulary(path)
        self.lexicon = lexicon or vocabulary_lexicon(path)
        self._forget()

    def _forget(self) -> None:
        """Empty the memo of merged words: where each one's ids lie in the pool, and how many."""
        self._known: dict[bytes, tuple[int, int]] = {}
        # The lexicon's ids come first, so one pool serves both kinds of words.
        self._used = len(self.lexicon.ids)
        self._ids = np.concatenate([self.lexicon.ids, np.zeros(1 << 16, dtype=np.uint32)])

    def _merged(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length in the pool of the ids of words, by the merges: once for each distinct word."""
        words = byte_words(data, starts, ends).dictionary_encode()
        fresh: list[int] = []
        places = []
        for word in words.dictionary.to_pylist():
            place = self._known.get(word)
            if place is None:
                ids = self.vocabulary.merge(word)
                place = self._known[word] = (self._used + len(fresh), len(ids))
                fresh += ids
            places.append(place)
        total = self._used + len(fresh)
        if total > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(2 * total, dtype=np.uint32)])
        self._ids[self._used: total] = fresh
        self._used = total
        begin, length = np.array(places, dtype=np.int64).T
        return begin[words.indices], length[words.indices]

    def _special(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """Special tokens in the texts: begin, end and id, none across two rows, none overlapping."""
        found, blob = [], None
        for token, number in self.vocabulary.special.items():
            blob = data.tobytes() if blob is None else blob
            at = blob.find(token)
            while at >= 0:
                inside = np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + len(token) - 1, "right")
                if inside:
                    found.append((at, at + len(token), number))
                at = blob.find(token, at + (len(token) if inside else 1))
        kept: list[tuple[int, int, int]] = []
        for item in sorted(found, key=lambda x: (x[0], -x[1])):
            if not kept or item[0] >= kept[-1][1]:
                kept.append(item)
        return kept

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows end to end, and the offset of each row in them (null: empty)."""
        if len(self._known) > _MEMO_WORDS or self._used > _MEMO_IDS + len(self.lexicon.ids):
            self._forget()
        data, bounds = text_bytes(texts)
        special = self._special(data, bounds)
        cuts = np.union1d(bounds, np.array([x[:2] for x in special], dtype=np.int64).ravel()) if special else bounds
        starts = word_starts(data, cuts)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        place = self.lexicon.find(data, starts, ends)
        known = np.maximum(place, 0)
        begin = self.lexicon.starts[known]
        length = self.lexicon.starts[np.minimum(known + 1, len(self.lexicon.starts) - 1)] - begin
        if len(other := np.flatnonzero(place < 0)):
            begin[other], length[other] = self._merged(data, starts[other], ends[other])
        pool = self._ids
        for a, b, number in special:
            first, after = np.searchsorted(starts, [a, b])
            length[first:after] = 0
            begin[first], length[first] = len(pool), 1
            pool = np.append(pool, np.uint32(number))
        before = np.zeros(len(starts) + 1, dtype=np.int64)
        np.cumsum(length, out=before[1:])
        return take_runs(pool, begin, length), before[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the rows' ids end to end, and the offset of each row in them."""
        data, at = self.vocabulary.tokens.join(ids)
        return data, at[offsets]


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))

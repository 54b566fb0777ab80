"""Byte-level BPE: splitting, encoding and decoding whole texts.

A text is cut into pieces (words with a leading blank, numbers, runs of other
characters, white space, and English endings such as 's) before byte pairs are
merged inside each piece. The cuts come from an automaton whose steps are
functions on a handful of states. Composing such functions is associative, so
NumPy composes them for all characters at once, at doubling distances.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skysift.llm.text import LETTER, NUMBER, OTHER, SPACE, character_classes, codepoints

_CACHED_PIECES = 300_000
_SHORT = 64
_ROWS = 256
_NONE = np.int64(1) << 40

# What a character can be; the last three are white space, by what follows it.
_OTHER, _LETTER, _NUMBER, _QUOTE, _ENDING, _ENDING2, _BLANK, _LAST, _RUN = range(9)
# What the automaton remembers. FREE: the next character begins a piece. QUOTED: an apostrophe
# began a piece. HALF: the first letter of a two-letter ending was read.
FREE, WORD, NUMERAL, MARKS, JOINING, SPACES, QUOTED, HALF = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if kind in (_LETTER, _ENDING, _ENDING2):
        if state == HALF or state == QUOTED and kind == _ENDING:
            return FREE, False
        if state == QUOTED and kind == _ENDING2:
            return HALF, False
        return WORD, state not in (WORD, JOINING)
    if kind == _NUMBER:
        return NUMERAL, state not in (NUMERAL, JOINING)
    if kind in (_OTHER, _QUOTE):
        inside = state in (MARKS, QUOTED, JOINING)
        return QUOTED if kind == _QUOTE and not inside else MARKS, not inside
    if kind == _RUN:
        return SPACES, state != SPACES
    return (JOINING if kind == _BLANK else FREE), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, ...]:
    """All functions that steps compose to, numbered, with the steps first.

    Returns the table of compositions, each function's result from FREE,
    whether it ignores the state it starts from, and where pieces begin.
    """
    functions = [tuple(_step(state, kind)[0] for state in range(8)) for kind in range(9)]
    number: dict[tuple, int] = {}
    for function in functions:
        number.setdefault(function, len(number))
    steps = [number[function] for function in functions]
    known = list(number)
    for function in known:  # grows while it runs
        for step in functions:
            both = tuple(step[state] for state in function)
            if both not in number:
                number[both] = len(number)
                known.append(both)
    compose = np.array([[number[tuple(g[state] for state in f)] for g in known] for f in known], np.uint16)
    begins = np.array([[_step(state, kind)[1] for kind in range(9)] for state in range(8)])
    return (np.array(steps, np.uint16), compose, np.array([f[FREE] for f in known], np.uint8),
            np.array([len(set(f)) == 1 for f in known]), begins)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kinds = np.array([_OTHER, _LETTER, _NUMBER, _RUN], np.uint8)[character_classes()]
    assert (OTHER, LETTER, NUMBER, SPACE) == (0, 1, 2, 3)
    kinds[ord("'")] = _QUOTE
    kinds[[ord(c) for c in "stmd"]] = _ENDING
    return kinds


def piece_starts(text: str) -> np.ndarray:
    """The character positions at which the pieces of `text` begin."""
    if not text:
        return np.empty(0, np.int64)
    steps, compose, from_free, constant, begins = _automaton()
    points = codepoints(text)
    kinds = _kinds()[points]
    space = kinds == _RUN
    last = np.flatnonzero(space[:-1] & ~space[1:])
    kinds[last] = np.where(points[last] == 0x20, _BLANK, _LAST)
    for first, second in ("re", "ve", "ll"):
        kinds[:-1][(points[:-1] == ord(first)) & (points[1:] == ord(second))] = _ENDING2
    composed = steps[kinds]
    distance = 1
    while distance < len(composed) and not constant[composed[distance:]].all():
        composed[distance:] = compose[composed[:-distance], composed[distance:]]
        distance *= 2
    before = np.empty(len(kinds), np.uint8)
    before[0] = FREE
    before[1:] = from_free[composed[:-1]]
    return np.flatnonzero(begins[before, kinds])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours of lowest rank, leftmost first, until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after, before = [*range(1, size + 1)], [*range(-1, size - 1)]  # a dead part has 0 after it
    heap = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = after[start]
        if not middle or middle == size or after[middle] != stop:
            continue
        after[start], after[middle] = stop, 0
        left = before[start]
        if left >= 0 and (pair := piece[left:stop]) in ranks:
            heapq.heappush(heap, (ranks[pair], left, stop))
        if stop < size:
            before[stop] = start
            if (pair := piece[start:after[stop]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, after[stop]))
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at:after[at]]])
        at = after[at]
    return out


class _Merger:
    """Merges many short pieces at once, one pair in each of them per round."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(left << 32) | ranks[token[i:]]: rank for token, rank in ranks.items() for i in range(1, len(token))
                 if (left := ranks.get(token[:i])) is not None and token[i:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[key] for key in self.keys.tolist()], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        out = [b""] * len(pieces)
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        ids = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(len(ids), _NONE)
        ranks[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(ids[:-1], ids[1:]), _NONE)
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(ids))
            over = lowest == _NONE
            if over.any():
                done = np.repeat(over, sizes)
                raw, ends = ids[done].astype("<u4").tobytes(), np.cumsum(sizes[over]) * 4
                for piece, end, size in zip(owner[starts[over]].tolist(), ends.tolist(), (sizes[over] * 4).tolist()):
                    out[piece] = raw[end - size:end]
                owner, ids, ranks = owner[~done], ids[~done], ranks[~done]
                lowest, sizes = lowest[~over], sizes[~over]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            at = at[np.diff(owner[at], prepend=-1) != 0]  # the leftmost of each piece
            ids[at] = ranks[at]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            owner, ids, ranks = owner[kept], ids[kept], ranks[kept]
            ranks[at] = _NONE
            for i in (at, at - 1):
                i = i[(i >= 0) & (i + 1 < len(ids))]
                i = i[owner[i] == owner[i + 1]]
                ranks[i] = self._ranks(ids[i], ids[i + 1])
        return out


class Codec:
    """Encodes and decodes texts by a file of base64 tokens with their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks, self.merger, self.known = ranks, _Merger(ranks), {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _pieces(self, text: str) -> list[bytes]:
        raw = text.encode("utf-8")
        cuts = piece_starts(text)
        if len(raw) != len(text):
            points = codepoints(text)
            width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            cuts = (np.cumsum(width) - width)[cuts]
        cuts = cuts.tolist()
        return list(map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)])))

    def _learn(self, pieces: set[bytes]) -> None:
        """Merge the pieces that aren't known yet; what is known stays below a fixed number of pieces."""
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > _CACHED_PIECES:
            self.known.clear()
            new = list(pieces)
        short = [piece for piece in new if len(piece) <= _SHORT]
        self.known.update(zip(short, self.merger.merge(short)))
        self.known.update((piece, np.array(merge_pairs(piece, self.ranks), "<u4").tobytes())
                          for piece in new if len(piece) > _SHORT)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and where in its UTF-8 bytes each of them ends."""
        cut = [self._pieces(text) for text in texts]
        self._learn(set().union(*cut))
        out = []
        for pieces in cut:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")
            out.append((ids, np.cumsum(self.lengths[ids])))
        return out

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of `ids`, each put where `ends` says that it ends."""
        if not len(ids):
            return b""
        # Distance from each token's place in the text to its place in the vocabulary.
        shift = np.repeat(self.starts[ids] + self.lengths[ids] - ends, self.lengths[ids])
        return self.bytes[np.arange(ends[-1]) + shift].tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def _encode(ranks: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = codec(ranks)
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            encoded = own.encode([text or "" for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([ids.tobytes() for ids, _ in encoded], pa.binary()),
                 pa.array([ends.astype("<u4").tobytes() for _, ends in encoded], pa.binary())], ["doc_id", "ids", "ends"])


def _decode(ranks: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = codec(ranks)
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            texts = [own.decode(np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(ends.as_py(), "<u4").astype(np.int64))
                     for ids, ends in zip(part.column("ids"), part.column("ends"))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


ENCODED = "doc_id long, ids binary, ends binary"


def encode_documents(docs: DataFrame, ranks: str, decoded: bool = False) -> DataFrame:
    """Ids of every whole text by the rank file `ranks`, with the byte offset at which each id's text ends.

    `ids` and `ends` hold little-endian unsigned 32-bit integers. A NULL text
    counts as empty and has no ids. Rows and ids that repeat are kept as they
    are, and other columns are left out. With `decoded`, the bytes that the
    ids stand for are added in the same pass.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    if decoded:
        return texts.mapInArrow(lambda batches: _decode(ranks, _encode(ranks, batches)), ENCODED + ", decoded binary")
    return texts.mapInArrow(lambda batches: _encode(ranks, batches), ENCODED)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds the UTF-8 bytes of each row's ids as `decoded` to what `encode_documents` returned."""
    return encoded.select("doc_id", "ids", "ends").mapInArrow(
        lambda batches: _decode(ranks, batches), ENCODED + ", decoded binary")

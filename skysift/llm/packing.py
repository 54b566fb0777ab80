"""Packing tokenised documents into training sequences of equal length."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")


@lru_cache(maxsize=2)
def encoder(path: str):
    """An encoder for the byte-level BPE vocabulary stored as tokenizers JSON at `path`.

    The vocabulary runs in tiktoken, which gives the ids that the tokenizers
    library gives, several times faster. A byte-level vocabulary writes each
    byte as one printable character: printable Latin-1 bytes stand for
    themselves, the others take the characters from U+0100 in order.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into `windows` groups of near-equal total by multiway differencing.

    Every item starts as a partition of its own, with one loaded window. The
    two partitions with the largest differences between their windows are
    merged, the fullest windows of one with the emptiest of the other, until
    one partition is left. Returns the item numbers of each window.
    """
    empty = [(0, None)] * (windows - 1)
    heap = [(-length, i, [*empty, (length, i)]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heap[0]
        merged = [(a + b, m if n is None else n if m is None else (m, n))
                  for (a, m), (b, n) in zip(first, reversed(second))]
        merged.sort(key=itemgetter(0))
        heapq.heapreplace(heap, (merged[0][0] - merged[-1][0], tie, merged))
        tie += 1
    out = []
    for _, tree in heap[0][2] if heap else []:
        items, rest = [], [tree]
        while rest:
            node = rest.pop()
            if isinstance(node, tuple):
                rest.extend(node)
            elif node is not None:
                items.append(node)
        out.append(items)
    return out


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most `capacity`; their number rises until none is exceeded."""
    total = sum(lengths)
    windows = -(-total // capacity)
    while True:
        dealt = balance(lengths, windows)
        if all(sum(lengths[i] for i in window) <= capacity for window in dealt):
            return [sorted(window) for window in dealt if window]
        windows += max(1, windows // 200)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, piece: int = 512,
                   group_windows: int = 128) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Each text (NULL counts as empty) is encoded whole and followed by
    `end_id`. Full windows are cut off its front; what is left is cut into
    pieces of at most `piece` tokens, and groups of about `group_windows`
    windows of them are balanced by multiway differencing, so the windows of
    a group are nearly equally full. A group lives within one task and has a
    fixed size, so memory stays bounded and nothing is shuffled. Returns one
    row per piece with its little-endian 32-bit `ids`; repeated rows and ids
    are packed like any other row, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_ordinary
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        tokens = 0
        done: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset, length = 0, sum(p[2] for p in pieces)
            for p in pieces:
                done.append((*p, sequence, offset, length))
                offset += p[2]
            sequence += 1

        def settle() -> None:
            for window in pack_lengths([p[2] for p in waiting], capacity):
                place([waiting[i] for i in window])
            waiting.clear()

        def table() -> pa.RecordBatch:
            columns = list(zip(*done))
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
            names = [field.split()[0] for field in PIECES.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
            done.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    place([(doc, start, capacity, ids[start:start + capacity].tobytes(), len(ids))])
                parts = -(-(len(ids) - full) // piece)
                for part in np.array_split(np.arange(full, len(ids)), parts) if parts else []:
                    waiting.append((doc, int(part[0]), len(part), ids[part[0]:part[-1] + 1].tobytes(), len(ids)))
                    tokens += len(part)
                if tokens >= group_windows * capacity:
                    settle()
                    tokens = 0
                if len(done) >= 1024:
                    yield table()
        if waiting:
            settle()
        if done:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)

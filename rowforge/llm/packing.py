"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing.

Each task tokenises its documents, cuts full sequences off long ones, and pools the rest.
A pool holds the tokens of a few dozen windows; the differencing method deals its pieces
into that many near-equal windows. Partial partitions are merged so that the full windows of
one meet the empty windows of the other, which leaves the windows within a few tokens of
each other. No shuffle is needed, and a task holds one pool at a time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.common import release_memory

END_OF_TEXT = "<|endoftext|>"
# The split pattern of byte-level BPE with 50,257 ids.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNSPLIT = r"(?s).+"
# Matching SPLIT needs memory for every blank in a row, and fails at about a million.
MANY_BLANKS = 100_000
LONG_BLANK = regex.compile(r"\p{White_Space}{%d,}" % MANY_BLANKS)


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """A tokenizer file of the byte-level kind, as an encoder with the same ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, path: str) -> np.ndarray:
    """The ids of ``text``, special strings in it included. Very long runs of blanks are encoded apart."""
    encoding, parts, at = byte_level_encoding(path), [], 0
    for run in LONG_BLANK.finditer(text) if len(text) >= MANY_BLANKS else ():
        # The pattern leaves the last blank to a word that follows.
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(byte_level_encoding(path, UNSPLIT).encode_to_numpy(text[run.start() : end]))
        at = end
    last = encoding.encode_to_numpy(text[at:], allowed_special="all")
    return np.concatenate([*parts, last]) if parts else last


def near_equal(sizes: list[int], ways: int) -> list[list[int]]:
    """``ways`` lists of positions in ``sizes`` with near-equal sums, by Karmarkar-Karp differencing."""
    # A partial partition: its spread (negated, for the heap), a tie-breaker, its sums over
    # the smallest of them in ascending order, and the pieces in each window as nested pairs.
    partial = [(-s, n, [0] * (ways - 1) + [s], [None] * (ways - 1) + [n]) for n, s in enumerate(sizes)]
    heapq.heapify(partial)
    while len(partial) > 1:
        _, _, sums, members = heapq.heappop(partial)
        _, order, others, more = heapq.heappop(partial)
        merged = sorted(
            ((a + b, n) for n, (a, b) in enumerate(zip(sums, reversed(others), strict=True)))
        )
        least = merged[0][0]
        pairs = [(members[n], more[ways - 1 - n]) for _, n in merged]
        heapq.heappush(partial, (least - merged[-1][0], order, [s - least for s, _ in merged], pairs))
    return [_flat(window) for window in partial[0][3]] if partial else [[] for _ in range(ways)]


def _flat(pairs) -> list[int]:
    found, open_pairs = [], [pairs]
    while open_pairs:
        pair = open_pairs.pop()
        if isinstance(pair, tuple):
            open_pairs.extend(pair)
        elif pair is not None:
            found.append(pair)
    return found


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The pieces in near-equal windows of at most ``capacity``: one more window whenever one exceeds it."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = near_equal(sizes, ways)
        if all(sum(sizes[n] for n in window) <= capacity for window in dealt):
            return dealt
        ways += 1


class Packer:
    """Packs one task's documents; ``add`` and ``finish`` yield (document, start, ids, sequence, offset)."""

    def __init__(self, capacity: int, pool_windows: int, longest: int, task: int):
        self.capacity = capacity
        # The spare tokens leave room for the differences between windows.
        self.window = capacity - capacity // 128
        self.pool_tokens = pool_windows * self.window
        self.longest = longest
        # The last tokens of a pool are cut small: they are the change that evens out the windows.
        self.change = capacity // 2
        self.small = max(1, capacity // 64)
        self.sequence = task << 33
        self.pool: list[tuple[int, int, np.ndarray]] = []
        self.pooled = 0

    def _place(self, pieces) -> Iterator[tuple]:
        offset = 0
        for document, start, ids in pieces:
            yield document, start, ids, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def _empty(self) -> Iterator[tuple]:
        for window in windows([len(ids) for _, _, ids in self.pool], self.capacity):
            if window:
                yield from self._place(self.pool[n] for n in sorted(window))
        self.pool, self.pooled = [], 0

    def add(self, document: int, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._place([(document, start, ids[start : start + self.capacity])])
        while whole < len(ids):
            room = self.pool_tokens - self.pooled
            most = min(self.longest, room - self.change) if room > self.change else min(self.small, room)
            piece = ids[whole : whole + most]
            self.pool.append((document, whole, piece))
            self.pooled += len(piece)
            whole += len(piece)
            if self.pooled == self.pool_tokens:
                yield from self._empty()

    def finish(self) -> Iterator[tuple]:
        """Deal the last pool's full windows like any pool, then cut the remainder at powers of two."""
        pieces, self.pool = self.pool[::-1], []
        left = self.pooled % self.window
        full = self.pooled - left
        while full:
            document, start, ids = pieces.pop()
            most = full - self.change if full > self.change else min(self.small, full)
            self.pool.append((document, start, ids[:most]))
            if len(ids) > most:
                pieces.append((document, start + most, ids[most:]))
            full -= len(self.pool[-1][2])
        yield from self._empty()
        while left:
            room = min(self.capacity, 1 << left.bit_length() - 1)
            left -= room
            window = []
            while room:
                document, start, ids = pieces.pop()
                window.append((document, start, ids[:room]))
                if len(ids) > room:
                    pieces.append((document, start + room, ids[room:]))
                room -= len(window[-1][2])
            yield from self._place(window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    pool_windows: int = 32,
    longest_piece: int = 256,
    end_id: int = 0,
) -> DataFrame:
    """One row for each piece of a document: where it is from, where it lies, and its token ids.

    A document is its text's ids, special strings in it included, then ``end_id``; a null
    text is empty. Columns: the id, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence, without gaps). No sequence exceeds
    ``capacity``. Windows of a pool fall a few tokens short of it; what is left of a partition
    after its last full window gets powers of two as lengths, which need no padding. What does not fill a
    sequence of its own is cut into pieces of at most ``longest_piece``, since many small
    pieces part more evenly. Repeated rows are packed as often as they occur. An empty table
    gives no rows.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, pool_windows, longest_piece, TaskContext.get().partitionId())
        facts: dict[int, tuple] = {}  # of documents that the pool or the open rows name
        rows: list[tuple] = []
        count = 0

        def out() -> pa.RecordBatch:
            columns = [
                pa.array([facts[r[0]][0] for r in rows], id_arrow),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([len(r[2]) for r in rows], pa.int64()),
                pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary()),
                pa.array([facts[r[0]][1] for r in rows], pa.int64()),
                pa.array([r[3] for r in rows], pa.int64()),
                pa.array([r[4] for r in rows], pa.int64()),
            ]
            rows.clear()
            for key in facts.keys() - {p[0] for p in packer.pool}:
                del facts[key]
            return pa.RecordBatch.from_arrays(columns, names)

        names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        id_arrow = None
        for batch in batches:
            id_arrow = batch.column(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or "", tokenizer_file), np.uint32(end_id))
                count += 1
                facts[count] = (document, len(ids))
                rows.extend(packer.add(count, ids))
                if len(rows) >= 4000:
                    yield out()
        rows.extend(packer.finish())
        if rows:
            yield out()
        release_memory()

    schema = (
        f"`{id_column}` {id_type}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, schema)

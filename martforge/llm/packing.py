"""Packing token streams into fixed windows by minimum bin slack.

Documents longer than a window fill windows of their own; what remains of each
document is packed with others. For every window a bitset marks the lengths
that some choice of remainders adds up to (subset sums, one shift per piece);
the sum nearest the window's capacity is taken and traced back to the number
of pieces of each length (Gupta and Ho, "A new heuristic algorithm for the
one-dimensional bin-packing problem", 1999). Each task packs its own stream
from a bounded pool, so nothing is shuffled and the loss of an executor costs
only its tasks. The last few pieces of a task are cut to close its windows,
and what is left over becomes sequences of power-of-two lengths, which need no
padding.
"""

from __future__ import annotations

import base64
import json
import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 2048
POOL = 2048
_RESERVE = 512
# How the vocabulary's tokenizer splits text before merging bytes.
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@cache
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of ``vocabulary``.tiktoken with the added tokens of ``vocabulary``.json."""
    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        pairs = [line.split() for line in lines]
    with open(f"{vocabulary}.json", encoding="utf-8") as settings:
        added = {t["content"]: t["id"] for t in json.load(settings)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, special_tokens=added,
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(f"{vocabulary}.json")


def _token_ids(vocabulary: str, text: str) -> list[int]:
    try:
        return _encoding(vocabulary).encode(text, allowed_special="all", disallowed_special=())
    except ValueError:  # runs of a million spaces are too long for its pattern
        return _tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def fill_window(lengths: list[int], counts: Callable[[int], int],
                capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best; at least the longest piece.

    ``lengths`` holds the lengths at hand in rising order, none above
    ``capacity``; ``counts`` tells how many pieces have one.
    """
    longest = lengths[-1]
    room = capacity - longest
    full, reach, layers = 1 << room, 1, []
    mask = (full << 1) - 1
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        for _ in range(min(counts(length) - (length == longest), room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            layers.append((length, reach))
            reach = grown
        if reach & full:
            break
    chosen: dict[int, int] = defaultdict(int, {longest: 1})
    total = reach.bit_length() - 1
    for length, before in reversed(layers):  # a sum already reachable did not need this piece
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return dict(chosen)


class _Packer:
    """Packs one task's documents; emits (document, start, ids, tokens, sequence, offset)."""

    def __init__(self, first_sequence: int) -> None:
        self.sequence = first_sequence
        self.pool: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []  # of the pool, in rising order
        self.pieces = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, tokens in pieces:
            yield doc, start, ids.tobytes(), len(ids), tokens, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // WINDOW * WINDOW
        for start in range(0, whole, WINDOW):
            yield from self._close([(doc, start, ids[start:start + WINDOW], len(ids))])
        if len(ids) > whole:
            length = len(ids) - whole
            if length not in self.pool:
                self.pool[length] = []
                insort(self.lengths, length)
            self.pool[length].append((doc, whole, ids[whole:].copy(), len(ids)))
            self.pieces += 1
        if self.pieces >= POOL:
            yield from self.pack(_RESERVE)

    def pack(self, reserve: int) -> Iterator[tuple]:
        while self.pieces > reserve:
            chosen = fill_window(self.lengths, lambda n: len(self.pool[n]), WINDOW)
            if sum(n * k for n, k in chosen.items()) < WINDOW and reserve == 0:
                return
            window = []
            for length, count in chosen.items():
                window += [self.pool[length].pop() for _ in range(count)]
                if not self.pool[length]:
                    del self.pool[length]
                    self.lengths.remove(length)
            self.pieces -= len(window)
            yield from self._close(window)

    def finish(self) -> Iterator[tuple]:
        """Exact fills first; then cut the last pieces at the window borders."""
        yield from self.pack(0)
        rest = [p for n in reversed(self.lengths) for p in self.pool[n]]
        left = sum(len(p[2]) for p in rest)
        while left:
            room = WINDOW if left >= WINDOW else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc, start, ids, tokens = rest.pop(0)
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], tokens))
                    ids = ids[:room]
                window.append((doc, start, ids, tokens))
                room -= len(ids)
            yield from self._close(window)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenise every document whole and pack all tokens into windows of 2048.

    Takes ``doc_id`` and ``text`` (null: empty); a document's ids end with
    ``end_id``, so an empty one is that id alone. ``tokenizer_dir`` (default:
    the environment variable TOKENIZER_DIR) holds ``byte_bpe_50k.tiktoken``
    and ``byte_bpe_50k.json``, whose added tokens become single ids in a text too.
    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``ids`` (little-endian unsigned 32-bit), ``length``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in its sequence. A sequence holds 2048 ids or
    a smaller power of two.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    columns = ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = _token_ids(vocabulary, text or "")
                ids.append(end_id)
                rows.extend(packer.add(doc, np.array(ids, "<u4")))
                if len(rows) >= 4096:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        rows.extend(packer.finish())
        yield pd.DataFrame(rows, columns=columns)

    # As text, ids next to nulls stay exact in pandas.
    packed = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        pack, "doc_id string, start bigint, ids binary, length bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

"""Packing whole documents into as few windows as possible by a grouping genetic algorithm.

Unlike a stream packer this one cuts no document that fits a window. Pieces
shorter than a window are dealt by hash into problems of a few thousand. Each
problem is solved on several islands at once: a population of packings, whose
genes are whole windows. Crossover puts well-filled windows of one parent into
the other, dissolves the windows that hold the same pieces and returns what they
leave over by best fit, longest first (Falkenauer, "A hybrid grouping genetic
algorithm for bin packing", 1996). Between epochs every island sends its best
packings to the next one. A problem whose packing needs no more windows than its
ids fill is solved and leaves the search.
"""

from __future__ import annotations

import math
import os
import random
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.word_tokens import WordTokens
from martforge.session import materialize

WINDOW = 2048
PIECES_PER_PROBLEM = 4096
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 24
POPULATION = 6
_MIGRANTS = 2
_PROBLEMS_PER_TASK = 4


class Packing:
    """Windows of pieces (by number; 0 is the longest) and the room left in each."""

    def __init__(self, windows: list[list[int]], room: list[int]) -> None:
        self.windows, self.room = windows, room

    def add_best_fit(self, pieces: list[int], lengths: list[int]) -> Packing:
        """Put each piece, in order, into the window it fills closest to the brim."""
        by_room: list[list[int]] = [[] for _ in range(WINDOW + 1)]
        open_rooms = 0  # bit r: some window has room for r more ids
        for window, room in enumerate(self.room):
            by_room[room].append(window)
            open_rooms |= 1 << room
        for piece in pieces:
            length = lengths[piece]
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                window = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
            else:
                room, window = WINDOW, len(self.windows)
                self.windows.append([])
                self.room.append(room)
            self.windows[window].append(piece)
            self.room[window] = room = room - length
            by_room[room].append(window)
            open_rooms |= 1 << room
        return self

    def rank(self) -> tuple[int, int]:
        """Fewer windows first; then those whose free room lies together."""
        return len(self.windows), -sum(r * r for r in self.room)

    def to_bytes(self, pieces: int) -> bytes:
        """The window of every piece."""
        window_of = np.empty(pieces, "<u4")
        for number, window in enumerate(self.windows):
            window_of[window] = number
        return window_of.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, lengths: list[int]) -> Packing:
        window_of = np.frombuffer(data, "<u4").tolist()
        windows: list[list[int]] = [[] for _ in range(max(window_of) + 1)]
        for piece, window in enumerate(window_of):
            windows[window].append(piece)
        return cls(windows, [WINDOW - sum(lengths[p] for p in w) for w in windows])


def crossover(one: Packing, other: Packing, lengths: list[int], draw: random.Random) -> Packing:
    """``one`` with some of the best-filled windows of ``other``; no piece is lost or doubled.

    Of the windows of ``one`` that the new ones leave whole, a part of those with
    room to spare is dissolved too.
    """
    best = sorted((room, draw.random(), i) for i, room in enumerate(other.room))
    best = best[:max(1, int(len(best) * draw.uniform(0.2, 0.8)))]
    windows, room = [other.windows[i][:] for _, _, i in best], [r for r, _, _ in best]
    placed, displaced = {piece for window in windows for piece in window}, []
    for window, left in zip(one.windows, one.room):
        if placed.isdisjoint(window) and (left == 0 or draw.random() < 0.7):
            windows.append(window[:])
            room.append(left)
        else:
            displaced += [piece for piece in window if piece not in placed]
    return Packing(windows, room).add_best_fit(sorted(displaced), lengths)


def evolve(lengths: list[int], seeds: list[Packing], draw: random.Random) -> list[Packing]:
    """One epoch on one island; the population afterwards, best first.

    ``lengths`` falls. The population starts from ``seeds`` and packings of the
    pieces in random order, and ends early once a packing has no window too many.
    """
    fewest = math.ceil(sum(lengths) / WINDOW)
    everything = range(len(lengths))
    population = seeds + [
        Packing([], []).add_best_fit(draw.sample(everything, len(lengths)), lengths)
        for _ in range(POPULATION - len(seeds))]
    population.sort(key=Packing.rank)
    population = population[:POPULATION]
    for _ in range(GENERATIONS):
        if len(population[0].windows) <= fewest:
            break
        one, other = draw.sample(population, 2)
        child = crossover(one, other, lengths, draw)
        if child.rank() < population[-1].rank():
            population[-1] = child
            population.sort(key=Packing.rank)
    return population


def _evolve_islands(islands: DataFrame, tasks: int, epoch: int) -> DataFrame:
    """One epoch on every island: its best packings, and whether one is perfect."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for problem, island, lengths, packings in batch.itertuples(index=False):
                lengths = lengths.tolist()
                found = evolve(lengths, [Packing.from_bytes(p, lengths) for p in packings],
                               random.Random(f"{problem}:{island}:{epoch}"))
                windows = len(found[0].windows)
                rows.append((problem, island, lengths, [p.to_bytes(len(lengths)) for p in found],
                             windows, windows * WINDOW - sum(lengths) < WINDOW))
            yield pd.DataFrame(rows, columns=["problem", "island", "lengths", "packings",
                                              "windows", "solved"])

    return islands.repartition(tasks, "problem", "island").mapInPandas(
        run, "problem bigint, island int, lengths array<int>, packings array<binary>, "
             "windows int, solved boolean")


def _migrate(islands: DataFrame) -> DataFrame:
    """The unsolved problems; every island also gets the best packings of the one before it."""
    solved = F.max("solved").over(Window.partitionBy("problem"))
    stay = F.struct("island", F.col("packings").alias("packings"))
    move = F.struct(((F.col("island") + 1) % ISLANDS).alias("island"),
                    F.slice("packings", 1, _MIGRANTS).alias("packings"))
    return (islands.withColumn("solved", solved).where("NOT solved")
            .select("problem", "lengths", F.explode(F.array(stay, move)).alias("sent"))
            .groupBy("problem", F.col("sent.island").alias("island"))
            .agg(F.first("lengths").alias("lengths"),
                 F.flatten(F.collect_list("sent.packings")).alias("packings"))
            .select("problem", "island", "lengths", "packings"))


def _places(solutions: DataFrame) -> DataFrame:
    """Per piece its window, numbered by the window's smallest piece id, and its offset there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pieces, lengths, packing in batch.itertuples(index=False):
                window = np.frombuffer(packing, "<u4")
                order = np.argsort(window, kind="stable")
                first = np.flatnonzero(np.diff(window[order], prepend=-1))
                length, count = lengths[order], np.diff(first, append=len(order))
                before = np.cumsum(length) - length
                yield pd.DataFrame({
                    "__piece": pieces[order],
                    "sequence_id": np.repeat(np.minimum.reduceat(pieces[order], first), count),
                    "offset": before - np.repeat(before[first], count)})

    return solutions.mapInPandas(run, "__piece bigint, sequence_id bigint, offset bigint")


def place_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` (``length`` from 1 to 2048) with ``sequence_id`` and ``offset``.

    Sequences hold at most 2048 ids without gaps. Only lengths travel through the
    search; all other columns are written once and joined to their places.
    """
    table = materialize(pieces.withColumn("__piece", F.monotonically_increasing_id()), "pieces")
    short = table.where(F.col("length") < WINDOW)
    count = max(1, math.ceil(short.count() / PIECES_PER_PROBLEM))
    problems = materialize(
        short.groupBy(F.pmod(F.xxhash64("__piece"), F.lit(count)).alias("problem"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("length"),
                                                  "__piece")), asc=False).alias("pieces"))
        .select("problem", F.col("pieces.__piece").alias("pieces"),
                F.col("pieces.length").alias("lengths")), "packing-problems")
    islands = problems.select(
        "problem", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
        "lengths", F.array().cast("array<binary>").alias("packings"))
    tasks, found = math.ceil(count * ISLANDS / _PROBLEMS_PER_TASK), None
    for epoch in range(EPOCHS):
        state = materialize(_evolve_islands(islands, tasks, epoch), "packing-islands")
        best = state.select("problem", "windows", F.element_at("packings", 1).alias("packing"))
        found = best if found is None else found.unionByName(best)
        islands = _migrate(state)
    solutions = problems.join(found.groupBy("problem").agg(
        F.min_by("packing", "windows").alias("packing")), "problem")
    placed = table.join(_places(solutions.select("pieces", "lengths", "packing")), "__piece", "left")
    return placed.withColumns({  # a full window is a sequence of its own
        "sequence_id": F.coalesce("sequence_id", "__piece"),
        "offset": F.coalesce("offset", F.lit(0).cast("long"))}).drop("__piece")


@cache
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                    end_id: int = 0) -> DataFrame:
    """The ids of every document, cut into pieces of 2048 only where there are more.

    Takes ``doc_id`` and ``text`` (null: empty); a document's ids end with
    ``end_id``, so an empty one is that id alone. ``tokenizer_dir`` (default: the
    environment variable TOKENIZER_DIR) holds ``word_bpe_49k.json``. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). Repeated rows are documents of their own.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, width = np.array([end_id], "<u4").tobytes(), 4 * WINDOW
    columns = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, rows = _tokens(path), []
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
                if len(rows) >= 2048:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    # As text, ids next to nulls stay exact in pandas.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack_whole_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                         end_id: int = 0) -> DataFrame:
    """All documents in sequences of at most 2048 ids: ``document_pieces`` with their places."""
    return place_pieces(document_pieces(docs, tokenizer_dir, end_id))

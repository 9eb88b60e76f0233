"""Similarity digests of whole texts: improbable features in chained Bloom filters.

A digest keeps the byte windows that are least likely to turn up by chance, in
the manner of Roussev, "Data Fingerprinting with Similarity Digests" (2010).
Every window of 16 bytes is ranked by its entropy (of order 2: the fewer equal
bytes, the rarer the window in text); a window is selected where it outranks
its neighbours, so an edit changes only the selection around it. Selected
windows go, in text order, into 2048-bit Bloom filters of at most 160 windows
each, chained as the text grows. Two digests are compared filter by filter:
common bits, less those expected by chance, over the most there could be.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 16
REACH = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
_HASHES = 5
_CHUNK = 1 << 21
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _improbability(data: np.ndarray) -> np.ndarray:
    """Rank of each window start; smaller is rarer. Ties are broken by content."""
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        ahead[:-lag] += same
        behind[lag:] += same
    # Pairs of equal bytes in a window: slide by dropping the first byte's pairs
    # and adding those of the byte that enters.
    first = sum(int(np.count_nonzero(data[:WINDOW] == b)) ** 2 for b in set(data[:WINDOW].tolist()))
    steps = behind[WINDOW:].astype(np.int32) - ahead[:-WINDOW]
    pairs = np.concatenate([[(first - WINDOW) // 2], steps]).cumsum().astype(np.uint16)
    n = len(pairs)
    tie = data[:n] * np.uint8(73) + data[5:n + 5] * np.uint8(151) + data[11:n + 11] * np.uint8(197)
    return (pairs << np.uint16(8)) | tie


def _lowest_ahead(rank: np.ndarray) -> np.ndarray:
    """Lowest of the REACH ranks that start at each position (short at the end)."""
    low = rank.copy()
    for lag in (1, 2, 4):
        low[:-lag] = np.minimum(low[:-lag], low[lag:])
    return low


def _features(data: np.ndarray) -> np.ndarray:
    """Starts of the selected windows, in order; the first window is always one."""
    if len(data) <= WINDOW:
        return np.zeros(min(len(data), 1), np.int64)
    rank = _improbability(data)
    low = _lowest_ahead(rank)
    wins = np.ones(len(rank), bool)
    wins[:-1] &= rank[:-1] <= low[1:]
    wins[REACH:] &= rank[REACH:] < low[:-REACH]
    before = np.minimum.accumulate(rank[:REACH])
    k = min(REACH, len(rank))
    wins[1:k] &= rank[1:k] < before[:k - 1]
    wins[0] = True
    return np.flatnonzero(wins)


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    halves = np.ascontiguousarray(windows).view(np.uint64)
    mixed = (halves[:, 0] * _A) ^ ((halves[:, 1] + _B) * _B)
    mixed ^= mixed >> np.uint64(31)
    mixed *= _A
    return mixed ^ (mixed >> np.uint64(29))


def fingerprint(text: str | None) -> str:
    """The digest of a whole text, as base64 of its filters; empty for an empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    hashes = []
    # Long texts go in overlapping pieces, which keeps the working memory bounded.
    for at in range(0, len(data), _CHUNK):
        piece = data[max(0, at - REACH):at + _CHUNK + WINDOW + REACH]
        starts = _features(piece) + max(0, at - REACH)
        inside = (starts >= at) & (starts < at + _CHUNK)
        hashes.append(_hashes(data, starts[inside]) if len(data) <= _CHUNK
                      else _hashes(piece, starts[inside] - max(0, at - REACH)))
    if not hashes:
        return ""
    # A repeated window says nothing new: only its first occurrence counts.
    found = np.concatenate(hashes)
    found = found[np.sort(np.unique(found, return_index=True)[1])]
    bits = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    link = np.arange(len(found)) // FILTER_FEATURES
    for k in range(_HASHES):
        bits[link, ((found >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
    return base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode("ascii")


def likeness(left: str | None, right: str | None) -> float:
    """How much of the shorter digest the longer one holds, 0 to 1; 1 for equal digests."""
    left, right = left or "", right or ""
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64)
            for x in sorted((left, right), key=lambda x: (len(x), x)))
    set_b = np.bitwise_count(b).sum(axis=1).astype(float)
    best = []
    for row in a:
        common = np.bitwise_count(b & row).sum(axis=1)
        ones = float(np.bitwise_count(row).sum())
        chance = ones * set_b / FILTER_BITS
        most = np.minimum(ones, set_b)
        best.append(float(np.max((common - chance) / np.maximum(most - chance, 1e-9))))
    return float(np.clip(np.mean(best), 0.0, 1.0))


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Digest each named text column: ``columns`` maps text column to new column.

    The text columns are replaced by their digests; all other columns stay. A
    null text has the digest of an empty one, the empty string. Texts that
    recur within a batch are digested once.
    """
    kept = [c for c in df.columns if c not in columns]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str | None, str] = {}
            out = batch[kept].copy()
            for source, target in columns.items():
                values = []
                for text in batch[source]:
                    if text not in known:
                        known[text] = fingerprint(text)
                    values.append(known[text])
                out[target] = values
            yield out

    schema = df.select(*[F.col(f"`{c}`") for c in kept],
                       *[F.lit("").alias(t) for t in columns.values()]).schema
    return df.mapInPandas(digest, schema)


@F.pandas_udf(T.DoubleType())
def _likeness_column(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([likeness(a, b) for a, b in zip(left, right)], dtype="float64")


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """The likeness of two digest columns, 0 to 1."""
    return _likeness_column(left, right)

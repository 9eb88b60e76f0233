"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift
them, full shingle sets confirm them.

1. Every text becomes its set of word shingles, MinHash samples of that set,
   one key per band of samples, and an odd sketch (Mitzenmacher et al.,
   "Efficient Estimation for High Similarities using Odd Sketches", WWW 2014):
   each sample flips one bit of a small bitmap, so the number of differing
   bits of two bitmaps gives their similarity, most precisely near 1.
2. Documents with equal shingle sets form one class; its smallest id stands for
   it from here on, so a group of copies costs one row.
3. In every band bucket the document that shares most buckets with others (the
   least edited of its group) is compared with each member: a star, never all
   pairs. Odd sketches drop the unlike; the full sets decide the rest.
4. A star can miss a link between two edited copies. Documents that shared a
   bucket but lie outside their neighbourhood's largest group are therefore
   compared with all of it, in blocks of bounded size: sketches first, full
   sets for what they let pass. Many pages of one template can form a large
   neighbourhood without being near duplicates. Such a neighbourhood is first
   split: alike sets always share one of their rarest shingles, so only
   documents that do stay together.
5. Connected components of all confirmed links give the groups.

The hash family misses a pair at the threshold with a chance of (1 - 0.8^5)^32,
about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.components import connected_components
from martforge.operators.joins import bounded_broadcast
from martforge.session import materialize

ROWS, BANDS = 5, 32
SKETCH_BITS = 1024
_SAMPLES = ROWS * BANDS
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FAMILY = np.random.default_rng(20240229)
_SCALE = _FAMILY.integers(0, 1 << 32, _SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _FAMILY.integers(0, 1 << 32, _SAMPLES, dtype=np.uint32)
_SALT = _FAMILY.integers(0, 1 << 63, _SAMPLES, dtype=np.uint64)
# Allowance, in similarity, for the error of the samples and the bitmap: about
# five standard deviations at a similarity of 0.8.
_SLACK = 0.18
# Documents on each side of one block comparison.
_BLOCK = 128


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words (or a null) has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = hashes[:len(words) - size + 1].copy()
    for k in range(1, size):
        runs = runs * _MIX + hashes[k:len(words) - size + 1 + k]
    return np.unique(runs)


def _min_hashes(items: np.ndarray) -> np.ndarray:
    short = (items >> np.uint64(32)).astype(np.uint32)
    low = np.full(_SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at:at + 2048, None] * _SCALE + _SHIFT).min(axis=0), out=low)
    return low


def _signature(items: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys and odd sketch of a set of shingles."""
    mixed = (_min_hashes(items).astype(np.uint64) + _SALT) * _MIX
    mixed ^= mixed >> np.uint64(29)
    keys = np.zeros(BANDS, np.uint64)
    for row in mixed.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(32)
    flips = np.bincount((mixed * _MIX >> np.uint64(40)).astype(np.int64) % SKETCH_BITS,
                        minlength=SKETCH_BITS) & 1
    return keys.view(np.int64), np.packbits(flips.astype(np.uint8)).tobytes()


def _most_differing_bits(threshold: float) -> int:
    """Differing bits a pair at ``threshold`` stays within, error margin included."""
    apart = 2 * _SAMPLES * (1 - max(threshold - _SLACK, 0.0))
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS))))


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    @F.pandas_udf("n_shingles bigint, digest binary, keys array<bigint>, odd binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(text, size)
            keys, odd = _signature(items) if len(items) else (None, None)
            rows.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), keys, odd))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "keys", "odd"])

    return docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def _stars(members: DataFrame) -> DataFrame:
    """Pairs (u, v): every member u of a bucket with the bucket's best-connected member v."""
    rows = members.select("id", F.explode("keys").alias("key"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(rows.join(sizes, "key"), "near-buckets")
    reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
    ranked = shared.join(reach, "id")
    top = ranked.groupBy("key").agg(F.max("reach").alias("reach"))
    hubs = ranked.join(top, ["key", "reach"]).groupBy("key").agg(F.min("id").alias("hub"))
    return (shared.join(hubs, "key").where("id != hub")
            .select(F.col("id").alias("u"), F.col("hub").alias("v")).distinct())


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` (u, v) with ``linked``: whether sketches and full shingle sets agree."""
    most = _most_differing_bits(percent / 100)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, None
        for batch in batches:
            near = np.bitwise_count(_bitmaps(batch["u_odd"]) ^ _bitmaps(batch["v_odd"])
                                    ).sum(axis=1) <= most
            linked = []
            for close, v, left, right in zip(near, batch["v"], batch["u_text"], batch["v_text"]):
                if close and hub != v:
                    hub, hub_set = v, shingles(right, size)
                linked.append(bool(close) and _linked(shingles(left, size), hub_set, percent))
            yield batch[["u", "v"]].assign(linked=linked)

    side = lambda k: texts.select(F.col("id").alias(k), F.col("text").alias(f"{k}_text"),
                                  F.col("odd").alias(f"{k}_odd"))
    return (pairs.join(side("u"), "u").join(side("v"), "v")
            .mapInPandas(confirm, "u bigint, v bigint, linked boolean"))


def _bitmaps(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def _component_sizes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents per component (n), and per neighbourhood (total, top: its largest component)."""
    sizes = members.groupBy("neighbourhood", "component").agg(F.count(F.lit(1)).alias("n"))
    return sizes, sizes.groupBy("neighbourhood").agg(F.sum("n").alias("total"), F.max("n").alias("top"))


def _rare_shingles(members: DataFrame, size: int, percent: int) -> DataFrame:
    """The shingles (``shingle``) by which each document could meet one that is alike.

    Put the shingles of all documents in one order, from rare to common. Of two sets
    that are alike to ``percent`` %, the first (100 - percent) % of each, and one more,
    have a shingle in common. Those that stand in one document alone come first and
    meet nothing, so they only use up places.
    """
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, component, text in zip(batch["id"], batch["component"], batch["text"]):
                items = shingles(text, size).view(np.int64)
                yield pd.DataFrame({"id": key, "component": component, "n": len(items),
                                    "shingle": items})

    items = materialize(members.select("id", "component", "text").mapInPandas(
        explode, "id bigint, component bigint, n bigint, shingle bigint"), "near-shingles")
    common = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    shared = items.join(common, "shingle").groupBy("id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("shared"))
    places = F.expr(f"n - ceil(n * {percent} / 100) + 1 - (n - size(shared))").cast("int")
    return shared.withColumn("places", places).where("places > 0").select(
        "id", "component", F.explode(F.slice("shared", 1, F.col("places"))["shingle"]).alias("shingle"))


def _split_crowded(members: DataFrame, around: DataFrame, size: int, percent: int) -> DataFrame:
    """``around`` (component, neighbourhood) with large neighbourhoods split by rare shingles.

    Only those are split in which more than one block of documents lies outside the
    largest component. Components that share no rare shingle with another drop out.
    """
    crowded = materialize(_component_sizes(members)[1].where(F.col("total") - F.col("top") > _BLOCK)
                          .select("neighbourhood"), "near-crowded")
    if crowded.isEmpty():
        return around
    crowded = bounded_broadcast(crowded)
    inside = members.join(crowded, "neighbourhood", "left_semi")
    rare = materialize(_rare_shingles(inside, size, percent), "near-rare")
    between = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                          ).where("low != high").select("shingle")
    meeting = materialize(
        rare.join(between, "shingle").withColumnRenamed("shingle", "neighbourhood")
        .join(members.select("id", "odd"), "id").withColumn("text", F.lit(None).cast("string")),
        "near-meeting")
    near = materialize(_missed_links(meeting, size, percent, exact=False), "near-close")
    ends = near.select(F.col("u").alias("node")).unionByName(near.select(F.col("v").alias("node")))
    split = connected_components(near, ends).select(
        F.col("node").alias("component"), F.col("component").alias("neighbourhood"))
    return around.join(crowded, "neighbourhood", "left_anti").select(*split.columns).unionByName(split)


def _missed_links(members: DataFrame, size: int, percent: int, exact: bool = True) -> DataFrame:
    """Links (u, v) between components of a neighbourhood that no star has found.

    ``members`` has id, component, neighbourhood, text and odd. Everything
    outside a neighbourhood's largest component meets the whole neighbourhood.
    Unless ``exact``, the sketches alone decide and no text is needed. Components that
    links of the same two blocks already connect, also by way of others, get no further link.
    """
    most = _most_differing_bits(percent / 100)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for apart, others in zip(batch["apart"], batch["others"]):
                if apart is None or others is None:
                    continue
                odd = _bitmaps(pd.Series([o["odd"] for o in others]))
                labels = np.array([o["component"] for o in others])
                sets: dict[int, np.ndarray] = {}
                # For each component, the group that the links found here put it in.
                group = np.array([*labels, *(a["component"] for a in apart)])
                for a, at in zip(apart, range(len(others), len(group))):
                    bits = np.bitwise_count(odd ^ np.frombuffer(a["odd"], np.uint64)).sum(axis=1)
                    own = None
                    for k in np.flatnonzero((bits <= most) & (group[:len(others)] != group[at])):
                        if group[k] == group[at]:
                            continue
                        if exact:
                            own = shingles(a["text"], size) if own is None else own
                            if k not in sets:
                                sets[k] = shingles(others[k]["text"], size)
                        if not exact or _linked(own, sets[k], percent):
                            found.append((a["component"], labels[k]))
                            group[group == group[k]] = group[at]
            yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    sizes, shape = _component_sizes(members)
    largest = (sizes.join(shape, "neighbourhood").where("n = top").groupBy("neighbourhood")
               .agg(F.min("component").alias("largest"), F.first("total").alias("total"),
                    F.first("top").alias("top")))
    # One row per neighbourhood: broadcast while small, so that none is gathered in a task.
    largest = bounded_broadcast(materialize(largest, "near-largest"))
    rows = members.join(largest, "neighbourhood").select(
        "neighbourhood", F.struct("component", "odd", "text").alias("doc"),
        (F.col("component") != F.col("largest")).alias("outside"),
        F.ceil(F.col("total") / _BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("total") - F.col("top")) / _BLOCK).cast("int").alias("outside_blocks"),
        F.abs(F.xxhash64("id")).alias("draw"))
    # Block i of the documents outside meets block j of all documents in group (i, j).
    apart = rows.where("outside").select(
        "neighbourhood", (F.col("draw") % F.col("outside_blocks")).cast("int").alias("i"),
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("j"),
        F.col("doc").alias("apart"), F.lit(None).cast(rows.schema["doc"].dataType).alias("other"))
    others = rows.select(
        "neighbourhood", F.explode(F.expr("sequence(0, outside_blocks - 1)")).alias("i"),
        (F.col("draw") % F.col("blocks")).cast("int").alias("j"),
        F.lit(None).cast(rows.schema["doc"].dataType).alias("apart"), F.col("doc").alias("other"))
    return (apart.unionByName(others).groupBy("neighbourhood", "i", "j")
            .agg(F.collect_list("apart").alias("apart"), F.collect_list("other").alias("others"))
            .select("apart", "others").mapInPandas(compare, "u bigint, v bigint").distinct())


def near_duplicates(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle-set similarity of ``percent`` % or more.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns
    a row per input row: ``doc_id``, ``n_shingles`` (size of its set of
    ``size``-word shingles), ``component_id`` (the smallest ``doc_id`` reachable
    over links, itself included) and ``kept`` (it is that document). Texts that
    are null or without words have no shingles and link with nothing. Rows that
    repeat a ``doc_id`` share its group; a null ``doc_id`` stays alone and kept.
    """
    sketches = materialize(_sketch_documents(docs, size), "near-sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("id")),
                          "near-classes")
    members = (filled.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("id"), "keys", "odd"))
    pairs = materialize(_stars(members), "near-stars")
    involved = materialize(pairs.select(F.col("u").alias("id")).unionByName(
        pairs.select(F.col("v").alias("id"))).distinct(), "near-involved")
    # Only documents that share a bucket travel with their texts.
    few = bounded_broadcast(involved)
    texts = materialize(
        docs.select(F.col("doc_id").alias("id"), "text").join(few, "id", "left_semi")
        .join(members.select("id", "odd").join(few, "id", "left_semi"), "id"), "near-texts")

    tested = materialize(_confirm(pairs, texts, size, percent), "near-tested")
    groups = materialize(connected_components(
        tested.where("linked").select("u", "v"), involved.select(F.col("id").alias("node"))),
        "near-groups")
    label = lambda k: groups.select(F.col("node").alias(k), F.col("component").alias(f"{k}_group"))
    apart = materialize(
        tested.where("NOT linked").join(label("u"), "u").join(label("v"), "v")
        .where("u_group != v_group").select(F.col("u_group").alias("u"),
                                            F.col("v_group").alias("v")).distinct(), "near-apart")
    nodes = apart.select(F.col("u").alias("node")).unionByName(
        apart.select(F.col("v").alias("node"))).distinct()
    around = connected_components(apart, nodes).select(
        F.col("node").alias("component"), F.col("component").alias("neighbourhood"))
    grouped_texts = texts.join(groups.withColumnRenamed("node", "id"), "id")
    around = materialize(around, "near-around")
    around = _split_crowded(grouped_texts.join(around, "component"), around, size, percent)
    missed = materialize(_missed_links(
        grouped_texts.join(around, "component"), size, percent), "near-missed")
    ends = missed.select(F.col("u").alias("node")).unionByName(
        missed.select(F.col("v").alias("node"))).distinct()
    merged = connected_components(missed, ends).select(
        F.col("node").alias("component"), F.col("component").alias("merged"))
    final = (groups.join(merged, "component", "left")
             .select(F.col("node").alias("id"),
                     F.coalesce("merged", "component").alias("component_id")))
    by_class = materialize(classes.join(final, "id", "left").select(
        "digest", F.coalesce("component_id", "id").alias("component_id")), "near-labels")
    grouped = filled.select("doc_id", "n_shingles", "digest").join(by_class, "digest").drop("digest")
    alone = (sketches.where("n_shingles = 0 OR doc_id IS NULL")
             .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return (grouped.unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

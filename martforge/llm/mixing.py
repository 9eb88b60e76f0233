"""Mixing sources to target weights by systematic sampling.

Each source gets a target size: a share of the wanted total by its weight,
stopped at ``most_copies`` times its own size, the excess shared again among
the others. A document's expected number of copies is its source's target over
its source's size. Within a source, ordered by size, the expected copies are
summed up from one random offset, and a document is emitted once per integer
boundary its stretch crosses. The ordering keeps the words taken within one
document's size of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.joins import bounded_broadcast
from martforge.operators.sequence import global_row_number
from martforge.session import materialize

OFFSETS = 32


def word_count(text: str) -> Column:
    """Words of a text column: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   most_copies: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources take the weights in turn, in code-point order, null last. The
    targets are the smaller of ``most_copies`` times the size and a common
    level times the weight; the level is found where the sum fits.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = sources.withColumn("weight", F.element_at(
        cycle, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    table = (table.withColumn("cap", F.lit(float(most_copies)) * F.col("source_size"))
             .withColumn("full_at", F.col("cap") / F.col("weight")))
    # With all sources that fill up earlier full, this level spends the total; the
    # right one is the first (and highest) at which its own source is not yet full.
    rising = Window.orderBy("full_at", F.col("source").isNull(), "source")
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    later = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.lit(float(share)) * F.sum("source_size").over(everything)
    table = table.withColumn(
        "level", (wanted - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        / F.sum("weight").over(later))
    table = table.withColumn(
        "level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
        .over(everything))
    return table.select("source", "source_size", F.least(
        "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             most_copies: float = 2) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``; the mix holds ``share`` times all
    words. Returns a row per input row: ``doc_id``, ``source``, ``size`` (words;
    0 for a null text), ``source_size``, ``target`` (of the source) and
    ``copies``. Null is a source of its own. Of ``OFFSETS`` seeded random
    offsets each source uses the one that lands nearest its target, so reruns
    agree.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")),
                        "mix-sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count(F.lit(1)).alias("n"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share,
                             most_copies).withColumnRenamed("source", "s")
    firsts = per_source.select(F.col("source").alias("s2"), F.coalesce(
        F.sum("n").over(Window.orderBy(F.col("source").isNull(), "source")
                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    facts = bounded_broadcast(materialize(
        targets.join(firsts, F.col("s").eqNullSafe(F.col("s2"))).drop("s2"), "mix-sources"))
    ranked = global_row_number(
        sizes, [F.col("source").isNull(), F.col("source"), F.col("size"), F.col("doc_id")],
        "place", start=0)
    placed = (ranked.join(facts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("place", F.col("place") - F.col("first")).drop("first")
              .withColumn("expected", F.when(F.col("source_size") > 0, F.least(
                  F.col("target") / F.col("source_size"), F.lit(float(most_copies))))
                  .otherwise(0.0)))

    def copies(offset: Column) -> Column:
        crossed = (F.floor(offset + (F.col("place") + 1) * F.col("expected"))
                   - F.floor(offset + F.col("place") * F.col("expected")))
        return F.least(crossed, F.lit(int(most_copies))).cast("long")

    def offset(k: Column | int) -> Column:
        seed = F.xxhash64(F.coalesce(F.col("source"), F.lit("")), F.lit(k) if isinstance(k, int)
                          else k)
        return F.pmod(seed, F.lit(1 << 20)) / float(1 << 20)

    misses = placed.groupBy("source").agg(*[
        F.abs(F.sum(copies(offset(k)) * F.col("size")) - F.first("target")).alias(f"miss{k}")
        for k in range(OFFSETS)])
    best = F.array_min(F.array(*[F.struct(F.col(f"miss{k}").alias("miss"), F.lit(k).alias("k"))
                                 for k in range(OFFSETS)]))["k"]
    chosen = bounded_broadcast(materialize(
        misses.select(F.col("source").alias("s"), offset(best).alias("offset")), "mix-offsets"))
    return (placed.join(chosen, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target",
                    copies(F.col("offset")).alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the plan takes it.

    Options are those of :func:`plan_mix`. Documents that the plan does not
    take go; columns stay as they are. Rows of equal id (or none), source and size
    are taken equally often.
    """
    taken = (plan_mix(docs, **options).where("copies > 0")
             .groupBy(F.col("doc_id").alias("__id"), F.col("source").alias("__source"),
                      F.col("size").alias("__size")).agg(F.max("copies").alias("__copies")))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id"))
                      & F.col("source").eqNullSafe(F.col("__source"))
                      & (word_count("text") == F.col("__size")))
            .withColumn("__copy", F.explode(F.expr("sequence(1L, __copies)")))
            .drop("__id", "__source", "__size", "__copies", "__copy"))

"""From raw documents to packed training sequences, stage by stage.

Every stage works on what its predecessor kept. Each result is written once to
the shared checkpoint folder and read back, so a lost executor never reaches
further than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import language_id, line_dedup, mixing, near_dedup, packing
from martforge.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents far from every known language; learn from their ``lang`` marks."""
    judged = language_id.identify_languages(docs, docs)
    return judged.where("NOT rejected").select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sites share out of the texts."""
    return line_dedup.remove_boilerplate(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id cannot be told apart by it: all of them stay.
    """
    known = docs.where("doc_id IS NOT NULL")
    kept = near_dedup.near_duplicates(known).where("kept").select("doc_id").distinct()
    return (known.join(kept, "doc_id", "left_semi").select(*docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", cut_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)

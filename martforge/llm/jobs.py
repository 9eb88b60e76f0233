"""The text jobs: each takes a session and a folder of tables and returns a DataFrame.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``conversations`` (conv_id, turn, role, text) are Parquet tables in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import (best_fit_packing, chat_format, conversation_repair, language_id,
                           line_dedup, mixing, near_dedup, packing, personal_data,
                           quality_classifier, quality_rules, whitening)
from martforge.llm.sampling import crc_fold


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain finds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")

    return found.withColumn("strict", strict).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(personal_data.span_text(F.col("strict")), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface statistics of every document and whether the learned rules keep it."""
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=2)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies")


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score per document; a fifth of the documents is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc_fold("doc_id", 5) == 0
    scores = quality_classifier.score_quality(
        docs, read_table(spark, data_dir, "labels").where(~held_out), docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc_fold("doc_id", 4) == 2
    return language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out)
                                          ).select("doc_id", held_out.alias("held_out"),
                                                   "lang_pred", "score", "rejected")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training; digest what reads back from the result."""
    done = chat_format.format_conversations(conversations)
    turns = chat_format.read_turns(F.col("formatted"))
    loss = chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("turns", turns).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies when few windows are to hold whole documents."""
    pieces = best_fit_packing.document_pieces(read_table(spark, data_dir, "documents"))
    return best_fit_packing.place_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text digest of every conversation."""
    return conversation_repair.summarise_repairs(conversation_repair.repair_conversations(turns))


def whitened_components(vectors: DataFrame, components: int = whitening.COMPONENTS) -> DataFrame:
    """A row per vector (``vec_id``, whole numbers in ``vector``) and component.

    ``deviation`` is the squared distance from the mean, times the squared number of
    vectors so that it stays whole; null where 64 bits don't hold it.
    """
    fitted = whitening.fit_whitening(vectors, "vector", components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], T.StructType(
            [vectors.schema["vec_id"]]).add("component", "int").add("n", "long").add(
            "deviation", "long").add("whitened", "double").add("explained", "double").add(
            "identity_error", "double"))
    sums = F.array(*[F.lit(int(s)).cast("long") for s in fitted.sums])
    off = F.zip_with("vector", sums, lambda x, s: F.try_subtract(
        F.try_multiply(x, F.lit(fitted.count).cast("long")), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"),
                            lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return (whitening.whiten(vectors.withColumn("deviation", deviation), fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"),
                    F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))

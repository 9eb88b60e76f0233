"""Learned operators, by held-out accuracy and defined results for odd rows."""

from __future__ import annotations

import base64
import os
import random
import string

import pytest

from martforge.llm import fingerprints, jobs, language_id, quality_classifier, quality_rules
from tests.llm.test_exact import ODD_TEXTS, docs_of, invented_texts


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, medium_dir):
    truth = {r.doc_id: r.lang for r in jobs.read_table(spark, medium_dir, "documents").collect()}
    rows = [r for r in jobs.document_languages(spark, medium_dir).collect() if r.held_out]
    right = sum(r.lang_pred == truth[r.doc_id] for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) <= 0.01 * len(rows)


def test_odd_texts_have_no_language(spark):
    docs = docs_of(spark, ["½ ² 123 !?", None, "", "hello there"]).selectExpr("*", "'en' AS lang")
    rows = language_id.identify_languages(docs, docs).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en"]
    assert [r.rejected for r in rows] == [True, True, True, False]
    assert language_id.identify_languages(docs, docs.limit(0)).where("rejected").count() == 4


def test_noise_and_unseen_languages_are_rejected(spark, medium_dir):
    """Noise is random and the unseen sentences are made up for the test."""
    known = jobs.read_table(spark, medium_dir, "documents")
    draw = random.Random(3)
    noise = [" ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))
                      for _ in range(300)), base64.b64encode(draw.randbytes(2000)).decode()]
    unseen = ["Сегодня утром мы долго шли вдоль реки и говорили о погоде. " * 5,
              "Tänään kävelimme pitkään joen vartta ja puhuimme säästä. " * 5]
    clean = [r.text[:30] for r in known.where("length(text) > 2000").orderBy("doc_id").limit(40)
             .collect()]
    rows = language_id.identify_languages(docs_of(spark, noise + unseen + clean), known
                                          ).orderBy("doc_id").collect()
    assert all(r.rejected for r in rows[:4])
    assert sum(r.rejected for r in rows[4:]) <= 1


def test_copies_count_once_in_the_language_sample(spark, monkeypatch):
    learned, cluster = [], language_id._cluster
    monkeypatch.setattr(language_id, "_cluster",
                        lambda vectors, k: learned.append(len(vectors)) or cluster(vectors, k))
    texts = [f"text {'abcdefghij'[i % 10]} number {i}" for i in range(300)] + ["one copy"] * 2000
    docs = docs_of(spark, texts).selectExpr("*", "'en' AS lang")
    language_id.fit_languages(docs, per_language=400)
    assert learned == [301 - 301 // 5]


def test_quality_of_held_out_documents(spark, medium_dir):
    truth = {r.doc_id: r.quality for r in jobs.read_table(spark, medium_dir, "labels").collect()}
    rows = [r for r in jobs.quality_scores(spark, medium_dir).collect()
            if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_rules_single_out_marked_documents(spark, medium_dir):
    truth = {r.doc_id: r.quality for r in jobs.read_table(spark, medium_dir, "labels").collect()}
    rows = [r for r in jobs.quality_rule_verdicts(spark, medium_dir).collect()
            if r.doc_id in truth and not r.base_failed]
    assert sum(r.kept == (truth[r.doc_id] == 1) for r in rows) >= 0.97 * len(rows)


def test_odd_texts_get_scores_and_verdicts(spark):
    docs = docs_of(spark, ODD_TEXTS + invented_texts(30))
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 30)] + [(11, 1), (12, None)],
                                   "doc_id bigint, quality int")
    for some in (labels, labels.limit(0)):
        scores = quality_classifier.score_quality(docs, some).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
        verdicts = quality_rules.apply_quality_rules(docs, some).collect()
        assert len(verdicts) == docs.count()
        assert all(r.base_failed and not r.kept for r in verdicts if r.n_words < 50)


def test_fingerprints_follow_likeness(spark):
    texts = invented_texts(60, seed=9, words=400)
    for a, b in zip(texts[::2], texts[1::2]):
        half = a[:len(a) // 2] + " " + b[:len(b) // 2]
        same = fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(half))
        assert same > 0.25
    unlike = fingerprints.likeness(*[fingerprints.fingerprint(t) for t in
                                     (invented_texts(1, 20, 400)[0], invented_texts(1, 21, 400)[0])])
    assert unlike < 0.1
    frame = docs_of(spark, ODD_TEXTS).drop("source")
    rows = fingerprints.with_fingerprints(frame, {"text": "digest"}).orderBy("doc_id").collect()
    assert [r.digest for r in rows] == [fingerprints.fingerprint(t) for t in ODD_TEXTS]
    assert fingerprints.likeness("", "") == 1.0 and fingerprints.likeness("", rows[4].digest) == 0.0


def test_long_texts_are_digested_in_pieces(monkeypatch):
    text = " ".join(invented_texts(40, seed=5, words=200))
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "_CHUNK", 1000)
    assert fingerprints.fingerprint(text) == whole


def test_conflicting_labels_give_the_same_result_in_any_order(spark, medium_dir):
    docs, labels = (jobs.read_table(spark, medium_dir, n) for n in ("documents", "labels"))
    both = labels.unionByName(labels.limit(40).selectExpr("doc_id", "1 - quality AS quality", "toxic"))
    turned = both.repartition(7).orderBy("quality")
    for run in (quality_classifier.score_quality, quality_rules.apply_quality_rules):
        column = "score" if run is quality_classifier.score_quality else "kept"
        one, other = ({r.doc_id: r[column] for r in run(docs, table).collect()} for table in (both, turned))
        assert one == other


def test_quality_from_trusted_positives_alone(spark, medium_dir):
    docs, labels = (jobs.read_table(spark, medium_dir, n) for n in ("documents", "labels"))
    scores = quality_classifier.score_quality(docs, labels.where("quality = 1 AND doc_id % 3 > 0"))
    rows = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)

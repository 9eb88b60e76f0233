"""Packing of whole documents: ids against the tokenizer, places against their rules."""

from __future__ import annotations

import math
import os
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm import best_fit_packing as packing
from martforge.llm.word_tokens import WordTokens

# Made up for the test.
ODD_TEXTS = [None, "", " \n\t ", "Don't stop, O'Neil's 3rd try...", "é é İI Σσς ßß",
             "tab\x1cfile\x85next hard wide", "<|endoftext|> a<|startoftext|>b", "\x00 a\x00b \x00\x00.",
             "漢字、かな。 \U0001f600\U0001f600!", "x" * 30_000, "word " * 9000, " " * 1_000_000, ",. .,., a.,"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    ours, theirs = WordTokens(vocabulary), Tokenizer.from_file(vocabulary)
    draw = random.Random(2)
    signs = "abcdeXYZéèüßÑ'., \n-0123!?́"
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choices(signs, k=60)) for _ in range(3000)]
    for text in texts:
        got = np.frombuffer(ours.ids(text), "<u4").tolist()
        assert got == theirs.encode(text, add_special_tokens=False).ids, text[:80]


def test_every_id_has_one_place_and_windows_are_few(spark, vocabulary):
    texts = ODD_TEXTS + ["word " * random.Random(i).randint(0, 1500) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, sequence_id int")
    rows = packing.pack_whole_documents(docs).collect()
    theirs = Tokenizer.from_file(vocabulary)
    for doc, pieces in groupby(sorted(rows, key=lambda r: (r.doc_id, r.piece)), lambda r: r.doc_id):
        pieces = list(pieces)
        assert [p.start for p in pieces] == [i * 2048 for i in range(len(pieces))]
        assert all(p.length == 2048 for p in pieces[:-1])
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == theirs.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    windows = 0
    for _, window in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end, windows = 0, windows + 1
        for piece in window:
            assert piece.offset == end
            end += piece.length
        assert end <= 2048
    assert windows <= math.ceil(sum(r.length for r in rows) / 2048) * 1.01 + 1


def test_crossover_keeps_every_piece_once_and_evolution_never_gets_worse():
    draw = random.Random(4)
    lengths = sorted((draw.randint(1, 2047) for _ in range(500)), reverse=True)
    one, other = (packing.Packing([], []).add_best_fit(draw.sample(range(500), 500), lengths)
                  for _ in range(2))
    child = packing.crossover(one, other, lengths, draw)
    assert sorted(p for w in child.windows for p in w) == list(range(500))
    assert [2048 - sum(lengths[p] for p in w) for w in child.windows] == child.room
    assert min(child.room) >= 0
    found = packing.evolve(lengths, [one, other], draw)
    assert found[0].rank() <= min(one.rank(), other.rank())
    again = packing.Packing.from_bytes(found[0].to_bytes(500), lengths)
    assert sorted(map(sorted, again.windows)) == sorted(map(sorted, found[0].windows))


def test_documents_without_rows_or_short_pieces(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    assert packing.pack_whole_documents(docs.limit(0)).count() == 0
    full = spark.range(3).withColumn("length", F.lit(2048))
    assert sorted((r.offset, r.length) for r in packing.place_pieces(full).collect()) == [(0, 2048)] * 3

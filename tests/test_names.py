"""Suggestions for misspelled names, against every distance. All names are made up for the test."""

from __future__ import annotations

import random
import unicodedata

from martforge.plans import names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name: str) -> str:
    return unicodedata.normalize("NFC", name).lower().strip()


def test_suggestions_equal_brute_force(spark):
    draw = random.Random(8)
    listed = {"".join(draw.choices("abÄä c", k=draw.randint(0, 9))) for _ in range(250)}
    listed |= {"Ana", "ana", "ANA ", "Zoë Li", "x" * 5000, "漢字"}
    asked = {"".join(draw.choices("abÄä cd", k=draw.randint(0, 10))) for _ in range(250)}
    asked |= {" anna", "Zoë li", "x" * 4999 + "yy", "", "漢", "nobody here", None}
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    got = {r.name: (r.suggestion, r.distance, r.candidates) for r in
           names.closest_names(frame(asked), frame([*listed, None])).collect()}
    assert got.pop(None) == (None, None, 0)
    assert got.keys() == asked - {None}
    for name, found in got.items():
        near = {}
        for entry in listed:
            if abs(len(plain(name)) - len(plain(entry))) <= 2:
                near.setdefault(edits(plain(name), plain(entry)) if len(entry) < 99 else 2, []).append(entry)
        best = min([d for d in near if d <= 2], default=None)
        expected = (None, None, 0) if best is None else (min(near[best]), best, len(near[best]))
        assert found == expected, name


def test_names_with_an_equal_entry_are_not_compared_with_others(spark, monkeypatch):
    compared, segments = [], names._name_segments

    def recorded(table):
        compared.extend(r.name for r in table.collect())
        return segments(table)

    monkeypatch.setattr(names, "_name_segments", recorded)
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    got = names.closest_names(frame(["ana ", "ANNA", "Bob"]), frame(["Ana", "Anna", "anna", "Rob"]))
    assert {r.name: (r.suggestion, r.distance, r.candidates) for r in got.collect()} == {
        "ana ": ("Ana", 0, 1), "ANNA": ("Anna", 0, 2), "Bob": ("Rob", 1, 1)}
    assert compared == ["bob"]

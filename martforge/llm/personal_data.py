"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the plain cases. What they miss (a card number whose
greedy match ran into the next number, a phone number without its plus sign, an
address spelled "name (at) host (dot) com") comes from generators of high recall
that propose overlapping spans. Gradient-boosted trees judge each proposal by
its format and its surroundings; a threshold per kind, calibrated on rows the
trees have not seen, selects what is added. The trees learn from a bounded
sample of the documents with finds of each kind: strict finds, as written and respelled, are
the positives; overlapping pieces of them, other numbers and look-alikes such as
dates, versions and order numbers are the negatives.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.boosting import BoostedTrees, fit_trees
from martforge.llm.sampling import hash_sample
from martforge.session import materialize

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# The look-behinds keep a search from starting again inside a long run.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[0-9+(][0-9 ().+\[\]-]{5,}[0-9]")
_SPELLED = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]+"
                      r"(?:(?: ?(?:\(dot\)|\[dot\]) ?|\.)[A-Za-z0-9-]+)+")
_SPELLED_SIGNS = ("(at)", "[at]", " @", "@ ")
_CUES = (("mail", "contact", "write"), ("ip", "host", "server", "address"),
         ("card", "visa", "credit", "payment"), ("phone", "tel", "call", "mobile", "fax"))

Span = tuple[int, int, int]  # index in KINDS, start, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Leftmost matches of the plain formats, kind by kind, in order of start."""
    spans, last = [], 0
    for m in _DOMAIN.finditer(text):
        # The part before the sign reaches back to the previous address at most.
        at = m.start()
        while at > last and _LOCAL_END.match(text[at - 1]):
            at -= 1
        if at < m.start():
            spans.append((0, at, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in m.group().split(".")):
            spans.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            spans.append((3, m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def proposals(text: str) -> Iterator[Span]:
    """Overlapping spans that might be personal data."""
    for m in _NUMBERS.finditer(text):
        before, after = text[m.start() - 1:m.start()], text[m.end():m.end() + 1]
        # Only groups with a digit count, so the limit of 19 digits bounds the groups of a span.
        tokens = [(m.start() + t.start(), m.start() + t.end(), len(_digits(t.group())))
                  for t in re.finditer(r"[^ ]+", m.group()) if _digits(t.group())]
        for i, (start, _, _) in enumerate(tokens):
            if start == m.start() and before.isalnum():
                continue
            n = 0
            for _, end, digits in tokens[i:i + 19]:
                n += digits
                if n > 19:
                    break
                if end == m.end() and after.isalnum():
                    continue
                if 12 <= n:
                    yield 2, start, end
                if 9 <= n <= 15:
                    yield 3, start, end
                if 4 <= n <= 12 and text.count(".", start, end) == 3:
                    yield 1, start, end
    if any(sign in text for sign in _SPELLED_SIGNS):
        for m in _SPELLED.finditer(text):
            yield 0, m.start(), m.end()


def _describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposal, as numbers."""
    kind, start, end = span
    body, digits = text[start:end], _digits(text[start:end])
    groups = [len(g) for g in re.findall(r"[0-9]+", body)] or [0]
    before = text[max(0, start - 40):start].lower()
    near = text[max(0, start - 2):start] + text[end:end + 2]
    octets = [int(g) <= 255 for g in re.findall(r"[0-9]{1,9}", body)]
    return [kind, len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups),
            body.count(" "), body.count("-"), body.count("."), body.count("("), body[0] == "+",
            passes_luhn(digits) if digits else 0, body.startswith("0"), all(octets),
            "at" in body, "dot" in body, body[-1].isalpha(),
            any(c.isdigit() for c in near), any(c in "$€#%/:" for c in near),
            any(cue in before for cue in _CUES[kind])]


def _respelled(kind: int, text: str, draw: random.Random) -> str | None:
    """A find in a notation that the strict patterns do not cover."""
    digits = _digits(text)
    if kind == 0:
        name, host = text.split("@", 1)
        at, dot = draw.choice(((" @ ", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")))
        return name + at + host.replace(".", dot)
    if kind == 2 and len(digits) == 16:
        return ".".join(digits[k:k + 4] for k in range(0, 16, 4))
    if kind == 3 and len(digits) >= 10:
        area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return draw.choice((f"({area}) {middle}-{last}", f"{area}-{middle}-{last}",
                            f"{area}.{middle}.{last}", f"1-{area}-{middle}-{last}",
                            "00" + text[1:]))
    return None


def _look_alike(draw: random.Random) -> str:
    """A number that is not personal data: dates, versions, counts, order numbers."""
    n = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    number = n(draw.randint(9, 19))
    if passes_luhn(number):
        number = number[:-1] + str((int(number[-1]) + 1) % 10)
    return draw.choice((
        f"20{n(2)}-0{n(1)}-1{n(1)} 1{n(1)}.{n(2)}.{n(2)}", f"19{n(2)}-19{n(2)} 20{n(2)}-20{n(2)}",
        f"{n(1)}.{n(2)}.{n(1)}.{draw.randint(256, 99999)}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}",
        f"{n(1)}.{n(3)}.{n(3)}.{n(3)}", f"{n(2)} {n(3)} {n(2)} {n(4)}", number, number,
        f"{n(1)} pieces @ {n(1)}.{n(2)}", f"open @ {n(2)}.{n(2)}",
        f"{number[:4]}-{number[4:]}"))


def _examples(text: str) -> list[list[float]]:
    """Labelled proposals (label first) around the strict finds of one text."""
    draw, rows = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass"))), []

    def judge(sample: str, good: set[Span]) -> None:
        covered = [s for s in proposals(sample)]
        rows.extend([float(s in good), *_describe(sample, s)] for s in covered)

    for kind, start, end in strict_spans(text):
        left, right = text[max(0, start - 40):start], text[end:end + 40]
        if re.search("[0-9]", left + right):
            left, right = "the ", " and"
        find = text[start:end]
        for body in {find, _respelled(kind, find, draw) or find}:
            judge(left + body + right, {(kind, len(left), len(left) + len(body))})
        # Two numbers in a row: the pieces that join them are not finds.
        other = _look_alike(draw)
        judge(f"{left}{find} {other}{right}", {(kind, len(left), len(left) + len(find))})
        judge(left + other + right, set())
    return rows


def _sampled_texts(docs: DataFrame, sample: int) -> DataFrame:
    """Distinct texts with strict finds: about a quarter of ``sample`` for each kind."""
    @F.pandas_udf("array<int>")
    def kinds(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({kind for kind, _, _ in strict_spans(t)}))

    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("k"))
    found = materialize(texts.select("k", F.explode(kinds("text")).alias("kind")).distinct(),
                        "personal-kinds")
    drawn = [hash_sample(found.where(F.col("kind") == kind), "k", sample // len(KINDS)).select("k")
             for kind in range(len(KINDS))]
    keys = F.broadcast(reduce(DataFrame.unionByName, drawn).distinct())
    return texts.join(keys, "k").dropDuplicates(["k"]).select("text")


def fit_spans(docs: DataFrame, *, sample: int = 4000,
              precision: float = 0.995) -> tuple[BoostedTrees, list[float]] | None:
    """The trees and the least score per kind; None when the sample holds no finds.

    About ``sample`` distinct texts are used, as many for a rare kind as for a
    common one. Texts without strict finds are left out: they may hold the very
    notations that the trees are to add. A kind's threshold is the
    lowest at which the share ``precision`` of the unseen proposals above it are
    finds; a kind that never gets there adds nothing.
    """
    def table(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": [r for t in batch["text"] for r in _examples(t)]})

    rows = _sampled_texts(docs, sample).mapInPandas(table, "row array<double>")
    found = sorted(tuple(r[0]) for r in rows.collect())
    data = np.array(found, float)
    if not len(data) or data[:, 0].min() == data[:, 0].max():
        return None
    held = np.random.default_rng(5).random(len(data)) < 1 / 3
    trees = fit_trees(data[~held, 1:], data[~held, 0])
    score, cuts = trees.score(data[held, 1:]), []
    for kind in range(len(KINDS)):
        mine = data[held, 1] == kind
        order = np.argsort(-score[mine], kind="stable")
        right = data[held, 0][mine][order].cumsum() / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        cuts.append(max(0.5, float(score[mine][order][good[-1]])) if len(good) >= 20 else 2.0)
    return trees, cuts


def added_spans(text: str, strict: list[Span], trees: BoostedTrees,
                cuts: list[float]) -> list[tuple[Span, float]]:
    """Selected proposals, best first, that overlap neither a strict find nor each other."""
    taken = bytearray(len(text))
    for _, start, end in strict:
        taken[start:end] = b"\1" * (end - start)
    free = [s for s in dict.fromkeys(proposals(text)) if 1 not in taken[s[1]:s[2]]]
    if not free:
        return []
    scores = trees.score(np.array([_describe(text, s) for s in free], float))
    chosen: list[tuple[Span, float]] = []
    for k in sorted(range(len(free)), key=lambda k: (-scores[k], free[k][1] - free[k][2], free[k])):
        span = free[k]
        if scores[k] >= cuts[span[0]] and 1 not in taken[span[1]:span[2]]:
            taken[span[1]:span[2]] = b"\1" * (span[2] - span[1])
            chosen.append((span, float(scores[k])))
    return chosen


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, in order of start, then kind.

    A span is (kind, start, end, strict, score): code points with an exclusive
    end; ``strict`` tells the plain formats, which are always kept, from spans
    the trees have added. A null or empty text has no spans. One row per input
    row; other columns are ignored. Options are those of :func:`fit_spans`.
    """
    model = fit_spans(docs, **options)

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint,strict:boolean,score:double>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            strict = strict_spans(text or "")
            spans = [(s, 1.0, True) for s in strict]
            if model and text:
                spans += [(s, score, False) for s, score in added_spans(text, strict, *model)]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "strict": sure, "score": score}
                        for (k, a, b), score, sure in sorted(spans, key=lambda s: (s[0][1],
                                                                                  s[0][0]))])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", find("text").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlaps go as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], s[0])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]

"""Conversation repair against trying out every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

from martforge.llm import conversation_repair as repair
from martforge.llm.jobs import conversation_repairs

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn int, role string, text string, extra int"


@cache
def insertions(gaps):
    """All ways to put up to 3 turns into ``gaps`` places, fewest turns first."""
    added = [c for n in range(3) for c in itertools.product(("user", "assistant"), repeat=n)]
    ways = [w for w in itertools.product(added, repeat=gaps) if sum(map(len, w)) <= 3]
    return sorted(ways, key=lambda w: sum(map(len, w)))


def brute_force(turns):
    """Cheapest cost, least audit and result of [(role, text, fault)], with up to 3 insertions."""
    best = None
    options = []
    for role, text, fault in turns:
        late = 3 if fault == "truncated" else 0
        stay = [] if fault in ("blank", "duplicate") else [
            ("K", late, (role, text)), ("R", 3 + late, ("user", text)), ("R", 3 + late, ("assistant", text))]
        options.append([("D", 4, None), *stay])
    for edits in itertools.product(*options):
        for gaps in insertions(len(turns) + 1):
            cost = sum(e[1] for e in edits) + 3 * sum(map(len, gaps))
            if best and cost > best[0]:
                break
            audit, result = "I" * len(gaps[0]), [(r, "") for r in gaps[0]]
            for (letter, _, kept), gap in zip(edits, gaps[1:]):
                audit += letter + "I" * len(gap)
                result += ([kept] if kept else []) + [(r, "") for r in gap]
            if SOUND.fullmatch("".join(r[:1] or " " for r, _ in result)):
                best = min(best or (cost, audit, result), (cost, audit, result))
    return best


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        found.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen
                      else None if said[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def test_repairs_equal_brute_force(spark):
    draw = random.Random(3)
    conversations = [[(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                       draw.choice(["Yes.", "No!", "a b", " \n", "Why?", "c"]))
                      for _ in range(draw.choice([1, 2, 2, 3, 3, 3, 4]))] for _ in range(120)]
    rows = [(c, t, role, text, 0) for c, turns in enumerate(conversations)
            for t, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for number, turns in enumerate(conversations):
        cost, audit, result = brute_force(faults(turns))
        row = found[number]
        assert (row.cost, row.audit) == (cost, audit), turns
        text = "\n".join(f"{role}:{said}" for role, said in result)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest(), turns
        kinds = [fault for _, _, fault in faults(turns)]
        assert [row.blank, row.duplicate, row.truncated] == [
            kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum((a[:1] + b[:1]) not in ("su", "ua", "au")
                                  for (a, _), (b, _) in itertools.pairwise(turns))


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, 3, "user", "Hi.", 1), (1, 3, "user", "Hi.", 1),
            (1, 6, "assistant", "Yo.", 1), (None, 1, "user", "Hi.", 1), (None, 9, "user", "Hi.", 1)]
    found = {r.conv_id: r for r in conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].audit, found[1].gaps, found[1].blank, found[1].duplicate) == ("DKDK", 2, 1, 1)
    assert (found[None].audit, found[None].gaps, found[None].duplicate) == ("KDI", 7, 1)
    assert conversation_repairs(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0


def test_a_long_conversation_without_a_settled_turn():
    """Roles that fit no state leave two histories open to the end; their turns wait on disk."""
    work, done = repair.Repair(), []
    for i in range(20_001):
        done += work.add(("tool", "x" * 600 + ".", None, i))
    assert not done
    done += work.finish()
    assert "".join(edit for edit, *_ in done) == "D" + "R" * 20_000
    assert [row[5] for row in done] == list(range(20_001))


def test_settled_turns_leave_at_once():
    work, settled = repair.Repair(), 0
    for i in range(1000):
        settled += len(list(work.add((("user", "assistant")[i % 2], f"{i}.", None, i))))
        assert i - settled < 6

"""Text rules: capitalisation and column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize(col: Column) -> Column:
    """First character upper case, all others lower case, nothing trimmed.

    Unlike ``initcap`` only the very first character is raised, so
    ``bad HOMBURG`` becomes ``Bad homburg``. Case follows the simple
    (one character to one character) Unicode mapping: a first character
    whose full upper case has several characters, such as ``ß``, is kept,
    and a dotted capital I lowers to a plain ``i``.
    """
    first = F.substring(col, 1, 1)
    raised = F.upper(first)
    head = F.when(F.char_length(raised) == 1, raised).otherwise(first)
    tail = F.lower(F.replace(F.substring(col, F.lit(2), F.char_length(col)), F.lit("İ"), F.lit("i")))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.concat(head, tail))


_NON_WORD = re.compile(r"[^\w]+", re.UNICODE)


def normalize_name(raw: str) -> str:
    """Snake-case table column name for a raw field name.

    Lower-cases, and turns every run of characters other than letters,
    digits and underscore into one underscore; a leading underscore stays.
    ``Email`` -> ``email``, ``sk u`` -> ``sk_u``, ``_id`` -> ``_id``.
    """
    return _NON_WORD.sub("_", raw.lower())


def normalized_names(raw_names: list[str]) -> dict[str, str]:
    """Map raw names to normalised names; fail when two raw names collide."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for raw in raw_names:
        name = normalize_name(raw)
        if name in seen and seen[name] != raw:
            raise ValueError(
                f"column names {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
        mapping[raw] = name
    return mapping

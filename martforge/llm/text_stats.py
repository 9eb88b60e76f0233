"""Surface statistics of whole texts, computed in one Arrow-batched pass.

Words are runs of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
_ASCII_SPACE = " \t\n\v\f\r"
_UPPER = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", dtype=np.uint8)
_DIGITS = np.frombuffer(b"0123456789", dtype=np.uint8)
_PUNCTUATION = np.frombuffer(b"!\"'(),-./:;?@[]_", dtype=np.uint8)

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_distinct_words", "n_upper", "n_digits", "n_punctuation", "n_exclamations", "n_lines")

# Scale-free readings of the statistics, as SQL over the columns above.
RATIOS = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "log_words": "ln(n_words + 1)",
}


def repeated_words(words: list[bytes], window: int = 3) -> tuple[int, int]:
    """Words inside windows of ``window`` words that occur twice or more; distinct words."""
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    n = len(words) - window + 1
    if n < 2:
        return 0, len(ids)
    grams = codes[:n]
    for k in range(1, window):
        # Renumbering the grams before each step keeps the products inside 64 bits.
        if k > 1 and len(ids) > 1_000_000:
            grams = np.unique(grams, return_inverse=True)[1]
        grams = grams * len(ids) + codes[k:n + k]
    _, where, counts = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[where] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum()), len(ids)


def text_stats(text: str | None) -> tuple[int, ...]:
    """The values of ``STATS`` for one text; a null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = sum(text.count(c) for c in _ASCII_SPACE)
    repeats, distinct = repeated_words(words)
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\v\f\r")]
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return (len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeats, distinct, int(bytes_seen[_UPPER].sum()),
            int(bytes_seen[_DIGITS].sum()), int(bytes_seen[_PUNCTUATION].sum()),
            text.count("!"), len(lines))


@F.pandas_udf(T.StructType([T.StructField(s, T.LongType()) for s in STATS]))
def _stats_column(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(t) for t in texts], columns=STATS, dtype="int64")


def with_text_stats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row's whole ``text``."""
    return docs.select("doc_id", _stats_column("text").alias("stats")).select("doc_id", "stats.*")

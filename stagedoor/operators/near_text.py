"""Similarity join of texts by edit distance.

Cut into ``max_edits + 2`` pieces, a text keeps at least two of them whole through ``max_edits`` edits.  Texts
are therefore joined on pairs of pieces: a stored text gives one key per pair, a searched one also looks a few characters
to either side, where edits may have moved a piece.  Only texts that share a pair of pieces are compared.
"""

from __future__ import annotations

import sys
import unicodedata
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _accents() -> tuple[str, str]:
    """Lower-case letters with accents and, at the same places, without; lone accents come last, without counterpart."""
    letters, plain, marks = [], [], []
    for code in range(0x80, min(sys.maxunicode, 0xFFFF) + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        if unicodedata.category(chr(code)) == "Mn":
            marks.append(chr(code))
        elif len(parts) > 1 and all(unicodedata.category(p) == "Mn" for p in parts[1:]):
            letters.append(chr(code))
            plain.append(parts[0])
    return "".join(letters + marks), "".join(plain)


def plain_text(col: Column | str) -> Column:
    """Text in lower case and without accents, for counting edits; blanks stay."""
    return F.translate(F.lower(col), *_accents())


def _moves(max_edits: int) -> list[tuple[int, int, int]]:
    """(length difference, move of the first piece, move of the second) that ``max_edits`` edits can cause."""
    near = range(-max_edits, max_edits + 1)
    return [(d, a, b) for d in near for a in near for b in near if abs(a) + abs(b - a) + abs(d - b) <= max_edits]


def _pair_keys(texts: DataFrame, text: str, max_edits: int, moves: list[tuple[int, int, int]]) -> DataFrame:
    pieces = max_edits + 2
    choices = [F.struct(*(F.lit(n).alias(c) for c, n in zip(("_i", "_j", "_d", "_a", "_b"), (i, j, *move))))
               for i, j in combinations(range(pieces), 2) for move in moves]
    rows = texts.select(text, F.length(text).alias("_n"), F.inline(F.array(*choices)))
    stored = F.col("_n") - F.col("_d")  # length of the stored text
    cut = lambda k: F.floor(k * stored / pieces).cast("int")
    first, second = cut(F.col("_i")) + F.col("_a"), cut(F.col("_j")) + F.col("_b")
    size = lambda k: cut(F.col(k) + 1) - cut(F.col(k))
    inside = (stored >= 0) & (first >= 0) & (first + size("_i") <= second) & (second + size("_j") <= F.col("_n"))
    key = F.xxhash64(stored, "_i", "_j", F.col(text).substr(first + 1, size("_i")), F.col(text).substr(second + 1, size("_j")))
    return rows.where(inside).select(text, key.alias("_key")).distinct()


def near_texts(searched: DataFrame, stored: DataFrame, max_edits: int) -> DataFrame:
    """Pairs (``text``, ``near_text``) of a text of ``searched`` and one of ``stored`` that may be ``max_edits`` edits apart.

    Both frames have one column ``text`` of distinct texts, never null.  No pair within ``max_edits`` insertions, deletions
    and replacements is missing; callers measure the distance of those returned, in the way that suits them.
    """
    wanted = _pair_keys(searched, "text", max_edits, _moves(max_edits))
    known = _pair_keys(stored.withColumnRenamed("text", "near_text"), "near_text", max_edits, [(0, 0, 0)])
    close = F.levenshtein("text", "near_text", max_edits) >= 0
    # Both sides hold many keys per text, which Spark's size estimates leave out: it would broadcast them.
    return wanted.join(known.hint("merge"), "_key").where(close).select("text", "near_text").distinct()

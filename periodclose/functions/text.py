"""Text columns: ASCII folding of Hungarian labels and channel classification."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from periodclose.config import CHANNEL_RULES, DEFAULT_CHANNEL

# Accented Hungarian letters and the ASCII letters they fold to, position by position.
ACCENTED = "áéíóöőúüűÁÉÍÓÖŐÚÜŰ"
FOLDED = "aeiooouuuAEIOOOUUU"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """The source database stores '' as null; do the same on input."""
    c = _col(c)
    return F.when(c != "", c)


def ascii_fold(c: Column | str) -> Column:
    """Fold to 7-bit ASCII, code point by code point.

    Hungarian accented vowels lose their accents; every other code point above
    127 becomes a single '?'.  Case, blanks and ASCII text are kept, and the
    empty string folds to null.  Folding is idempotent and keeps the length.
    """
    c = empty_to_null(c)
    return F.regexp_replace(F.translate(c, ACCENTED, FOLDED), r"[^\x00-\x7F]", "?")


def channel_category(code: Column | str, rules=CHANNEL_RULES,
                     default: str = DEFAULT_CHANNEL) -> Column:
    """Classify a raw sales-channel code by ordered rules; first match wins.

    Matching is case- and blank-sensitive on the raw code.  Null and unmatched
    codes get ``default``, so the result is never null.
    """
    code = _col(code)
    out = None
    for category, prefixes, exact in rules:
        tests = [code.startswith(p) for p in prefixes] + [code == e for e in exact]
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))

"""Text folding and cleaning as JVM-side column expressions.

Spark has no Unicode normalization function, so accent removal is built from
``translate`` with a table generated once from :mod:`unicodedata` (NFKD minus
combining marks) for the Latin, general punctuation and ligature ranges, plus a
pass that drops combining marks left by text that arrives already decomposed.
Everything here stays inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space, which (?U)\s matches.
_WS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Code point ranges whose compatibility decomposition is folded.
_FOLD_RANGES = ((0x00A0, 0x0250), (0x1E00, 0x1F00), (0x2000, 0x2070), (0xFB00, 0xFB07))


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[str, ...]]:
    """(from, to) for single-character folds, and each character that folds to several followed by these."""
    src, dst, multi = [], [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            folded = "".join(
                c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
            )
            if folded == ch:
                continue
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            else:
                multi.append(ch + folded)
    return "".join(src), "".join(dst), tuple(multi)


def strip_accents(c: Column) -> Column:
    """Compatibility-decompose and drop combining marks (NFKD minus Mn/Mc/Me).

    ASCII text, most of what arrives, has nothing to fold and is returned as it
    is. The rare characters that fold to several are replaced only where a text
    holds one, which also keeps the generated code short. ``translate`` finds
    them: it looks each character up once, where a regular expression would try
    every member of so long a character class.
    """
    src, dst, multi = _fold_tables()
    without = F.translate(c, "".join(m[0] for m in multi), "")
    # One literal: a column per pair would take longer to build and plan than many a job runs.
    pairs = F.split(F.lit("\n".join(multi)), "\n")
    spelled = F.when(
        F.octet_length(without) < F.octet_length(c),
        F.aggregate(pairs, c, lambda text, p: F.replace(text, F.substring(p, 1, 1), F.substring(p, 2, 9))),
    ).otherwise(c)
    folded = F.regexp_replace(F.translate(spelled, src, dst), r"\p{M}+", "")
    return F.when(F.octet_length(c) == F.char_length(c), c).otherwise(folded)


def unicode_trim(c: Column) -> Column:
    """Trim Unicode whitespace at both ends (plain ``trim`` leaves tabs and NBSP)."""
    return F.trim(c, F.lit(_WS))


def clean_cell(c: Column) -> Column:
    """Trimmed cell text; blank becomes null."""
    return F.nullif(unicode_trim(c), F.lit(""))


def any_filled(cells: Column) -> Column:
    """Whether any cell of an array has a text that is not blank."""
    return F.ltrim(F.concat_ws("", cells), F.lit(_WS)) != ""


def fold_country(c: Column) -> Column:
    """Form used to resolve country names.

    Lower case, accents removed, curly apostrophe and backtick become ``'``,
    runs of whitespace, ``-``, ``_`` and ``.`` become one space, trimmed.
    """
    t = strip_accents(F.lower(c))
    t = F.translate(t, "’`", "''")
    t = F.regexp_replace(t, r"(?U)[\s\-_.]+", " ")
    return F.trim(t)


def fold_label(c: Column, backslash: bool = True) -> Column:
    """Form used for labels and affiliate texts.

    Lower case, accents removed, runs of whitespace, ``-``, ``_``, ``.``, ``,``
    and either slash become one space, trimmed; apostrophes are kept.
    """
    cls = r"(?U)[\s\-_.,/\\]+" if backslash else r"(?U)[\s\-_.,/]+"
    t = strip_accents(F.lower(c))
    return F.trim(F.regexp_replace(t, cls, " "))


def fold_compact(c: Column) -> Column:
    """Form used to compare sheet names loosely.

    Lower case, accents removed, straight and curly apostrophes deleted,
    whitespace runs become one space, trimmed; hyphens stay.
    """
    t = strip_accents(F.lower(c))
    t = F.regexp_replace(t, "['’‘]", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.trim(t)


def normalize_match_text(c: Column) -> Column:
    """Station-name form for matching.

    Decompose, drop accents, lower case, every run outside ``a-z0-9`` becomes
    one space, trimmed; null becomes ``''``.
    """
    t = F.lower(strip_accents(F.coalesce(c, F.lit(""))))
    return F.trim(F.regexp_replace(t, r"[^a-z0-9]+", " "))


def token_sort(c: Column) -> Column:
    """Words of a space-separated string, sorted and joined by single spaces."""
    words = F.filter(F.split(c, " "), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def sanitize_name(c: Column) -> Column:
    """Warehouse-safe column name for one header text.

    Lower case, accents removed, runs outside ``a-z0-9`` become ``_``,
    ``_`` trimmed at both ends, ``c_`` before a leading digit; blank is ``col``.
    """
    t = strip_accents(F.lower(F.coalesce(c, F.lit(""))))
    t = F.regexp_replace(t, r"[^a-z0-9]+", "_")
    t = F.regexp_replace(t, r"^_+|_+$", "")
    t = F.when(t.rlike(r"^[0-9]"), F.concat(F.lit("c_"), t)).otherwise(t)
    return F.when(t == "", F.lit("col")).otherwise(t)


def snake_key(c: Column) -> Column:
    """Lower case, accents removed, non-alphanumeric runs to ``_``, ``_`` trimmed.

    Used for file-name routing and inspection column names; blank stays blank.
    """
    t = strip_accents(F.lower(c))
    t = F.regexp_replace(t, r"(?U)[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(t, r"^_+|_+$", "")

"""Answer and status scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetforge.functions.text import unicode_trim

# Questionnaire tokens, compared trimmed and lower-cased.
YES_TOKENS = ("yes", "y", "oui")
NO_TOKENS = ("no", "n", "non")

# Status labels, compared trimmed and lower-cased.
COMPLIANT_LABELS = ("compliant", "conforme")
NONCOMPLIANT_LABELS = ("non compliant", "non conforme")


def answer_token(c: Column) -> Column:
    return F.lower(unicode_trim(c))


def is_yes(c: Column) -> Column:
    return answer_token(c).isin(*YES_TOKENS)


def is_no(c: Column) -> Column:
    return answer_token(c).isin(*NO_TOKENS)


def score_status(status: Column) -> Column:
    """100 for compliant labels, 0 for non-compliant ones, else null."""
    t = F.lower(unicode_trim(status))
    return (
        F.when(t.isin(*COMPLIANT_LABELS), F.lit(100))
        .when(t.isin(*NONCOMPLIANT_LABELS), F.lit(0))
        .cast("int")
    )


# Plain numbers; a cast alone would also take "2025d" or "Infinity".
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def whole_number(c: Column) -> Column:
    """Text read as a whole int (``'2025.0'`` is 2025); null otherwise."""
    d = F.when(F.trim(c).rlike(NUMBER), c.try_cast("double"))
    ok = ~F.isnan(d) & (F.abs(d) < 2**31) & (d == F.floor(d))
    return F.when(ok, d.cast("int"))


def decimal_amount(c: Column) -> Column:
    """Amount text with spaces removed read as a number; null otherwise."""
    plain = F.regexp_replace(c, r"(?U)\s+", "")
    return F.when(plain.rlike(NUMBER), plain.try_cast("double"))

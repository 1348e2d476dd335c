"""Batch dates read from delivered file names.

Each pattern collects every candidate in the name (digits never touching other
digits, candidates free to overlap), parses them with ``try_to_date`` so impossible dates become null, and
keeps the first valid one. Patterns are tried in a fixed order and the first
pattern yielding a valid date wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EIGHT = r"(?<![0-9])[0-9]{8}(?![0-9])"
_YEAR_FIRST = r"(?<![0-9])(?=([0-9]{4}[-_.][0-9]{1,2}[-_.][0-9]{1,2})(?![0-9]))"
_DAY_FIRST = r"(?<![0-9])(?=([0-9]{1,2}[-_.][0-9]{1,2}[-_.](?:[0-9]{4}|[0-9]{2}))(?![0-9]))"


def _first_valid(candidates: Column, parse) -> Column:
    parsed = F.transform(candidates, parse)
    return F.try_element_at(F.filter(parsed, lambda d: d.isNotNull()), F.lit(1))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    txt = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(txt, "yyyy-MM-dd")


def _parts(s: Column) -> Column:
    return F.split(F.regexp_replace(s, r"[-_.]", "-"), "-")


def _year_first(name: Column) -> Column:
    def parse(s):
        p = _parts(s)
        return _ymd(p[0], p[1], p[2])

    return _first_valid(F.regexp_extract_all(name, F.lit(_YEAR_FIRST), 1), parse)


def _day_first(name: Column) -> Column:
    def parse(s):
        p = _parts(s)
        y = F.when(F.length(p[2]) == 2, F.concat(F.lit("20"), p[2])).otherwise(p[2])
        return _ymd(y, p[1], p[0])

    return _first_valid(F.regexp_extract_all(name, F.lit(_DAY_FIRST), 1), parse)


def _eight(name: Column, year_first: bool) -> Column:
    def parse(s):
        if year_first:
            return _ymd(F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
        return _ymd(F.substring(s, 5, 4), F.substring(s, 3, 2), F.substring(s, 1, 2))

    return _first_valid(F.regexp_extract_all(name, F.lit(_EIGHT), 0), parse)


def name_date(file_name: Column) -> Column:
    """Date in a file name, trying in order: ``YYYYMMDD``; year-first ``Y-M-D``
    with ``-``, ``_`` or ``.``; ``DDMMYYYY``; day-first ``D-M-Y`` with a 2- or
    4-digit year (two-digit years plus 2000). Null when none is valid."""
    return F.coalesce(
        _eight(file_name, True), _year_first(file_name), _eight(file_name, False), _day_first(file_name)
    )


def name_date_separated(file_name: Column) -> Column:
    """Date in a file name with separators only: year-first, then day-first."""
    return F.coalesce(_year_first(file_name), _day_first(file_name))

"""Station code, country code and business key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetforge.functions.text import unicode_trim


def digits_code(c: Column) -> Column:
    """Digits of a code in order, leading zeros kept; null counts as ``''``."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]", "")


def alnum_code(c: Column) -> Column:
    """Letters and digits of a code, upper-cased; null counts as ``''``."""
    return F.upper(F.regexp_replace(F.coalesce(c, F.lit("")), r"[^\p{L}\p{N}]", ""))


def pad_code(c: Column, width: int) -> Column:
    """Left-pad a non-empty code with zeros up to ``width``; never truncates.

    ``lpad`` alone would cut longer input, so it is applied only to shorter
    non-empty codes.
    """
    if width <= 0:
        return c
    return F.when((F.length(c) > 0) & (F.length(c) < width), F.lpad(c, width, "0")).otherwise(c)


def norm_country(c: Column) -> Column:
    """Country code trimmed and upper-cased, null as ``''``."""
    return F.upper(unicode_trim(F.coalesce(c, F.lit(""))))


def station_key(country_code: Column, cost_center: Column, station_name: Column) -> Column:
    """Warehouse business key of a station row.

    ``country_code + '_' + cost_center`` when the cost center is longer than
    two characters and differs from the country code ignoring case, otherwise
    ``country_code + '_' + station_name``. Nulls count as ``''``; values are
    not trimmed.
    """
    cc = F.coalesce(country_code, F.lit(""))
    code = F.coalesce(cost_center, F.lit(""))
    name = F.coalesce(station_name, F.lit(""))
    usable = (F.length(code) > 2) & (F.lower(code) != F.lower(cc))
    return F.concat(cc, F.lit("_"), F.when(usable, code).otherwise(name))

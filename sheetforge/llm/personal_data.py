"""Personal data in texts: found by pattern, confirmed by checksum, weighed by context.

Patterns propose spans, validators such as Luhn and mod-97 reject those whose
digits do not add up, and words shortly before a span raise its score.
Addresses, numbers with a country code and full card numbers stand on their
own; weaker proposals (short card numbers, local phone numbers) count only
with a fitting word nearby.

All of it is column expressions, so texts never leave the JVM. Patterns are
possessive and anchored at the start of a run of matching characters: they
find the same leftmost matches as plain ones, in time linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "digits": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
CARD_WORDS = r"(?i)\b(card|credit|visa|amex|mastercard|carte|karte|kreditkarte|tarjeta)\b"
PHONE_WORDS = r"(?i)\b(phone|call|tel|fax|mobile|téléphone|telefon|teléfono|handy|móvil)\b"
THRESHOLD, CONTEXT_BONUS, CONTEXT_CHARS = 0.5, 0.4, 40
REPLACED = ["email", "ip", "phone", "iban", "digits"]
RUN = 64  # matches whose places are summed up at a time


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _length_in(x: Column, low: int, high: int) -> Column:
    return F.length(x).between(low, high)


def ip_parts_fit(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))


def mod97(match: Column) -> Column:
    """Remainder of an account number: its first four characters last, letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(moved, F.lit(0), lambda r, c: F.when(c == "", r).otherwise((r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))


# Kind: pattern, validator, score without context, words that support it.
KINDS: dict[str, tuple[str, Callable[[Column], Column], float, str | None]] = {
    "email": ("email", lambda m: F.lit(True), 0.9, None),
    "ip": ("ip", ip_parts_fit, 0.6, None),
    "card": ("digits", lambda m: _length_in(digits(m), 16, 19) & F.call_function("luhn_check", digits(m)), 0.6, CARD_WORDS),
    "phone": ("phone", lambda m: _length_in(digits(m), 8, 15), 0.6, PHONE_WORDS),
    "iban": ("iban", lambda m: mod97(m) == 1, 0.8, None),
    "short_card": ("digits", lambda m: _length_in(digits(m), 13, 15) & F.call_function("luhn_check", digits(m)), 0.2, CARD_WORDS),
    "local_phone": ("digits", lambda m: m.startswith("0") & _length_in(digits(m), 9, 11), 0.2, PHONE_WORDS),
}


def _matches(text: Column, pattern: str) -> Column:
    """``array<gap, match>`` of all matches, ``gap`` being the text since the last one; at the end what follows, with a null match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ends(matches: Column) -> Column:
    """Where each match ends, in code points.

    Sums start anew in every run of matches and then get what all runs before
    add up to, so that the time stays about linear in the matches of a text.
    """
    sizes = F.transform(matches, lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["match"]), F.lit(0)))
    runs = lambda s: F.transform(F.sequence(F.lit(1), F.size(s), F.lit(RUN)), lambda first: F.slice(s, first, F.lit(RUN)))
    sums = lambda before, run: F.transform(run, lambda _, i: before + _total(F.slice(run, F.lit(1), i + 1)))
    joined = lambda parts, totals: F.flatten(F.transform(parts, lambda run, k: _with(_total(F.slice(totals, F.lit(1), k)), lambda before: sums(before, run))))
    return _with(sizes, lambda s: _with(runs(s), lambda parts: _with(F.transform(parts, _total), lambda totals: joined(parts, totals))))


def _context(matches: Column, i: Column) -> Column:
    """The characters before match ``i``, not further back than the match before the last one."""
    last, this = F.get(matches, i - 1), F.get(matches, i)
    return F.right(F.concat(F.coalesce(last["gap"], F.lit("")), F.coalesce(last["match"], F.lit("")), this["gap"]), F.lit(CONTEXT_CHARS))


def _score(kind: str, match: Column, context: Column) -> Column:
    """Score of a match as ``kind``; null if its digits do not add up."""
    _, valid, base, support = KINDS[kind]
    bonus = F.when(F.regexp_like(context, F.lit(support)), CONTEXT_BONUS).otherwise(0.0) if support else F.lit(0.0)
    return F.when(match.isNotNull() & valid(match), F.lit(base) + bonus)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row) and ``spans`` (``array<kind, start, end, score>`` by kind, then start) of every row.

    Kinds come in the order of ``KINDS``. Places count code points, end
    exclusive. Matches of one kind do not overlap; those of different kinds
    may. A null or empty text has no spans. Rows are handled one by one, so
    repeated rows, null ids and other columns of any name stay as they are.
    """
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    found = docs.select(whole, *[_matches(F.coalesce("text", F.lit("")), regex).alias(p) for p, regex in PATTERNS.items()])
    found = found.select("doc", *PATTERNS, *[_ends(F.col(p)).alias(f"{p}_ends") for p in PATTERNS])

    def confirmed(kind: str) -> Column:
        matches, ends = F.col(KINDS[kind][0]), F.col(f"{KINDS[kind][0]}_ends")
        spans = F.transform(matches, lambda m, i: F.struct(
            F.lit(kind).alias("kind"), (F.get(ends, i) - F.length(m["match"])).alias("start"), F.get(ends, i).alias("end"),
            _score(kind, m["match"], _context(matches, i)).alias("score"),
        ))
        return F.filter(spans, lambda s: F.coalesce(s["score"] >= THRESHOLD, F.lit(False)))

    return found.select("doc", F.concat(*map(confirmed, KINDS)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, base: tuple[str, ...] = ("email", "ip", "card", "phone")) -> DataFrame:
    """One row per document: counts of the ``base`` kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text")).select("doc.doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    of_base = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(span_text(of_base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in angle brackets.

    Patterns are replaced one after the other, in the order of ``REPLACED``, so
    of spans that overlap the first pattern's counts. Null texts stay null, and
    other columns of any name stay as they are.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text")
    for pattern in REPLACED:
        kinds = [k for k, v in KINDS.items() if v[0] == pattern]

        def shown(m: Column, i: Column) -> Column:
            out = F.coalesce(m["match"], F.lit(""))
            for kind in reversed(kinds):
                fits = _score(kind, m["match"], _context(F.col("matches"), i)) >= THRESHOLD
                out = F.when(fits, F.lit(f"<{kind.upper()}>")).otherwise(out)
            return F.concat(m["gap"], out)

        rows = rows.select("doc", "text", _matches(F.col("text"), PATTERNS[pattern]).alias("matches"))
        rows = rows.select("doc", F.when(F.size("matches") > 1, F.array_join(F.transform("matches", shown), "")).otherwise(F.col("text")).alias("text"))
    return rows.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])

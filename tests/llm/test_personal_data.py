import hashlib
import re
import time

from sheetforge.llm.personal_data import personal_data_report, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else True,
        "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


# All numbers and addresses here are made up for the test.
ODD = [
    None, "", "é" * 50 + " a.b+c@x-y.example.org.", "a@b.c_x@d.com", "@@ x@ @y.z a@b", "a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1",
    "00000000000255.1.2.3 99999999999999999999.1.1.1", "4111 1111-1111 1111", "4111 1111 1111 1112 ", "41111111111111111",
    "+49 (030) 123-4567 +1 2 +12345678901234567", "+1 +2 (555) 010 9999-", "𝒳 a@b.cd 𝒳 1.1.1.1", "x" * 60_000, "1" * 30_000, "a.b" * 20_000 + "@c.d",
]


def test_base_spans_equal_a_plain_search(spark, small):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for x, _, _ in want) for k in PLAIN]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.spans.startswith(joined)


def test_checksums_and_context_decide_on_weaker_kinds(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "amex card 378282246310005", "order 378282246310005",
        "call 030 1234567", "item 030 1234567",
    ]
    rows = personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["iban:0:27", "", "short_card:10:25", "", "local_phone:5:16", ""]


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    rows = [(1, "é a@b.cd, 1.2.3.4!", "x"), (2, None, "y"), (3, "clean text", None), (None, "+1 (555) 010-9999", "z")]
    out = redact(spark.createDataFrame(rows, "doc_id long, text string, _spans_ string")).collect()
    assert [r.text for r in out] == ["é <EMAIL>, <IP>!", None, "clean text", "<PHONE>"]
    assert out[0]._spans_ == "x"


def test_columns_of_any_name_and_very_many_numbers(spark):
    # Made-up numbers, most of them no personal data.
    text = " ".join(f"{i} x" for i in range(80_000)) + " card 4111 1111 1111 1111, a@b.cd"
    names = ["_spans", "spans", "_email", "digits", "doc", "matches", "digits_ends"]
    docs = spark.createDataFrame([(1, text, *names)], ["doc_id", "text", *names])
    began = time.monotonic()
    (out,) = redact(docs).collect()
    assert out.text == text[: text.index("4111 1111")] + "<CARD>, <EMAIL>" and list(out)[2:] == names
    (report,) = personal_data_report(docs).collect()
    assert time.monotonic() - began < 60
    at = text.index("4111 1111")
    assert report.spans == f"email:{at + 21}:{at + 27},card:{at}:{at + 19}"


def test_empty_table(spark):
    assert personal_data_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Personal data spans against plain patterns, and what the trees add. All data here is made up."""

import hashlib
import re

from corpus import ODD_TEXTS, documents, read_texts

from shelfwise.llm.personal_data import KINDS, personal_data_report, personal_data_spans

PATTERNS = {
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
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        for m in re.finditer(PATTERNS[kind], text or "")
        if valid(kind, m[0])
    ]


TEXTS = [
    *ODD_TEXTS,
    "Ünï a.b@c-d.example.org, x@y@z.example.com a@b.com_c@d.example x@nodot",
    "1.2.3.4.5.6.7.8 and 1.2.3.256 or 0001.002.3.4 0.0.0.0 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111114111111111111111 4111  1111",
    "漢字 +1 (415) 555-0100, +49 30 1234567. +1 23 +123456789012345678 ++44 20 7946 0000",
    "1" * 30000 + " " + "1.1." * 5000 + "a" * 30000 + "@" + "b." * 8000 + " " + "+1" + "(" * 9000,
]


def test_strict_spans_equal_plain_patterns(spark):
    table = documents(spark, TEXTS).selectExpr("*", "1 as kind", "2 as start")
    found = {}
    for r in personal_data_spans(table).where("strict").collect():
        found.setdefault(r["doc_id"], []).append((r["kind"], r["start"], r["end"]))
        assert TEXTS[r["doc_id"]][r["start"] : r["end"]] == r["match"]
    assert {d: sorted(s) for d, s in found.items()} == {i: sorted(plain(t)) for i, t in enumerate(TEXTS) if plain(t)}
    assert personal_data_spans(documents(spark, [])).count() == 0


def test_trees_add_similar_spans(spark):
    texts = [f"call +1 (415) 555-{i:04} now, order {i * 7919 % 10**9:09} was sent" for i in range(600)]
    texts.append("call (415) 555-0199 now, order 123456789 was sent")
    added = personal_data_spans(documents(spark, texts)).where("NOT strict").collect()
    assert [(r["doc_id"], r["kind"], r["match"]) for r in added] == [(600, "phone", "(415) 555-0199")]


def test_whole_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        _, texts = read_texts(spark, f"{data_root}/{name}")
        rows = personal_data_report(spark, f"{data_root}/{name}").collect()
        assert len(rows) == len(texts)
        for r in rows:
            spans = plain(texts[r["doc_id"]])
            names = [f"{k}:{a}:{b}" for k, a, b in spans]
            assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
            assert r["base_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
            assert set(names) <= set(r["spans"].split(","))| {""}

import re

from cimeter.llm import personal_data as pii
from cimeter.llm import spans
from pyspark.sql import functions as F
from tests.llm.corpus import documents, odd_texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Numbers and addresses below are made up for the test.
TEXTS = [
    "mail a@b.c_d@e.fg or x@y, then q.r@s-t.co.uk. 😀 z@z.zz",
    "1.2.3.4.5.6.7.8 999.1.1.1 007.0.0.1 256.1.1.1 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 79927398713 4111111111111111 ",
    "+1 (555) 010-9999 +123 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 +49.30.1234567.",
    "é" * 10 + "+4915112345678 4111111111111111 a@b.de" * 40,
    "@@a@b@c.d +++1 23 45 67 89 01 -- 1-1-1",
]


def plain_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and plain_luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def test_base_spans_match_plain_patterns(spark):
    # The plain patterns take quadratic time on unbroken runs, so those results are given.
    long_runs = {"x" * 200_000: "", "1" * 100_000 + " 1.2.3.4": "ip:100001:100008"}
    texts = [*TEXTS, *odd_texts(), *long_runs]
    found = pii.with_candidates(documents(spark, texts)).select(
        "document.doc_id", spans.spans_text(F.col("base_spans")).alias("s"))
    expected = {i: long_runs[t] if t in long_runs else plain_spans(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["s"] for r in found.collect()} == expected


def test_classifier_accepts_what_labelers_agree_on(spark):
    good = [f"please call ({200 + i}) 555-{1000 + i} today" for i in range(201, 219) if i != 211]
    bad = [f"order 1{i} 155 {1000 + i} shipped" for i in range(10, 30)]
    candidates = pii.with_candidates(documents(spark, good + bad))
    weights = pii.train_classifier(pii.vote_counts(candidates))
    found = [r["spans"] for r in pii.with_spans(candidates, weights).orderBy("document.doc_id").collect()]
    assert all([s["kind"] for s in row] == ["phone"] for row in found[:len(good)])
    assert not any(found[len(good):])


def test_numbers_like_cards_are_added_where_other_personal_data_stands(spark):
    """Made-up card numbers with a wrong check digit stand beside addresses, and equally long numbers beside invoices."""
    cards = [f"from 10.{i}.2.3 with 4{i:03d} 1234 5678 901{i % 10} paid" for i in range(60)]
    others = [f"invoice no 00{i:015d}9 total" for i in range(60)]
    candidates = pii.with_candidates(documents(spark, cards + others))
    found = pii.with_spans(candidates, pii.train_classifier(pii.vote_counts(candidates)))
    kinds = [[s["kind"] for s in r["spans"]] for r in found.orderBy("document.doc_id").collect()]
    assert kinds[:60] == [["ip", "card"]] * 60
    assert sum(map(len, kinds[60:])) <= 12  # some pass the Luhn check by chance


def test_redaction_of_many_spans_in_one_text(spark):
    """50,000 made-up addresses after a character beyond the basic plane."""
    text = "😀 " + " ".join(f"a{i}@b.de é" for i in range(50_000))
    assert pii.redact(documents(spark, [text])).first()["text"] == "😀 " + " ".join(["[EMAIL] é"] * 50_000)


def test_redaction_keeps_columns_of_any_name(spark):
    docs = documents(spark, ["to a@b.de"]).selectExpr("*", "'mine' AS spans", "'mine' AS document", "1 AS `a.b`", "'x' AS wide")
    row = pii.redact(docs).first()
    assert (row["text"], row["spans"], row["document"], row["a.b"], row["wide"]) == ("to [EMAIL]", "mine", "mine", 1, "x")


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    docs = documents(spark, ["to a@b.de, from 1.2.3.4!", "+4915112345678", None, "clean"])
    rows = pii.redact(docs).orderBy("doc_id")
    assert rows.columns == docs.columns
    assert [r["text"] for r in rows.collect()] == ["to [EMAIL], from [IP]!", "[PHONE]", None, "clean"]
    assert [r["n_chars"] for r in rows.collect()] == [22, 7, None, 5]
    assert pii.redact(docs.limit(0)).count() == 0


def test_redaction_removes_overlapping_spans_whole(spark):
    # Numbers and addresses are made up for the test.
    docs = documents(spark, ["Tel +49 30 1234567info@firma.de now", "to a@1.2.3.4 now"])
    assert [r["text"] for r in pii.redact(docs).orderBy("doc_id").collect()] == ["Tel [PHONE] now", "to [EMAIL] now"]

"""Personal data finding against the plain patterns, on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from learnlake.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The patterns as they are written down, with their checks."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    found = [(m.start(), m.end(), 0) for m in EMAIL.finditer(text)]
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        d = digits(m[0])
        odd = sum(d[::-1][::2]) + sum(x * 2 - 9 * (x > 4) for x in d[::-1][1::2])
        if 12 <= len(d) <= 19 and odd % 10 == 0:
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(7)
    pieces = ["a@b", ".c", "@", "x-1@y.z", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "+1 (918) 555-3922",
              " ", "-", "7", "é", "+", "(", ")", "%a", "0000.0.0.0012", "\n", "word", "+49-30.1234567 ", "55"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 12)))
        assert pii.base_spans(text) == plain_spans(text), text


def test_long_runs_of_digits_are_numbers():
    for text, found in (("0" * 5000 + "1.0.0.1", True), ("9" * 5000 + ".0.0.1", False), ("1.2.3." + "0" * 5000, True)):
        assert [s[2] for s in pii.base_spans(text)] == [1] * found


def test_long_runs_are_read_once():
    for text in ("7" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "a@" * 100_000, "+1" + ") " * 100_000):
        pii.mentions(text)


def rows(spark):
    # Made-up numbers and addresses.
    texts = ["Call +1 (918) 555-3922 now. Later (918) 555-3922 again.", "Order 918 555 3922 of 2024, version 2.0",
             "Mail jo.doe@mail.example.com or jo.doe@mail", "from 10.0.0.1 to 4111 1111 1111 1111", None, "", "no data"]
    more = [f"text {i} has +1 ({i:03}) 555-{i:04} and host 10.1.2.{i}, page {i}, x{i}@mail.example.com" for i in range(60)]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + more)], "doc_id long, text string, spans string")


def test_model_adds_other_mentions_of_a_known_value(spark):
    found = {r.doc_id: [(s.kind, s.start, s.end, s.base) for s in r.spans] for r in pii.find_pii(rows(spark)).collect()}
    assert found[0] == [("phone", 5, 22, True), ("phone", 34, 48, False)]
    assert found[1] == []
    assert ("email", 5, 28, True) in found[2]
    assert [s[0] for s in found[3]] == ["ip", "card"]
    assert found[4] == found[5] == found[6] == []
    assert all(s[3] for i, spans in found.items() if i > 6 for s in spans)


def test_masking_keeps_all_else(spark):
    df = rows(spark)
    out = pii.mask_pii(df)
    assert out.columns == df.columns
    got = {r.doc_id: r.text for r in out.where(F.col("doc_id") < 7).collect()}
    assert got[0] == "Call [PHONE] now. Later [PHONE] again."
    assert got[3] == "from [IP] to [CARD]"
    assert got[4] is None and got[5] == "" and got[6] == "no data"


def test_empty_table(spark):
    assert pii.find_pii(rows(spark).where("doc_id < 0")).count() == 0

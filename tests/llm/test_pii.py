"""Personal data found natively against plain regular expressions; all values are made up for the test."""

import random
import re
import time

from claimsight.llm import pii

SAFE = ["", None, "no data here", "a@b", "1.2.3", "+12", "x" * 5000, "9" * 4000, "a.b+c@d-e.f.g_h@i.j", "@@ a@b.c@d.e",
        "300.1.2.3 255.255.0.010", "4111 1111-1111 1111 and 4111111111111112", "+1 (415) 555-2671x", "é😀 jo@mail.example é +49 30 1234567",
        "tel 4111111111111111 4111111111111111", "mail me at jo (at) example.org", "1.2.3.4.5.6.7.8",
        "call +4915112345678 today", "call +4915112345678"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    text, found = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, valid in [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]:
        found += [(pii.KINDS.index(kind), m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return found


def random_texts():
    rng = random.Random(8)
    parts = ["jo@a.bc", "+1 (555) 010-0199", "10.0.0.1", "4111111111111111", "1234567812345678", "word", "é", ".", "-", " ", " ", "7", "+", "@", "999.1.1.1"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]


def test_fixed_formats_match_plain_expressions(spark):
    texts = SAFE + random_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fixed string")
    for model in (None, pii.fit_spans(docs)):
        for r in pii.find_private(docs, model).collect():
            fixed = [tuple(s) for s in r["fixed"]]
            assert fixed == plain_spans(r["row"]["text"]), r["row"]["text"]
            spans = fixed + [tuple(s) for s in r["added"]]
            assert not any(a[1] < b[2] and b[1] < a[2] for a in spans[len(fixed):] for b in spans if a is not b)


def test_redaction_keeps_everything_else(spark):
    docs = spark.createDataFrame([(1, "é jo@a.bc, +1 (555) 010-0199 and 10.0.0.1!", 5), (None, None, None), (2, "clean", 5)],
                                 "doc_id long, text string, at int")
    assert pii.redact(docs, None).columns == docs.columns
    assert [tuple(r) for r in pii.redact(docs, None).collect()] == [
        (1, "é [EMAIL], [PHONE] and [IP]!", 5), (None, None, None), (2, "clean", 5)]
    assert pii.fit_spans(docs.limit(0)) is None and pii.redact(docs.limit(0), None).count() == 0


def test_copies_do_not_move_the_threshold(spark):
    aside = spark.range(256, 999).selectExpr("concat('10.20.10.', id) v").where("pmod(xxhash64(v), 4) = 0").first()["v"]
    right = [f"10.20.{i}.{j}" for i in (10, 11, 12) for j in range(100, 256)]
    values = right + [f"7000.8000.9000.1{i}00" for i in range(60)] + [aside] * 500
    docs = spark.createDataFrame([(f"server {v} is up",) for v in values], "text string")
    assert pii.fit_spans(docs).thresholds["ip"] <= 1


def test_thousands_of_addresses_in_one_text(spark):
    text = " ".join(f"é 10.0.{i // 250}.{i % 250}" for i in range(20_000))
    docs = spark.createDataFrame([(text,)], "text string")
    start = time.monotonic()
    fixed = pii.find_private(docs, None).first()["fixed"]
    assert time.monotonic() - start < 30
    assert [tuple(s) for s in fixed] == plain_spans(text)


def test_an_at_sign_alone_is_no_address(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9)))
    addresses = [f"please write to {word()}@{word()}.org for {word()}" for _ in range(300)]
    others = [f"{word()} {word()} @ {word()} or {word()}@{word()} {word()}" for _ in range(300)]
    spoken = ["write to jo (at) example.org today", "meet @ noon", "we pay 3 @ once"]
    docs = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    redacted = lambda model: [r["text"] for r in pii.redact(docs(spoken).coalesce(1), model).collect()]
    assert redacted(pii.fit_spans(docs(addresses + others))) == ["write to [EMAIL] today", *spoken[1:]]
    # without look-alikes of addresses nothing is added to them
    cards = ["card 4111111111111111", *(f"number {rng.randrange(10 ** 15, 10 ** 16)}" for _ in range(300))]
    assert redacted(pii.fit_spans(docs(addresses + cards))) == spoken

"""Personal data in texts. All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from badgeflow.llm.personal_data import find_personal_data, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text: str | None) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(5)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "@x.y", "_", " ", "-", "+", "(0)", "1", "25", "300", "0007", "4111 1111 1111 1111", "1.2.3.4", "+49 30 1234567", "é", "\n", "😀", "\x01"]
    odd = [None, "", "@", "a@b", "a@b.c_d@e.f", "x@y@z.com", "1.2.3.4.5.6.7.8", "a" * 3_000, "1" * 3_000, "+1 " + "5" * 9]
    return odd + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]


def test_mentions_are_those_of_the_plain_patterns(spark, texts):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "word"] for r in find_personal_data(frame(spark, texts)).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_very_long_runs(spark):
    long = ["a" * 2_000_000, "1" * 1_000_000, "a@b" + ".c" * 300_000, "+1" + " " * 500_000, "10.20.30.40 " * 3_000]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(frame(spark, long)).collect()}
    assert found == {0: [], 1: [], 2: [("email", 0, 600_003)], 3: [], 4: [("ip", 12 * i, 12 * i + 11) for i in range(3_000)]}


CORPUS = [
    "Please ask Wendelin Quarz (wendelin@mail.example) about the garden.",
    "The garden is open. Mail Quarz: wendelin@mail.example or call +49 30 1234567 please.",
    "Nobody else is called that; Wendelin wrote this himself, please note.",
    "Please open the garden and mail the note about the open call.",
    "Ask about the garden, please. Mail or call. A garden is a garden.",
]


def test_words_that_give_an_address_away_are_marked_and_blanked(spark):
    docs = frame(spark, CORPUS)
    found = {r.doc_id: {CORPUS[r.doc_id][s.start : s.end]: s.doubt for s in r.spans if s.kind == "word"} for r in find_personal_data(docs).collect()}
    # Quarz stands only near the address; the other words stand elsewhere too or near it once.
    assert found == {0: {"Quarz": 0.0}, 1: {"Quarz": 0.0}, 2: {}, 3: {}, 4: {}}
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0] == "Please ask Wendelin  ([EMAIL]) about the garden."
    assert clean[1] == "The garden is open. Mail : [EMAIL] or call [PHONE] please."
    assert [clean[i] for i in (2, 3, 4)] == CORPUS[2:]


def test_words_that_leave_some_doubt_are_generalised(spark):
    texts = [f"{a} Quarz writes wendelin@mail.example {b}" for a, b in (("So", "now"), ("If", "then"))] + ["Mister Quarz, who writes", "writes, writes, writes"]
    clean = {r.doc_id: r.text for r in sanitise(frame(spark, texts)).collect()}
    assert clean[0] == "So [NAME] writes [EMAIL] now" and clean[2] == texts[2]


def test_missing_and_repeated_keys_and_an_empty_table(spark):
    rows = [(None, CORPUS[0])] * 3 + [(None, CORPUS[1]), (1, CORPUS[1]), (1, None), (1, "")] + [(2, " ".join(CORPUS[3:]))] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = sanitise(docs).collect()
    assert len(clean) == 12 and sum(r.text == "Please ask Wendelin  ([EMAIL]) about the garden." for r in clean) == 3
    assert sorted(len(r.spans) for r in find_personal_data(docs).collect()) == [0] * 7 + [2, 2, 2, 3, 3]
    assert find_personal_data(docs.limit(0)).collect() == [] and sanitise(docs.limit(0)).collect() == []

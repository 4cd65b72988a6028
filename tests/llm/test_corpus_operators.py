"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from badgeflow.llm.decontamination import find_benchmark_items
from badgeflow.llm.fingerprints import fingerprint, likeness, successor_likeness
from badgeflow.llm.html_text import extract_text
from badgeflow.llm.jaccard_join import jaccard_classes
from badgeflow.llm.licenses import scan_licences
from badgeflow.llm.mixing import mix, mixed_documents
from badgeflow.llm.quality import score_quality
from badgeflow.llm.repeated_passages import remove_repeated
from badgeflow.llm.token_counts import PrefixCounter, token_budget
from badgeflow.llm.toxicity import score_toxicity
from corpus_pipeline import drop_benchmark_leaks, drop_near_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b + c for a in "btkm" for b in "aeiou" for c in ("n", "rs", "l", "t", "mp")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random texts with exact and near copies, shared passages, nulls, empties, repeated ids."""
    rng = random.Random(5)
    out: list = [(i, sentence(rng, rng.randint(1, 120))) for i in range(60)]
    for i in range(60, 90):
        words = rng.choice(out[:60])[1].split()
        words[rng.randrange(len(words))] = "Edited"
        out.append((i, " ".join(words)))
    passage = sentence(rng, 30)
    out += [(i, f"{sentence(rng, 20)}\n{passage}é {sentence(rng, 5)}") for i in range(90, 100)]
    return out + [out[3], (100, out[3][1]), (101, None), (102, ""), (103, " \t"), (104, "x" * 3000), (7, "another text with this id")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 4}" if i != 9 else None, len(t or "")) for i, t in rows], SCHEMA).repartition(5)


def test_repeated_passages_are_those_of_smaller_ids(spark, texts):
    found = {(r.doc_id, r.text_hash): bytes(r.kept) for r in remove_repeated(frame(spark, texts), parts=6).collect()}
    raw = [(i, (t or "").encode()) for i, t in texts]
    first: dict[bytes, int] = {}
    for i, data in raw:
        for a in range(len(data) - 49):
            first[data[a : a + 50]] = min(i, first.get(data[a : a + 50], i))
    expected = []
    for i, data in raw:
        gone = {b for a in range(len(data) - 49) if first[data[a : a + 50]] < i for b in range(a, a + 50)}
        expected.append((i, bytes(x for k, x in enumerate(data) if k not in gone)))
    assert {(i, k) for (i, _), k in found.items()} == set(expected)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_jaccard_components(spark, texts, size, percent):
    rows = [(i, t) for k, (i, t) in enumerate(texts) if i not in {j for j, _ in texts[:k]}]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_classes(frame(spark, rows), size, percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_links_of_texts_with_null_and_repeated_ids(spark):
    rng = random.Random(21)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (2, one + " end"), (3, two + " end"), (None, three), (None, three + " end")]
    found = jaccard_classes(frame(spark, rows)).collect()
    assert [r.n_links for r in found] == [1] * 6 and sum(r["first"] for r in found) == 3


def test_pipeline_stages_drop_by_id_and_text(spark, tmp_path):
    rng = random.Random(22)
    item, clean, copied = (sentence(rng, 40) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = drop_benchmark_leaks(spark, frame(spark, [(None, item), (5, item), (5, clean)]), str(tmp_path))
    assert [(r.doc_id, r.text) for r in left.collect()] == [(5, clean)]
    left = drop_near_copies(spark, frame(spark, [(1, copied), (5, copied + " end"), (5, clean), (None, copied + " fin")]), "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, copied), (5, clean)}


def test_token_counts_match_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), PrefixCounter(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for t in ("It's  two\n\n spaces", "a <|endoftext|> b", "café 漢字 'll", "   ", "\t 's x"):
        assert own.counts(t).tolist() == [count(t[:k]) for k in range(len(t) + 1)]
    found = sorted((r.doc_id, r.n_tokens) for r in token_budget(frame(spark, texts), 50).collect())
    assert found == sorted((i, count(t or "")) for i, t in texts)


def test_fingerprints_follow_the_order_of_ids(spark, texts):
    rows = [(i, t) for k, (i, t) in enumerate(texts) if i not in {j for j, _ in texts[:k]}]
    ordered = [t or "" for _, t in sorted(rows)]
    found = {r.doc_id: r for r in successor_likeness(frame(spark, rows), parts=4).collect()}
    for k, (i, _) in enumerate(sorted(rows)):
        t, after = ordered[k], ordered[(k + 1) % len(ordered)]
        edited = t[: len(t) - len(t) // 4] + after[: len(t) // 4]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].near_edited == pytest.approx(likeness(fingerprint(t), fingerprint(edited)))
        assert found[i].near_next == pytest.approx(likeness(fingerprint(t), fingerprint(after)))


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(3)
    items = [(k, sentence(rng, rng.randint(15, 50))) for k in range(40)]
    docs, expected = [(900, None), (901, ""), (902, sentence(rng, 400))], set()
    for k, item in items:
        words = item.split()
        for _ in range(k % 3 * len(words) // 25):
            words[rng.randrange(len(words))] = "other"
        docs.append((k, f"{sentence(rng, 60)} {' '.join(words).upper()}, {sentence(rng, 60)}"))
        expected.add((k, k))
    table = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(frame(spark, docs), table).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected)


def test_mix_meets_targets(spark, texts):
    docs = frame(spark, texts)
    rows = mix(docs).collect()
    assert len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    by_source = {r.source: r for r in rows}
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    for s, r in by_source.items():
        taken = [x for x in rows if x.source == s]
        assert r.target <= 3 * r.source_size + 1e-6
        assert abs(sum(x.taken for x in taken) - r.target) <= 2
        assert all(0 <= x.taken <= 3 * x["size"] for x in taken)
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs.repartition(3)).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_mix_takes_a_rest_that_rounds_to_a_whole_source(spark):
    docs = spark.createDataFrame([(1, "a b c", "s1"), (2, "a b c d e", "s2")], "doc_id long, text string, source string")
    assert {r.source: r.taken for r in mix(docs).collect()} == {"s1": 6, "s2": 2}  # targets 5.71 and 2.29


def test_page_text_without_template(spark):
    box = "<div class='x'><div>Read our guide to everything</div></div>"
    page = lambda k: f"<html><body><nav>Menu</nav>{box}<article><h1>T{k} &amp; co</h1><p>One  {k}<br>two<p>Three</article><section class='comments'>Nice</section><footer>f</footer>"
    rows = [(k, "http://a.org/x", page(k)) for k in range(8)] + [(8, "http://b.org", f"<p>Alone</p>{box}"), (9, None, None), (10, "http://a.org", f"<p>Plain</p>{box}")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "T2 & co\n\nOne 2 two\n\nThree"
    assert found[8] == "Alone\n\nRead our guide to everything" and found[9] == "" and found[10] == "Plain"


def test_what_authors_repeat_is_not_template(spark):
    rng = random.Random(11)
    formula, table = "<p>Drink H<sub>2</sub>O</p>", "<table><tr><td>Same table</td></tr></table>"
    box, rare = "<div>Read our guide to everything</div>", "<p>All rights are with the author.</p>"
    rows = [(k, "http://a.org", f"<article>{formula}{table}<p>{sentence(rng, 20)}</p></article>{box}") for k in range(12)]
    rows += [(20 + k, "http://b.org", f"<div>{sentence(rng, 20)} H<sub>2</sub>O</div>{rare if k < 6 else ''}{box}") for k in range(40)]
    story = [sentence(rng, 30) for _ in range(8)]
    for k in range(8):
        edited = [t.replace(" ", " edited ", 1) if i == k else t for i, t in enumerate(story)]
        rows.append((70 + k, "http://c.org", "".join(f"<p>{t}</p>" for t in edited)))
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k].startswith("Drink H2O\n\nSame table\n\n") for k in range(12))
    assert all(found[k].endswith("H2O\n\nAll rights are with the author." if k < 26 else " H2O") for k in range(20, 60))
    assert all(found[70 + k].count("\n\n") == 7 for k in range(8))


def test_licences_by_dice(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore"), (2, "released under an MIT licence"), (3, None), (4, "")]
    found = {r.doc_id: (r.licence, r.dice) for r in scan_licences(frame(spark, rows)).collect()}
    assert found == {1: ("MIT", 1.0), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_licences_among_other_words_and_within_families(spark):
    free = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    rows = {
        1: ("We wrote this tool in a week and use it every day. This work is licensed under the GNU General Public License, version 3. Write to us about faults, wishes and all that you build with it, or come by.", "GPL-3.0-only"),
        2: (free.format("program", "Affero General Public License", 3), "AGPL-3.0-or-later"),
        3: (free.format("library", "Lesser General Public License", 2.1), "LGPL-2.1-or-later"),
        4: ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
        5: ("Some words before it. " + free.format("program", "General Public License", 2) + " And some words that follow it, as many as it takes to be long, and then a few more of them.", "GPL-2.0-or-later"),
        6: ("The general public may come by at any later time.", None),
        7: ("All texts here are by us. Licensed under CC BY-SA 3.0. All pictures are by others. Released under the MIT License. Ask them.", "MIT"),
    }
    found = {r.doc_id: r for r in scan_licences(frame(spark, [(i, t) for i, (t, _) in rows.items()])).collect()}
    assert {i: r.licence for i, r in found.items()} == {i: licence for i, (_, licence) in rows.items()}
    assert sorted(m.licence for m in found[7].matches) == ["CC-BY-SA-3.0", "MIT"]


def test_quality_and_toxicity_learn(spark):
    """Made-up junk and made-up insults (zorgh, blikk) mark poor and toxic texts."""
    rng = random.Random(9)
    plain = lambda: ". ".join("the " + sentence(rng, 9) + " of it" for _ in range(6)) + "."
    docs, toxic = [], []
    for i in range(240):
        text = plain()
        if i % 4 == 0:
            words = text.split()
            words[rng.randrange(len(words))] = rng.choice(["zorgh", "blikk"])
            text = " ".join(words)
        if i % 6 == 1:
            text = " ".join(w + "$$$ ###" for w in text.split())
        docs.append((i, text))
        toxic.append((i, int(i % 4 == 0)))
    table = frame(spark, [*docs, (500, None), (501, "")])
    kept = {r.doc_id: r.keep for r in score_quality(table).collect()}
    assert np.mean([kept[i] == (i % 6 != 1) for i in range(240)]) > 0.95 and not kept[500]
    labels = spark.createDataFrame([x for x in toxic if x[0] % 5], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table, labels).collect()}
    assert np.mean([found[i].predicted == (i % 4 == 0) for i in range(0, 240, 5)]) > 0.9
    assert found[500].predicted == 0 and found[501].score == found[500].score


@pytest.mark.parametrize("run", [score_quality, jaccard_classes, remove_repeated, successor_likeness, mix, scan_licences])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0

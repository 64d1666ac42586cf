"""Decontamination, personal data, source mixing and the pipeline."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tidemark.llm import decontamination, personal_data, source_mixing
from tests.llm.test_classifiers import prose


def test_leaks_are_found_anywhere_and_others_left(spark, documents, odd):
    rng = random.Random(1)
    items = [prose(rng, rng.randint(12, 50)) for _ in range(90)]
    benchmark = spark.createDataFrame([*enumerate(items), (900, None), (901, "")], "item_id long, text string")
    texts = [prose(rng, 300) for _ in range(40)]
    texts[3] = f"{texts[3]} {items[7].upper()}! {texts[4]}"
    texts[5] = f"{items[8]} {texts[5]} {items[9]}"
    texts[6] += " " + " ".join(items[10].split()[: len(items[10].split()) // 2])  # a question without its answer
    found = decontamination.contaminated(documents(*enumerate(texts)), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(3, 7), (5, 8), (5, 9)]
    kept = decontamination.drop_contaminated(documents(*enumerate(texts)), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(40) if i not in (3, 5)]
    assert decontamination.contaminated(odd, benchmark).count() == 0
    assert decontamination.contaminated(odd, benchmark.limit(0)).count() == 0


def test_retrieval_equals_scoring_every_passage(monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 4)
    rng = random.Random(2)
    words = prose(rng, 60).split()
    items = [(str(i), " ".join(rng.choices(words, k=6)), " ".join(rng.choices(words, k=6))) for i in range(30)]
    index = decontamination.build_index(items)
    passages = [sorted({index.vocabulary[w] for w in rng.choices(words, k=25) if w in index.vocabulary}) for _ in range(50)]
    expected = {}
    for p, found in enumerate(passages):
        for word in found:
            for at in range(index.first[word], index.first[word + 1]):
                key = (p, int(index.items[at]))
                expected[key] = expected.get(key, 0) + index.weights[at]
    pairs = [(p, w) for p, found in enumerate(passages) for w in found]
    import numpy as np

    got = decontamination.retrieve(index, np.array([p for p, _ in pairs]), np.array([w for _, w in pairs]), 50, 0.5)
    assert {(int(p), int(i)): round(float(s), 9) for p, i, s in zip(*got)} == {k: round(v, 9) for k, v in expected.items() if v >= 0.5}


def test_results_do_not_depend_on_how_items_are_split(spark, documents, monkeypatch):
    """Items leaked to a varying degree, so that many scores lie near the threshold."""
    rng = random.Random(12)
    items = [prose(rng, 24) for _ in range(120)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts = []
    for item in items:
        words = [w if rng.random() < 0.87 else prose(rng, 1) for w in item.split()]
        texts.append(f"{prose(rng, 60)} {' '.join(words)} {prose(rng, 60)}")
    docs = documents(*enumerate(texts))
    columns = ["doc_id", "item_id", "question_overlap", "answer_overlap", "passage"]
    found = {tuple(r[c] for c in columns): r.score for r in decontamination.contaminated(docs, benchmark).collect()}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 25)
    monkeypatch.setattr(decontamination, "STEP", 50)
    again = {tuple(r[c] for c in columns): r.score for r in decontamination.contaminated(docs, benchmark).collect()}
    assert 20 < len(found) < 120 and found.keys() == again.keys()
    assert all(abs(found[k] - again[k]) < 1e-9 for k in found)


def plain_spans(text):
    """The strict forms straight from their definitions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    forms = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    )
    return sorted((m.start(), kind, m.end()) for kind, (form, valid) in enumerate(forms) for m in re.finditer(form, text) if valid(m[0]))


def test_strict_spans_follow_their_definition():
    """Random strings of the characters that matter; none is real data."""
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@+-( )25x%é") for _ in range(rng.randint(1, 40)))
        assert personal_data.strict_spans(text) == plain_spans(text), text
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_contexts_reveal_unseen_identifiers(documents, odd):
    """The numbers are made up."""
    rng = random.Random(4)
    rows = [(i, f"{prose(rng, 5)} call me at +1 (555) {100 + i}-{2000 + i} {prose(rng, 5)}") for i in range(12)]
    rows += [(50, "please call me at 555-0199-22, thanks"), (51, "order number is 555-0199-22"), (52, "write to a@b.example, or 10.0.0.1")]
    found = {r.doc_id: r for r in personal_data.personal_data(documents(*rows)).collect()}
    assert found[50].spans == "phone:18:29" and (found[50].n_phone, found[50].n_discovered) == (0, 1)
    assert found[51].spans == "" and found[52].spans == "email:9:20,ip:25:33"
    assert found[52].base_sha256 == hashlib.sha256(b"email:9:20,ip:25:33").hexdigest()
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(documents(*rows)).collect()}
    assert masked[50].text == "please call me at <PHONE>, thanks" and masked[50].n_chars == len(masked[50].text)
    assert masked[52].text == "write to <EMAIL>, or <IP>"
    assert [r.spans for r in personal_data.personal_data(odd).collect()] == [""] * 9
    assert sorted(map(str, personal_data.mask_personal_data(odd).collect())) == sorted(map(str, odd.collect()))
    assert personal_data.personal_data(documents()).count() == 0


def test_contexts_reveal_numbers_in_several_groups(documents):
    """The numbers are made up; the card numbers have a wrong check digit."""
    rng = random.Random(5)
    rows = [(i, f"{prose(rng, 5)} call me at +1 (555) {100 + i}-{2000 + i} {prose(rng, 5)}") for i in range(12)]
    cards = [c for i in range(200) if personal_data.luhn((c := f"4000 1234 5678 {1000 + i}").replace(" ", ""))][:12]
    rows += [(20 + i, f"{prose(rng, 5)} my card is {card} {prose(rng, 5)}") for i, card in enumerate(cards)]
    texts = {
        "call me at 555 123 4567, thanks": "call me at <PHONE>, thanks",
        "call me at (017) 555-7713.": "call me at <PHONE>.",
        "call me at 017 (555) 7713 2nd floor": "call me at <PHONE> 2nd floor",
        "call me at 555-0199-22 2024 10 12 15": "call me at <PHONE> 12 15",
        "(call me at 555.123.4567)": "(call me at <PHONE>)",
        "my card is 4000 1234 5678 9011 ok": "my card is <CARD> ok",
        "it sold 555 123 4567 times": "it sold 555 123 4567 times",
    }
    assert not personal_data.luhn("4000123456789011")
    rows += [(100 + i, text) for i, text in enumerate(texts)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(*rows)).collect()}
    assert [masked[100 + i] for i in range(len(texts))] == list(texts.values())


def test_mixing_reaches_the_weights_and_repeats_exactly(documents, odd):
    docs = documents(*((i, "ten chars!", None, "big" if i % 10 else "small") for i in range(4000)))
    mixed = source_mixing.mix_sources(docs, {"big": 1, "small": 3})
    rows = mixed.collect()
    count = Counter(r.source for r in rows)
    assert abs(count["small"] - 3000) < 250 and abs(count["big"] - 1000) < 120
    assert mixed.columns == docs.columns and rows == source_mixing.mix_sources(docs, {"big": 1, "small": 3}).collect()
    times = Counter(r.doc_id for r in rows if r.source == "small")
    spread = [times[i] for i in range(0, 4000, 10)]
    assert abs(sum(spread) / 400 - 7.5) < 0.6 and abs(sum((x - 7.5) ** 2 for x in spread) / 400 - 7.5) < 2  # mean and variance of a Poisson draw
    order = [r.doc_id for r in rows]
    assert sum(a < b for a, b in zip(order, order[1:])) < 0.6 * len(order)
    assert source_mixing.mix_sources(odd).columns == odd.columns
    assert source_mixing.mix_sources(odd, {"unknown": 1}).count() == source_mixing.mix_sources(documents()).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns, name
    assert 0 < docs.count() < 2 * before.count()

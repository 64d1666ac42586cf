"""Spelling variants, winnowed fingerprints and fill-in-the-middle texts against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import fetched
from tidemark.llm import spelling_variants as sv
from tidemark.llm.common import text_pieces
from tidemark.llm.fill_in_middle import UNIT, ChunkMemory, chunk_ends, fill_in_middle, restored
from tidemark.llm.winnowing import BASE, PRIME, fingerprints, hashes_of, likeness, winnowed

# --- spelling variants ------------------------------------------------------


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block, shortest", [(sv.BLOCK_WORDS, 4), (5, 4), (sv.BLOCK_WORDS, 1)])
def test_variants_match_a_comparison_of_all_words(spark, documents, monkeypatch, block, shortest):
    """Also with groups so full that they are dealt out in blocks, and with words of one letter."""
    monkeypatch.setattr(sv, "BLOCK_WORDS", block)
    random.seed(block + shortest)
    words = ["".join(random.choices("abÀ", k=random.randint(shortest, shortest + 3))) for _ in range(150)]
    texts = [" ".join(random.choices(words, weights=[1 / (i + 1) ** 1.5 for i in range(150)], k=400)) for _ in range(6)]
    found = sv.spelling_variants(documents(*enumerate(texts)), shortest, least=2, ratio=3)
    counts = Counter(w for t in texts for w in t.split() if len(w) >= shortest)
    assert {tuple(r) for r in found.collect()} == plain_variants({w: n for w, n in counts.items() if n >= 2}, 3)


def test_long_texts_are_cut_between_words():
    text = "one twothree, four " * 20 + "x" * 300
    pieces = list(text_pieces(text, sv.BREAK, 50))
    assert "".join(pieces) == text and len(pieces) > 5
    assert [w for p in pieces for w in sv.RUN.findall(p)] == sv.RUN.findall(text)


def test_words_are_latin_runs_of_whole_texts(spark, documents, odd):
    docs = documents((1, "Straße-STRASSE9straße Éclair" + " filler" * 40), (2, None), (3, ""))
    found = {r.word: r.n for r in sv.word_counts(docs, 6, 1).collect()}
    assert found == {"straße": 2, "strasse": 1, "Éclair": 1, "filler": 40}
    assert fetched(sv.spelling_variants(odd, least=1), "word", "n")[-1] == ("x" * 100_000, 1)
    assert sv.spelling_variants(odd.limit(0)).count() == 0


# --- fingerprints -----------------------------------------------------------


def plain_winnow(hashes: list[int], window: int) -> list[tuple[int, int]]:
    chosen = []
    for start in range(max(1, len(hashes) - window + 1)):
        pick = min(range(start, min(start + window, len(hashes))), key=lambda i: (hashes[i], -i))
        if (hashes[pick], pick) not in chosen:
            chosen.append((hashes[pick], pick))
    return chosen


def test_fingerprints_select_window_minima(spark, documents):
    """Few different words, so that equal hashes in one window occur."""
    random.seed(3)
    texts = [" ".join(random.choices("one two".split(), k=k)) for k in (1, 2, 4, 5, 9, 40, 200)]
    docs = documents(*enumerate(texts))
    word = {r.w: r.h for r in spark.createDataFrame([("one",), ("two",)], "w string").select("w", F.shiftrightunsigned(F.xxhash64("w"), 33).alias("h")).collect()}
    selected = docs.select("doc_id", winnowed(F.col("text"), 3, 4).alias("s"))
    found = {r.doc_id: (r.h, r.s) for r in selected.select("doc_id", hashes_of(F.col("s")).alias("h"), "s").collect()}
    for i, text in enumerate(texts):
        own = [word[w] for w in text.split()] + [0, 0]
        rolling = [sum(own[s + j] * pow(BASE, 2 - j) for j in range(3)) % PRIME for s in range(max(1, len(own) - 4))]
        expected = plain_winnow(rolling, 4)
        assert found[i] == ([h for h, _ in expected], [(h << 31) + at for h, at in expected])


def test_shared_passages_are_always_found(spark, documents):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    rows = []
    for i in range(40):
        passage = " ".join(word() for _ in range(12))  # run + window - 1
        rows += [(2 * i + side, " ".join(word() for _ in range(random.randrange(30))) + " " + passage + " " + word()) for side in (0, 1)]
    prints = documents(*rows).select("doc_id", winnowed(F.col("text")).alias("p"))
    other = prints.select((F.col("doc_id") - 1).alias("doc_id"), F.col("p").alias("q")).where("doc_id % 2 = 0")
    assert prints.join(other, "doc_id").where(likeness(F.col("p"), F.col("q")) > 0).count() == 40


def test_fingerprints_of_odd_texts(spark, documents, odd):
    docs = odd.unionByName(documents((7, "学习" * 50), (8, "学习" * 50 + "。"), (9, "Same, WORDS here!")))
    found = {r.doc_id: (r.fingerprint, r.positions) for r in fingerprints(docs).collect() if r.doc_id is not None}
    assert found[1] == found[2] == found[3] == ("", [])
    assert found[4] == found[9] and found[4][1] == [0]
    assert found[7] == found[8] and len(found[7][1]) > 10
    assert len(found[5][0]) == 8 * len(found[5][1])
    assert fingerprints(odd.limit(0)).count() == 0
    empty = docs.where("doc_id = 2").select(winnowed(F.col("text")).alias("p"))
    assert empty.select(likeness(F.col("p"), F.col("p")).alias("l")).first().l == 1.0


# --- fill in the middle -----------------------------------------------------

PIECES = ["word", "Ünder", " ", "\n", "a", "1", "éé", "🙂", "longerword", "--"]


def test_units_are_counted_and_located_as_by_one_pass(monkeypatch):
    monkeypatch.setattr("tidemark.llm.fill_in_middle.PIECE", 1000)
    random.seed(8)
    memory = ChunkMemory()
    shared = "".join(random.choices(PIECES, k=3000))
    for text in ["", "a", "é", "x" * 5000, shared, shared[40:], "ab" + shared, *("".join(random.choices(PIECES, k=k)) for k in (3, 50, 800))]:
        units = list(UNIT.finditer(text))
        starts = [u.start() for u in units] + [len(text)]
        for _ in range(20):
            a, b = random.getrandbits(32), random.getrandbits(32)
            low, high = sorted(c % (len(units) + 1) for c in (a, b))
            assert memory.cuts(text, a, b) == (len(units), starts[low], starts[high])


def test_shared_passages_fall_into_equal_chunks():
    random.seed(9)
    shared = "".join(random.choices("abcdefgh ", k=4000))
    a, b = ("start " + shared, "another beginning " + shared)
    ends = [{len(t) - e for e in chunk_ends(t).tolist()} for t in (a, b)]
    inside = [{e for e in side if e < len(shared) - 16} for side in ends]
    assert inside[0] == inside[1] and len(inside[0]) > 15


def test_texts_are_rebuilt_from_their_rearranged_form(spark, documents, odd):
    random.seed(10)
    texts = ["".join(random.choices(PIECES + ["<", ">", "<S", "P>"], k=random.randrange(120))) for _ in range(300)]
    docs = documents(*enumerate(texts, 10), (400, "holds <M> itself"), (401, "<P>")).unionByName(odd)
    made = fill_in_middle(docs)
    rows = made.withColumn("again", restored(F.col("output"), F.col("form"))).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all(r.again == (r.text or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        marked = any(m in text for m in ("<P>", "<S>", "<M>"))
        assert r.form == ("plain" if not text or marked or h3 % 100 >= 90 else "spm" if h4 % 100 < 20 else "psm")
        assert r.n == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars], text[r.prefix_chars + r.middle_chars :]
        units = UNIT.findall(text)
        assert prefix == "".join(units[: min(h1 % (r.n + 1), h2 % (r.n + 1))])
        assert suffix == "".join(units[max(h1 % (r.n + 1), h2 % (r.n + 1)) :])
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert {r.form for r in rows if r.doc_id in (1, 2, 400, 401)} == {"plain"}
    assert made.count() == docs.count() and fill_in_middle(odd.limit(0)).count() == 0

"""Near duplicates, connected components, token counts and quality rules against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tidemark.llm import near_duplicates as nd
from tidemark.llm.components import components, local_roots
from tidemark.llm.quality_rules import form_counts, quality_rules
from tidemark.llm.token_counts import token_counts


def plain_components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_a_plain_search(spark):
    random.seed(5)
    links = [(random.randrange(60), random.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in plain_components({x for link in links for x in link}, links).items() if n in nodes}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert local_roots(5, np.array([3, 4]), np.array([4, 1])).tolist() == [0, 1, 2, 1, 1]


def test_anchors_are_codewords_within_two_bits_that_near_words_share(spark):
    random.seed(6)
    words = [random.getrandbits(31) for _ in range(50)]
    words += [w ^ 1 << random.randrange(31) for w in words]
    found = spark.createDataFrame([(w,) for w in words], "w long").select("w", nd.anchors(F.col("w")).alias("a")).collect()
    near = {r.w: set(r.a) for r in found}
    for word, anchors in near.items():
        assert len(anchors) in (1, 16) and all((a ^ word).bit_count() <= 2 for a in anchors)
    assert all(near[a] & near[b] for a, b in zip(words[:50], words[50:]))


@pytest.mark.parametrize("block", [nd.BLOCK_ROWS, 3])
def test_links_connect_what_all_pairs_would(spark, monkeypatch, block):
    """Also with anchors so full that they are dealt out in blocks."""
    monkeypatch.setattr(nd, "BLOCK_ROWS", block)
    random.seed(7)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = random.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for bit in random.sample(range(64), random.randint(1, 4)):
                at ^= 1 << bit
    prints = sorted(prints)
    links = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= 3]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = {r.print % (1 << 64): r.root % (1 << 64) for r in nd.fingerprint_roots(spark.createDataFrame(signed, "print long"), 3).collect()}
    expected = plain_components(prints, links)
    assert {frozenset(p for p in prints if found[p] == r) for r in found.values()} == {frozenset(p for p in prints if expected[p] == r) for r in expected.values()}


def test_simhash_counts_repeated_shingles():
    words = "One two THREE one two three one two".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(6)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 6)
    assert nd.simhash("One two\tTHREE one two\nthree one two ", 3) == expected
    assert nd.simhash(" \n", 3) == 0
    assert nd.simhash("A  b", 3) == xxh64_intdigest(b"a b", 42)


def test_near_duplicates_of_odd_rows(odd, documents):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in nd.near_duplicates(odd).collect()}
    assert rows[(1, "0" * 16)] == rows[(2, "0" * 16)] == rows[(3, "0" * 16)] == rows[(None, "0" * 16)] == 1
    assert nd.near_duplicates(odd).count() == 9
    kept = nd.keep_one(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "6", "None"]
    assert nd.near_duplicates(documents()).count() == nd.keep_one(documents()).count() == 0


def test_token_counts_equal_whole_encodings(odd, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = ["a  b\n c \u00a0 d", " lead", "trail ", "it's <|endoftext|> here<|endoftext|>", "日本 語 text", "1 2  3\t4 \n\n5", "don't stop  ", "word " * 2000]
    texts += ["学习，语言。it's(ok)é!" * 300, "学习，语言。" * 300 + "<|endoftext|>" + "学习。" * 300, "x" * 3000 + "-1²!" * 500]  # long without blanks
    found = {r.doc_id: r for r in token_counts(documents(*enumerate(texts)), path).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(whole.encode(text, add_special_tokens=False)), text
        assert found[i].n_bytes == len(text.encode())
        assert found[i].over_limit == (found[i].n_tokens > 1024)
    rows = token_counts(odd, path).collect()
    assert len(rows) == 9 and all((r.n_bytes == 0) == (r.n_tokens == 0) for r in rows)
    assert token_counts(documents(), path).count() == 0


def test_form_counts():
    text = "a b c\n\nx a b c\na b c\n# $5"
    # Words: a b c x a b c a b c # $5; the window "a b c" comes three times, "b c x" and others once.
    assert form_counts(text) == (12, 13, 2, 1, 9)
    assert form_counts("") == (0, 0, 0, 0, 0)
    assert form_counts("é\u00a0é") == (1, 3, 0, 0, 0)


def test_quality_rules_keep_trusted_style(spark, odd, documents):
    random.seed(8)
    plain = [" ".join(random.choice(["river", "stone", "window", "garden", "quiet"]) + str(random.randrange(99)) for _ in range(80)) for _ in range(40)]
    noisy = [" ".join(random.choice(["###", "$$$", "&&&"]) + str(random.randrange(9999)) for _ in range(80)) for _ in range(10)]
    docs = documents(*enumerate(plain + noisy))
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    rows = quality_rules(docs, trusted).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(40))
    rows = quality_rules(odd, trusted.limit(0)).collect()
    assert len(rows) == 9 and not any(r.kept for r in rows)
    assert quality_rules(documents(), trusted).count() == 0

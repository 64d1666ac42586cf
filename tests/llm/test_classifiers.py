"""Toxicity, language, quality and URL classifiers on texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language_id, quality_classifier, toxicity, url_filter
from tidemark.llm.url_labels import labelled_urls

SYLLABLES = ("ba", "ne", "ti", "lor", "mun", "sa", "ke", "ri", "dol", "pa")


def prose(rng, n, syllables=SYLLABLES):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def labels_of(spark, column, values):
    return spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], f"doc_id long, {column} int")


def test_toxicity_learns_words_and_their_disguises(spark, documents, odd):
    """The insults are invented words."""
    rng = random.Random(1)
    insults = ["grobnik", "zwurfel", "fluxhead", "snorvig"]
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [prose(rng, 30) + (" " + " x ".join(rng.sample(insults, 3)) + " " if t else " ") + prose(rng, 30) for t in toxic]
    rows = toxicity.toxicity_scores(documents(*enumerate(texts)), labels_of(spark, "toxic", toxic)).collect()
    held = [r for r in rows if r.held_out]
    assert len(held) > 100 and np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.97
    model = toxicity.fit(texts, np.array(toxic, int))
    disguised = ["ba ne g r o b n i k and zwu-rfel", "ti grobxnik lor zwurrfel mun fluxxhead", prose(rng, 50)]
    scores = model.scores(disguised, toxicity.letter_table())
    assert scores[0] > 0.7 and scores[1] > 0.7 and scores[2] < 0.3
    assert [r.score for r in toxicity.toxicity_scores(odd, labels_of(spark, "toxic", [])).collect()] == [0.0] * 9
    assert toxicity.toxicity_scores(documents(), labels_of(spark, "toxic", [])).count() == 0


def test_languages_and_their_spans(documents, odd, monkeypatch):
    rng = random.Random(2)
    kinds = {"aa": ("ba", "ne", "ti", "lor"), "bb": ("zu", "ghe", "wok", "yip"), "cc": ("да", "не", "то", "лю")}
    rows = [(i, prose(rng, 60, kinds[lang]), lang) for i, lang in enumerate(list(kinds) * 60)]
    docs = documents(*rows)
    found = language_id.language_predictions(docs).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)
    first, second = prose(rng, 40, kinds["aa"]), prose(rng, 20, kinds["bb"])
    model = language_id.train(docs)
    mixed = documents((1, f"{first}. {second}")).select(language_id.languages(F.col("text"), model).alias("f")).first().f
    assert mixed.lang_pred == "aa" and [s.lang for s in mixed.spans] == ["aa", "bb"]
    assert (mixed.spans[0].start, mixed.spans[1].end) == (0, len(first) + 2 + len(second))
    assert abs(mixed.spans[1].start - len(first) - 2) < 12
    tables = language_id.folding()
    whole = model.label([f"{first}. {second}"], tables)[0].tolist()
    monkeypatch.setattr(language_id, "SCORED_WORDS", 7)  # a text scored in many parts
    assert model.label([f"{first}. {second}"], tables)[0].tolist() == whole
    assert {r.lang_pred for r in language_id.language_predictions(odd).collect()} == {"und"}
    assert language_id.language_predictions(documents()).count() == 0


def test_best_path_matches_trying_all_paths():
    rng = np.random.default_rng(3)
    scores, owner = rng.normal(size=(11, 2)) * 3, np.array([0] * 7 + [2] * 4)
    found = language_id.best_path(scores, owner, 2.0)
    many = np.zeros((3, 300))
    many[:, 290] = 5
    assert language_id.best_path(many, np.zeros(3, int), 2.0).tolist() == [290] * 3  # more states than one byte holds

    def value(path, rows):
        return sum(scores[r, p] for r, p in zip(rows, path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

    for rows in (range(7), range(7, 11)):
        best = max(value([code >> i & 1 for i in range(len(rows))], rows) for code in range(1 << len(rows)))
        assert abs(value(found[rows.start : rows.stop].tolist(), rows) - best) < 1e-9


def test_quality_by_co_training(spark, documents, odd):
    rng = random.Random(4)
    good = [i % 3 != 0 for i in range(450)]
    texts = [prose(rng, 60) if g else " ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for g in good]
    docs = documents(*((i, t, "aa", f"s{i % 5}") for i, t in enumerate(texts)))
    known = labels_of(spark, "quality", good).where("doc_id < 120")
    rows = quality_classifier.quality_scores(docs, known).collect()
    assert np.mean([r.kept == good[r.doc_id] for r in rows]) > 0.98
    kept = quality_classifier.keep_good(docs, known)
    assert kept.columns == docs.columns and abs(kept.count() - sum(good)) < 8
    none = known.limit(0)
    assert {r.score for r in quality_classifier.quality_scores(odd, none).collect()} == {0.5}
    assert quality_classifier.quality_scores(documents(), none).count() == 0


def test_co_training_draws_distinct_texts_from_all_documents(documents):
    rng = random.Random(6)
    copied, *rare = (" ".join(w.upper() + "!!" for w in prose(rng, 40).split()) for _ in range(6))
    texts = [copied] * 4000 + rare + [prose(rng, 40) for _ in range(40)]
    good, bad = (np.mean([quality_classifier.content_view(t) for t in part], axis=0) for part in (texts[-40:], rare))
    weights = [np.append(good - bad, (bad @ bad - good @ good) / 2) * 100, np.zeros(len(quality_classifier.page_view("", None, None)) + 1)]
    taken = {quality_classifier.text_key(rare[0])}
    found = quality_classifier.surest(documents(*enumerate(texts)), weights, [set(), taken], 10).collect()
    poor = [bytes(r.text_key) for r in found if r.value == 0]
    assert sorted(poor) == sorted(map(quality_classifier.text_key, {copied, *rare[1:]}))
    assert len({bytes(r.text_key) for r in found if r.value == 1}) == 10 and len(found) == 15


def test_url_parts_rules_and_verdicts(spark):
    rows = {
        "HTTP://WWW.Example.NET/en/a?x#y": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, None),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "ftp://example.com/de/x://y": ("example.com", "/de/x://y", "example.com/de/", "block"),
        "http://a.net/b#c": ("a.net", "/b", "net/", "block"),
        "http://x.org/fr/?q=/": ("x.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
        "http://É.net?a/b": ("É.net", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "kept out") for i, url in enumerate(rows)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.url_verdicts(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(rows.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert url_filter.url_verdicts(pages.limit(0)).count() == 0


def test_url_classifier_learns_from_labelled_urls(spark):
    rng = random.Random(5)
    made = [(i, f"https://{prose(rng, 1)}.test/{'casino' if i % 2 else 'news'}/{rng.randrange(999)}", "block" if i % 2 else "allow") for i in range(200)]
    table = spark.createDataFrame(made, "page_id long, url string, verdict string")
    found = url_filter.url_verdicts(table.drop("verdict"), table.where("page_id < 100"), rules={}).where("page_id >= 100").collect()
    assert np.mean([r.verdict == made[r.page_id][2] for r in found]) > 0.98


def test_urls_without_a_rule_are_judged_by_what_they_name(spark):
    """The hosts are made up, and none is in the labelled table."""
    bad = [f"https://{host}.example.{end}/{lang}/7" for host in ("grand-casino-club", "pills-direct", "m.poker-night") for end in ("com", "org") for lang in ("en", "es")]
    good = [f"https://{host}.example.{end}/{lang}/7" for host in ("county-library", "www.gardeners", "m.weather-report") for end in ("com", "org") for lang in ("en", "es")]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    found = url_filter.url_verdicts(pages).where("rule is null").collect()
    known = {url.split("/")[2] for url, _ in labelled_urls()}
    assert not known & {url.split("/")[2] for url in bad + good}
    assert len(found) == 24 and all(r.verdict == ("block" if r.page_id < len(bad) else "allow") for r in found)


def test_url_training_sees_both_verdicts_however_often_addresses_repeat(spark):
    rows = [(f"host{i}.test", "/a", "block" if i % 4 == 0 else "allow") for i in range(8)] * 60
    assert url_filter.train(spark.createDataFrame(rows, "host string, path string, verdict string"), most_rows=50).any()

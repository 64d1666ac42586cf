"""Document quality by co-training two classifiers.

One classifier sees what a text says: hashed character n-grams and how often words follow themselves.
The other sees only data about the page: source, language, length, lines and the make-up of its
characters. Both start from a few labelled documents. In each round, each labels those of all unlabelled
documents that it is surest of, and the other learns from them. Held-back labels then calibrate
how the two opinions combine into one probability, which is worked out for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.common import held_out, labelled_sample, materialised, small_batches, text_slices
from tidemark.llm.linear import fit_logistic, margin, sigmoid
from tidemark.llm.quality_rules import ngram_buckets

CONTENT = 1024
#: A view is sure of a document beyond this margin, a probability of 0.95.
SURE = float(np.log(0.95 / 0.05))
SOURCES, LANGUAGES = 64, 16
#: Groups of bytes whose shares describe a page's make-up.
MAKE_UP = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"", b"#$%&*+/<=>@\\^_`{|}~-", b" \t\r", b"\n")


def content_view(text: str) -> np.ndarray:
    """Square roots of the shares of hashed n-grams, and the share of words equal to the one before."""
    words = text.split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words))
    grams = np.bincount(ngram_buckets(text) % CONTENT, minlength=CONTENT)
    return np.append(np.sqrt(grams / max(1, grams.sum())), again).astype(np.float32)


def page_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Hashed source and language, length and lines on log scales, and the shares of kinds of characters."""
    data = text.encode("utf-8", "surrogatepass")
    place = np.zeros(SOURCES + LANGUAGES, np.float32)
    place[crc32((source or "").encode()) % SOURCES] = 0.3
    place[SOURCES + crc32((lang or "").encode()) % LANGUAGES] = 0.3
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [found[list(group)].sum() / max(1, len(data)) for group in MAKE_UP]
    lines = found[10] + 1
    return np.concatenate([place, np.sqrt(shares), [np.log1p(len(data)) / 10, np.log1p(lines) / 5, np.log1p(len(data) / lines) / 10]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the two views and of the combination of their margins."""

    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def margins(self, rows: list[tuple[str, str | None, str | None]]) -> np.ndarray:
        """Both views' margins, a row for each ``(text, lang, source)``."""
        pairs = [(margin(content_view(t)[None], self.content)[0], margin(page_view(t, lang, source)[None], self.page)[0]) for t, lang, source in rows]
        return np.clip(np.array(pairs, np.float64).reshape(-1, 2), -20, 20)


def text_key(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def surest(docs: DataFrame, weights: list[np.ndarray], taken: list[set[bytes]], most: int) -> DataFrame:
    """``view, value, text_key, features``: the ``most`` distinct texts of either class that each view is surest of.

    ``view`` is the one that judges, and ``features`` are what the other sees. Texts in ``taken``, a set for
    each view that learns, are passed over. Each task keeps its own best, so little is shuffled.
    """
    small_batches()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], dict] = {(view, value): {} for view in (0, 1) for value in (0, 1)}
        worst = dict.fromkeys(best, -SURE)

        def shorten(kind: tuple[int, int]) -> None:
            order = sorted(best[kind].items(), key=lambda x: (x[1][0], x[0]))[:most]
            best[kind] = dict(order)
            if len(order) == most:
                worst[kind] = order[-1][1][0]

        for batch in batches:
            about = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for texts in text_slices(batch.column("text")):
                for text in texts:
                    views, key = (content_view(text), page_view(text, *next(about))), None
                    for view in (0, 1):
                        found = float(margin(views[view][None], weights[view])[0])
                        kind, rank = (view, int(found > 0)), -abs(found)
                        if rank > worst[kind]:
                            continue
                        key = key or text_key(text)
                        row = (rank, views[1 - view].tobytes())
                        if key not in taken[1 - view] and row < best[kind].get(key, (0.0,)):
                            best[kind][key] = row
                            if len(best[kind]) >= 4 * most:
                                shorten(kind)
        for kind in best:
            shorten(kind)
        rows = [(*kind, key, *row) for kind, found in best.items() for key, row in found.items()]
        names = ["view", "value", "text_key", "rank", "features"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(zip(names, (pa.int32(), pa.int32(), pa.binary(), pa.float64(), pa.binary()))))

    found = docs.select("text", "lang", "source").mapInArrow(find, "view int, value int, text_key binary, rank double, features binary")
    texts = materialised(found.groupBy("view", "value", "text_key").agg(F.min(F.struct("rank", "features")).alias("best")))
    parts = [texts.where((F.col("view") == view) & (F.col("value") == value)).orderBy("best.rank", "text_key").limit(most) for view in (0, 1) for value in (0, 1)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).select("view", "value", "text_key", "best.features")


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000, rounds: int = 5, exchanged: int = 100) -> QualityModel:
    """Co-train on at most ``per_class`` labelled documents of each class and on all others outside the held-out fold.

    A quarter of the labelled rows only calibrates. In each of ``rounds``, each view judges all the other
    documents and hands over the ``exchanged`` distinct texts of either class that it is surest of. Without
    labels of both kinds every document scores 0.5.
    """
    known = labelled_sample(docs.select("doc_id", "text", "lang", "source"), labels, "quality", per_class)
    rows, values = [(r["text"] or "", r["lang"], r["source"]) for r in known], np.array([r["label"] for r in known], np.int64)
    held = np.arange(len(rows)) % 4 == 3
    weights = [np.zeros(len(content_view("")) + 1), np.zeros(len(page_view("", None, None)) + 1)]
    if len(set(values[~held].tolist())) < 2:
        return QualityModel(*weights, np.zeros(3))
    free = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    learning = [row for row, h in zip(rows, held) if not h]
    seen = [[content_view(r[0]) for r in learning], [page_view(*r) for r in learning]]
    taught = [values[~held].tolist(), values[~held].tolist()]
    taken = [{text_key(r[0]) for r in rows} for _ in seen]
    for last in [False] * rounds + [True]:
        weights = [fit_logistic(np.stack(x), np.array(y)) for x, y in zip(seen, taught)]
        handed = [] if last else surest(free, weights, taken, exchanged).collect()
        if not handed:
            break
        for r in sorted(handed, key=lambda r: (r["view"], r["value"], bytes(r["text_key"]))):
            learner = 1 - r["view"]
            seen[learner].append(np.frombuffer(r["features"], np.float32))
            taught[learner].append(r["value"])
            taken[learner].add(bytes(r["text_key"]))
    model = QualityModel(*weights, np.zeros(3))
    calibrating = [r for r, h in zip(rows, held) if h]
    return QualityModel(*weights, fit_logistic(model.margins(calibrating), values[held], steps=2000))


def quality(text: Column, lang: Column, source: Column, model: QualityModel) -> Column:
    """A struct of ``score`` (probability of good quality) and the two views' own probabilities; null texts count as empty."""

    small_batches()

    @arrow_udf("struct<score:double,content_score:double,page_score:double>")
    def judge(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        about = zip(langs.to_pylist(), sources.to_pylist())
        margins = np.concatenate([model.margins([(t, *next(about)) for t in part]) for part in text_slices(texts)])
        scores = [sigmoid(margin(margins, model.combined)), sigmoid(margins[:, 0]), sigmoid(margins[:, 1])]
        return pa.StructArray.from_arrays([pa.array(s, pa.float64()) for s in scores], names=["score", "content_score", "page_score"])

    return judge(text, lang, source)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.25) -> DataFrame:
    """``doc_id, held_out, score, content_score, page_score, kept`` for every row of ``docs``.

    ``kept`` means a score of at least ``threshold``. Null texts, languages and sources count as empty;
    repeated rows score alike; without labels of both kinds every score is 0.5 and all are kept.
    """
    judged = quality(F.col("text"), F.col("lang"), F.col("source"), train(docs, labels))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), judged.alias("judged")).select("doc_id", "held_out", "judged.*")
    return found.withColumn("kept", F.col("score") >= threshold)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.25) -> DataFrame:
    """The rows of ``docs`` that reach ``threshold``, with all their columns."""
    return docs.where(quality(docs["text"], docs["lang"], docs["source"], train(docs, labels))["score"] >= threshold)

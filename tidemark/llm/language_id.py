"""Language identification of whole texts, span by span.

A word's script leaves only the languages that were seen to use it. Each candidate scores the word by its
letter triples, with frequencies learned from labelled documents. A Viterbi pass over the words then
finds the best sequence of languages, where every switch costs a penalty, so a foreign word does not
break a span but a foreign sentence does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import held_out, join_ids, text_function

BUCKETS = 1 << 15
#: First code points of script ranges, each up to the next; 0 takes in what belongs to no script of its own.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic", 0x0780: "other",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "other", 0x0B80: "Tamil", 0x0C00: "other", 0x0E00: "Thai", 0x0E80: "other",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other",
    0x2C60: "Latin", 0x2C80: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other", 0xA720: "Latin", 0xA800: "other",
    0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB07: "other", 0x20000: "Han", 0x32000: "other",
}
STARTS = np.array(list(SCRIPTS), np.uint32)
NAMES = sorted(set(SCRIPTS.values()))
NUMBERS = np.array([NAMES.index(name) for name in SCRIPTS.values()])
#: A language uses a script if so large a share of its letters belong to it.
SCRIPT_SHARE = 0.01


def folding() -> tuple[np.ndarray, np.ndarray]:
    """For code points below 65536: whether they are letters, and their lower case if it is one character."""
    chars = [chr(c) for c in range(1 << 16)]
    lower = [c.lower() for c in chars]
    return np.array([c.isalpha() for c in chars]), np.array([ord(x if len(x) == 1 else c) for c, x in zip(chars, lower)], np.uint32)


def words_of(texts: list[str], tables: tuple[np.ndarray, np.ndarray]):
    """All code points, with a line break around each text; starts and ends of words, runs of letters; the text number of each."""
    is_letter, lower = tables
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(codes, 0xFFFF)
    letter = is_letter[low]
    rare = np.flatnonzero(codes > 0xFFFF)
    letter[rare] = [chr(c).isalpha() for c in codes[rare].tolist()]
    folded = np.where(codes > 0xFFFF, codes, lower[low])
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return folded, letter, starts, ends, np.searchsorted(begins, starts, side="right") - 1, begins


def triple_buckets(codes: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """The bucket of each letter with its neighbours; whatever is no letter counts as the same word end."""
    c = np.where(letter, codes, 0).astype(np.uint32)
    mixed = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int64)


#: Words whose letters are scored at a time, so that a very long text needs little memory besides one score a word and language.
SCORED_WORDS = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of name, log-odds of each bucket (rows) by language, and which scripts each language uses."""

    names: tuple[str, ...]
    odds: np.ndarray
    uses: np.ndarray
    switch: float = 12.0

    def label(self, texts: list[str], tables: tuple[np.ndarray, np.ndarray]):
        """The language number of each word, with the words' starts, ends, text numbers and the texts' begins."""
        codes, letter, starts, ends, owner, begins = words_of(texts, tables)
        if not len(starts):
            return starts, starts, ends, owner, begins
        bucket = triple_buckets(codes, letter)
        inside = letter[1:-1]
        scores = np.empty((len(starts), len(self.names)))
        for at in range(0, len(starts), SCORED_WORDS):
            words = slice(at, at + SCORED_WORDS)
            low, high = starts[words][0] - 1, ends[words][-1] - 1
            sums = np.cumsum(self.odds[bucket[low:high]] * inside[low:high, None], axis=0, dtype=np.float64)
            before = np.vstack([np.zeros(len(self.names)), sums])
            scores[words] = before[ends[words] - 1 - low] - before[starts[words] - 1 - low]
        fits = self.uses[:, NUMBERS[np.searchsorted(STARTS, codes[starts], side="right") - 1]].T
        scores = np.where(fits | ~fits.any(axis=1)[:, None], scores, scores - 1000)
        return best_path(scores, owner, self.switch), starts, ends, owner, begins


def best_path(scores: np.ndarray, owner: np.ndarray, switch: float) -> np.ndarray:
    """The best state of each word, where a change of state between words of one text costs ``switch``.

    Of equally good states the first wins, and a text stays in its state rather than change at equal cost.
    The pass goes from word to word for all texts at once, so its steps are those of the longest text.
    """
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    lengths = np.diff(firsts, append=len(owner))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")  # texts with so many words
    came = np.empty(scores.shape, np.min_scalar_type(scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=came.dtype)
    total = scores[firsts]
    last = np.empty(len(firsts), np.int64)
    for step in range(1, lengths[0] + 1):
        n = active[step] if step < lengths[0] else 0
        last[n : len(total)] = total[n:].argmax(axis=1)
        total = total[:n]
        if n:
            best = total.argmax(axis=1)
            jump = total[np.arange(n), best][:, None] - switch
            at = firsts[:n] + step
            came[at] = np.where(total >= jump, own, best[:, None])
            total = np.maximum(total, jump) + scores[at]
    path = np.empty(len(owner), np.int64)
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        at = firsts[:n] + step
        path[at] = last[:n]
        last[:n] = came[at, last[:n]] if step else 0
    return path


def language_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language label outside the held-out fold, chosen by a hash of the id."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n_rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return join_ids(known, sizes, "lang").where(place * F.col("n_rows") < per_language).select("lang", "text")


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn letter triples and scripts of every language label from about ``per_language`` documents of each."""

    def count(batches):
        tables = folding()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes, letter, *_ = words_of([text], tables)
                found = np.bincount(triple_buckets(codes, letter)[letter[1:-1]], minlength=BUCKETS)
                script = np.bincount(NUMBERS[np.searchsorted(STARTS, codes[letter], side="right") - 1], minlength=len(NAMES))
                both = np.concatenate([found, script])
                seen = np.flatnonzero(both)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(both[seen])], names=["lang", "bucket", "n"])

    counted = language_sample(docs, per_language).mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    names = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((BUCKETS + len(NAMES), len(names)))
    counts[found["bucket"].to_numpy(np.int64), np.searchsorted(names, found["lang"])] = found["n"]
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    odds = np.log(triples / triples.sum(axis=0)) if names else triples
    odds = odds - odds.mean(axis=1, keepdims=True) if names else odds
    return LanguageModel(names, odds.astype(np.float32), (scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))).T)


def languages(text: Column, model: LanguageModel) -> Column:
    """The main language of each text (``lang_pred``), its share of the letters (``score``), and the spans of one language each.

    Spans hold code point positions, end exclusive. ``und`` with score 0 and no span stands for a text
    without a letter.
    """

    def start():
        tables = folding()
        names = np.array([*model.names, "und"], object)
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

        def label(texts: list[str]) -> pa.Array:
            n = len(model.names)
            path, starts, ends, owner, begins = model.label(texts, tables) if n else (np.zeros(0, int),) * 4 + (np.zeros(1, int),)
            letters = np.bincount(owner * max(n, 1) + path, ends - starts, len(texts) * max(n, 1)).reshape(len(texts), max(n, 1))
            total = letters.sum(axis=1)
            main = np.where(total > 0, letters.argmax(axis=1), n)
            score = np.where(total > 0, letters.max(axis=1, initial=0) / np.maximum(total, 1), 0.0)
            new = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            final = np.append(new[1:], len(path))[: len(new)] - 1
            shift = begins[owner[new]]
            spans = pa.StructArray.from_arrays([pa.array(starts[new] - shift, pa.int32()), pa.array(ends[final] - shift, pa.int32()), pa.array(names[path[new]], pa.string())], fields=list(kind))
            offsets = np.searchsorted(owner[new], np.arange(len(texts) + 1))
            found = [pa.array(names[main], pa.string()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)]
            return pa.StructArray.from_arrays(found, names=["lang_pred", "score", "spans"])

        return label

    return text_function("struct<lang_pred:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>", start)(text)


def language_predictions(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, spans`` for every row of ``docs``, learned from its own labels.

    Only texts are judged. Null texts and texts without a letter give ``und``; so does everything if no
    row has a label. Letters in a script of no known language are judged by all languages alike. Copies
    get equal results; an empty table gives an empty result.
    """
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), languages(F.col("text"), train(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.*")

"""Quality rules: fixed limits on a text's form, and likeness to trusted text.

The learned rule compares two multinomials over hashed character n-grams: one counted over the
trusted documents, one over the whole corpus. The log-likelihood ratio of a text, divided by its
number of n-grams, tells how much more it resembles the trusted part than the corpus at large. Every
document is held against the same fixed threshold, so a rerun keeps the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_ids, struct_array, text_function, text_slices

BUCKETS = 1 << 14
#: Odd multipliers that mix the four bytes of an n-gram into a bucket.
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of each run of four UTF-8 bytes; shorter texts are padded with blanks, blank ones have none."""
    data = text.encode("utf-8", "surrogatepass")
    if not data.strip():
        return np.zeros(0, np.int64)
    codes = np.frombuffer(data.ljust(4), np.uint8).astype(np.uint32)
    mixed = sum(codes[i : len(codes) - 3 + i] * np.uint32(m) for i, m in enumerate(MIX))
    return (mixed >> np.uint32(18)).astype(np.int64)


def ngram_counts(docs: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each bucket over the documents whose id is in ``trusted``, and over all documents.

    Each task adds up its own texts, so the shuffle holds at most BUCKETS rows a task.
    """
    marked = join_ids(docs.select("doc_id", "text"), trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            marks = iter(batch.column("trusted").to_pylist())
            for texts in text_slices(batch.column("text")):
                for text in texts:
                    found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                    totals[1] += found
                    if next(marks):
                        totals[0] += found
        seen = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], names=["bucket", "n_trusted", "n_all"])

    summed = marked.select("text", "trusted").mapInArrow(count, "bucket long, n_trusted long, n_all long").groupBy("bucket").agg(F.sum("n_trusted"), F.sum("n_all"))
    counts = np.zeros((2, BUCKETS))
    for bucket, n_trusted, n_all in summed.collect():
        counts[:, bucket] = n_trusted, n_all
    return counts[0], counts[1]


def log_ratios(n_trusted: np.ndarray, n_all: np.ndarray) -> np.ndarray:
    """log(P(bucket | trusted) / P(bucket | corpus)), smoothed by one corpus-like n-gram for each bucket; 0 without trusted text."""
    if not n_trusted.sum():
        return np.zeros(BUCKETS, np.float32)
    corpus = (n_all + 1) / (n_all + 1).sum()
    trusted = (n_trusted + BUCKETS * corpus) / (n_trusted.sum() + BUCKETS)
    return np.log(trusted / corpus).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    number = np.fromiter((seen.setdefault(w, len(seen)) for w in windows), np.int64, len(windows))
    again = np.bincount(number)[number] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def form_counts(text: str) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text; words end at ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, BLANKS))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text: Column, ratios: np.ndarray) -> Column:
    """A struct of the form counts and ``likeness``, the mean log ratio over the text's n-grams (0 for a blank text)."""

    def start():
        def measure(texts: list[str]) -> pa.Array:
            rows = np.array([form_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            likeness = [float(ratios[b].mean()) if len(b := ngram_buckets(t)) else 0.0 for t in texts]
            return struct_array(**{name: pa.array(rows[:, i]) for i, name in enumerate(COUNTS)}, likeness=pa.array(likeness, pa.float64()))

        return measure

    return text_function(f"struct<{','.join(f'{c}:long' for c in COUNTS)},likeness:double>", start)(text)


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = -0.25, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Form counts, likeness to the trusted documents and the verdict for every row of ``docs``.

    ``base_failed`` marks texts of under ``min_words`` words or with over ``max_repeated`` of their
    words in repeated three-word windows. ``kept`` needs that to be false and ``likeness`` to reach
    ``threshold``. A null text counts as empty and fails; copies get equal results; without trusted
    documents every likeness is 0; an empty table gives an empty result.
    """
    ratios = log_ratios(*ngram_counts(docs, trusted))
    found = docs.select("doc_id", measures(F.col("text"), ratios).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "likeness")

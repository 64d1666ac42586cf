"""Groups the spelling variants of a corpus: rare words one letter away from a much more frequent one.

Two words one edit apart agree in the first or in the last half of the shorter one's letters, so words are
dealt into groups by length and half. Each group has a bit-sliced index: for every position and letter the
set of words that have it there, as one long bit string. A word finds all its neighbours at once by going
through its letters. It narrows the set of words without an error so far, and with the index shifted by
one position the sets of words with one replaced, missing or added letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialised, small_batches, text_pieces, text_slices

#: Latin letters of the first two Unicode blocks, with the two signs between them.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
RUN, BREAK = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
#: Distinct words that one task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Words of a group that one index holds; fuller groups are dealt out as pairs of blocks.
BLOCK_WORDS = 16_384


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for texts in text_slices(batch.column(0)):
            for text in texts:
                for piece in text_pieces(text, BREAK):
                    counts.update(RUN.findall(piece.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
    yield counted()


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word, n`` for the letter runs of all texts, A-Z in lower case, of at least ``shortest`` letters and ``least`` occurrences."""
    small_batches()
    parts = docs.select("text").mapInArrow(count_words, "word string, n long").where(F.length("word") >= shortest)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class PositionIndex:
    """The words of one group in order of preference, as sets of bits: bit i stands for ``words[i]``."""

    def __init__(self, words: list[str]):
        self.words = words
        self.everything = (1 << len(words)) - 1
        self.at: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.length: defaultdict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            bit = 1 << i
            self.length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def near(self, word: str, half: int) -> tuple[int, int, int]:
        """Words one edit away from ``word``, as long as it and longer; shorter ones; and those that begin with its first ``half`` letters."""
        at = self.at.get
        exact = longer = begin = self.everything
        same = shorter = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            same = same & here | exact & ~here
            shorter = shorter & at((i - 1, letter), 0) | exact
            exact &= here
            longer = longer & at((i + 1, letter), 0) | exact
            if i + 1 == half:
                begin = exact
        size = len(word)
        return same & self.length[size] | longer & self.length[size + 1], shorter & self.length[size - 1], begin


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted ``(place, shorter, suffix, pair, later, n, word)`` rows, each word's neighbours in its group: how many, and the first of them."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple] = []

    def answer() -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n_near", "form_n", "form"])

    for (_, size, suffix, pair), group in groupby(rows, key=lambda row: row[:4]):
        members = list(group)
        if len(members) == 1:
            continue
        index = PositionIndex([row[-1] for row in members])
        later = sum(1 << i for i, row in enumerate(members) if row[4]) if pair else 0
        for _, _, _, _, is_later, _, word in members:
            same_or_longer, shorter, begin = index.near(word, size // 2)
            near = same_or_longer if len(word) == size else shorter
            if suffix:  # the group by first letters has the others
                near &= ~begin
            if pair:  # each block also has a group of its own
                near &= ~later if is_later else later
            if near:
                first = members[(near & -near).bit_length() - 1]
                found.append((word, near.bit_count(), first[5], first[6]))
        if len(found) > COUNTED_WORDS:
            yield answer()
            found.clear()
    yield answer()


def dealt(words: DataFrame) -> DataFrame:
    """Each word in its groups: for either half, with words as long as it or longer, and as long or shorter."""
    size = F.length("word")
    groups = F.array(*(F.struct((size - less).alias("size"), F.lit(suffix).alias("suffix")) for less in (0, 1) for suffix in (False, True)))
    keyed = words.select("word", "n", F.inline(groups)).where("size > 0")
    half = (F.col("size") / 2).cast("int")
    part = F.when(F.col("suffix"), F.substring("word", size - half + 1, half)).otherwise(F.substring("word", F.lit(1), half))
    keyed = keyed.withColumn("part", part)
    full = keyed.groupBy("size", "suffix", "part").count().where(F.col("count") > BLOCK_WORDS)
    full = full.select("size", "suffix", "part", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks"))
    keyed = keyed.join(full, ["size", "suffix", "part"], "left")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")

    def beside(other: Column) -> Column:
        low, high = F.least(own, other), F.greatest(own, other)
        return F.struct(F.concat_ws(" ", "part", low, high).alias("place"), (low != high).alias("pair"), (own > other).alias("later"))

    alone = F.array(F.struct(F.col("part").alias("place"), F.lit(False).alias("pair"), F.lit(False).alias("later")))
    places = F.when(F.col("blocks").isNull(), alone).otherwise(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), beside))
    return keyed.select("size", "suffix", "n", "word", F.inline(places)).select("place", "size", "suffix", "pair", "later", "n", "word")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of ``word, form`` links. Every round doubles the steps taken."""
    roots = materialised(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialised(roots.join(onward, "root", "left"))
        if ahead.where("next IS NOT NULL").isEmpty():
            return roots
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent enough word of the texts.

    Words are runs of Latin letters with A-Z in lower case, of at least ``shortest`` letters and ``least``
    occurrences (``n``). Words are near if one inserted, deleted or replaced letter turns one into the
    other; ``n_near`` counts them. ``form`` is the most frequent near word, of equally frequent ones the
    first in code-point order, if it occurs ``ratio`` times as often as the word itself; else it is null, as is
    its count ``form_n``. ``root`` follows forms to the last one and is the word itself if it has none.
    Null and empty texts have no words; repeated documents count each time; an empty table gives no rows.
    """
    words = materialised(word_counts(docs, shortest, least))
    placed = dealt(words)
    order = ["place", "size", "suffix", "pair", F.col("n").desc(), "word"]
    near = placed.repartition("place", "size", "suffix").sortWithinPartitions(*order).mapInArrow(near_words, "word string, n_near long, form_n long, form string")
    best = F.struct((-F.col("form_n")).alias("fewer"), "form")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
    has_form = -F.col("best.fewer") >= ratio * F.col("n")
    formed = materialised(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.fewer")).alias("form_n"),
        )
    )
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Benchmark decontamination: training passages that give away test items.

Test items form an inverted index with BM25 weights, whose word statistics cover all items. Every passage of
every document queries it, and all items above a threshold are retrieved by block-max WAND. The largest weight a
word has anywhere bounds what it can add: words that cannot reach the threshold together need not be looked up at
first, and any item above it holds one of the others. Those lead to blocks of items. The largest weights within a
block bound what a passage can score there, so only the few blocks left are scored exactly. A hit counts once both
the item's question and its answer overlap with the passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialised, text_function

#: Items in one index, which travels to the executors (under 1 kB each); larger sets take several passes with equal results.
INDEX_ITEMS = 100_000
#: Postings or word and block pairs that are looked at in one step.
STEP = 2_000_000
BLOCK_ITEMS = 32
SATURATION, LENGTH_EFFECT = 1.2, 0.75
WORD = re.compile(r"\w+")
SHINGLE = 3


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list) -> set[tuple]:
    """All runs of SHINGLE words; a shorter list is one run."""
    return set(zip(*(words[i:] for i in range(SHINGLE)))) if len(words) >= SHINGLE else {tuple(words)} - {()}


@dataclass(frozen=True)
class Statistics:
    """What the weights of all items have in common, whichever index they are in."""

    items: int
    mean: float  # words of an item
    span: int  # words of the longest item
    holders: dict[str, int]  # items that hold a word


@dataclass(frozen=True)
class ItemIndex:
    """Postings in order of word and item, each weight being its share of the item's score against itself.

    The postings of one word in one block of items form a run.
    """

    vocabulary: dict[str, int]
    first: np.ndarray  # of each word's postings
    items: np.ndarray
    weights: np.ndarray
    blocks: int
    runs: np.ndarray  # word and block of each run in one number, in order
    run_first: np.ndarray  # of each run's postings
    run_most: np.ndarray  # the largest weight in each run
    word_most: np.ndarray  # the largest weight of each word
    names: list[str]
    words: list[tuple[np.ndarray, np.ndarray]]  # of question and answer
    span: int


def statistics(items: list[tuple[str, str, str]]) -> Statistics:
    split = [words_of(q) + words_of(a) for _, q, a in items]
    split = [words for words in split if words]
    total = sum(map(len, split))
    return Statistics(len(split), total / max(1, len(split)), max(map(len, split), default=1), Counter(w for words in split for w in set(words)))


def build_index(items: list[tuple[str, str, str]], shared: Statistics | None = None) -> ItemIndex:
    """Index ``(name, question, answer)`` items; those without a word are left out. ``shared`` covers further items, if there are any."""
    shared = shared or statistics(items)
    split = [(name, words_of(question), words_of(answer)) for name, question, answer in items]
    split = sorted((x for x in split if x[1] or x[2]), key=lambda x: len(x[1]) + len(x[2]))
    vocabulary = {word: i for i, word in enumerate(sorted({w for _, q, a in split for w in q + a}))}
    postings = []
    for item, (_, question, answer) in enumerate(split):
        count = Counter(question + answer)
        norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * count.total() / shared.mean)
        rarity = {w: np.log1p((shared.items - shared.holders[w] + 0.5) / (shared.holders[w] + 0.5)) for w in count}
        score = {w: rarity[w] * n * (SATURATION + 1) / (n + norm) for w, n in count.items()}
        whole = sum(score.values())
        postings += [(vocabulary[w], item, s / whole) for w, s in score.items()]
    postings.sort()
    word, item, weight = (np.array(x, t) for x, t in zip(zip(*postings) if postings else ((), (), ()), (np.int64, np.int64, np.float64)))
    blocks = max(1, -(-len(split) // BLOCK_ITEMS))
    runs, run_first = np.unique(word * blocks + item // BLOCK_ITEMS, return_index=True)
    first = np.searchsorted(word, np.arange(len(vocabulary) + 1))
    run_most, word_most = (np.maximum.reduceat(weight, at) if len(at) else weight for at in (run_first, first[:-1]))
    numbered = [tuple(np.array([vocabulary[w] for w in part], np.int32) for part in x[1:]) for x in split]
    return ItemIndex(vocabulary, first, item, weight, blocks, runs, np.append(run_first, len(word)), run_most, word_most, [x[0] for x in split], numbered, shared.span)


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``sizes`` of them, in one array."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def steps_of(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbouring elements whose sizes add up to about STEP."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STEP, side="right")))
        yield slice(start, stop)
        start = stop


def retrieve(index: ItemIndex, passage: np.ndarray, word: np.ndarray, n_passages: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages and items with a score of at least ``least``, and the score.

    ``passage`` and ``word`` pair every passage with its distinct known words.
    """
    edge = least - 1e-9
    order = np.lexsort((index.word_most[word], passage))
    passage, word = passage[order], word[order]
    most = index.word_most[word]
    begin = np.searchsorted(passage, np.arange(n_passages + 1))
    sums = np.append(0, np.cumsum(most))
    leading = sums[1:] - sums[begin[passage]] >= edge  # words with smaller weights don't reach the edge without these
    others = np.bincount(passage[~leading], most[~leading], n_passages)
    leading_passage, leading_word = passage[leading], word[leading]
    run_of = np.searchsorted(index.runs, np.arange(len(index.vocabulary) + 1) * index.blocks)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    # Passages stay whole within a step.
    leading_begin = np.searchsorted(leading_passage, np.arange(n_passages + 1))
    run_counts = run_of[leading_word + 1] - run_of[leading_word]
    run_sums = np.append(0, np.cumsum(run_counts))
    for part in steps_of(np.diff(run_sums[leading_begin])):
        inside = slice(leading_begin[part.start], leading_begin[part.stop])
        run = ranges(run_of[leading_word[inside]], run_counts[inside])
        place = np.repeat(leading_passage[inside], run_counts[inside]) * index.blocks + index.runs[run] % index.blocks
        place, which = np.unique(place, return_inverse=True)
        place = place[np.bincount(which, index.run_most[run], len(place)) + others[place // index.blocks] >= edge]
        word_counts = np.diff(begin)[place // index.blocks]
        for some in steps_of(word_counts):
            found.append(score_blocks(index, word, begin, place[some], word_counts[some], edge))
    return tuple(np.concatenate(x) for x in zip(*found))


def score_blocks(index: ItemIndex, word: np.ndarray, begin: np.ndarray, place: np.ndarray, word_counts: np.ndarray, edge: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages and items above the edge within the given places, each a passage and block in one number."""
    number = np.repeat(np.arange(len(place)), word_counts)
    wanted = word[ranges(begin[place // index.blocks], word_counts)] * index.blocks + place[number] % index.blocks
    run = np.minimum(np.searchsorted(index.runs, wanted), len(index.runs) - 1)
    held = index.runs[run] == wanted
    number, run = number[held], run[held]
    near = (np.bincount(number, index.run_most[run], len(place)) >= edge)[number]
    number, run = number[near], run[near]
    sizes = index.run_first[run + 1] - index.run_first[run]
    posting = ranges(index.run_first[run], sizes)
    pair, which = np.unique(np.repeat(number, sizes) * BLOCK_ITEMS + index.items[posting] % BLOCK_ITEMS, return_inverse=True)
    score = np.bincount(which, index.weights[posting], len(pair))
    pair, score = pair[score >= edge], score[score >= edge]
    at = place[pair // BLOCK_ITEMS]
    return at // index.blocks, at % index.blocks * BLOCK_ITEMS + pair % BLOCK_ITEMS, score


def search(index: ItemIndex, texts: list[str], least: float, overlap: float) -> list[list[tuple]]:
    """For each text, ``(name, score, question_overlap, answer_overlap, passage)`` of each item it gives away.

    Passages are twice as long as the longest item and begin every item length, so that each copy of an
    item lies within one. ``passage`` is the number of the word it begins with.
    """
    hits: list[dict[int, tuple]] = [{} for _ in texts]
    if not index.names:
        return [[] for _ in texts]
    words = [words_of(t) for t in texts]
    numbers = known = np.fromiter((index.vocabulary.get(w, -1) for ws in words for w in ws), np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    begin = np.cumsum(lengths) - lengths
    steps = np.maximum(1, -(-lengths // index.span))
    first = np.cumsum(steps) - steps
    position = np.arange(len(known)) - np.repeat(begin, lengths)
    cell = np.repeat(first, lengths) + position // index.span
    cell, position, known = cell[known >= 0], position[known >= 0], known[known >= 0]
    back = position >= index.span  # a passage covers its own cell and the next
    pairs = np.unique(np.concatenate([cell, cell[back] - 1]) * (len(index.vocabulary) + 1) + np.concatenate([known, known[back]]))
    text_of = np.repeat(np.arange(len(texts)), steps)
    for passage, item, score in zip(*retrieve(index, pairs // (len(index.vocabulary) + 1), pairs % (len(index.vocabulary) + 1), int(steps.sum()), least)):
        text = int(text_of[passage])
        start = int(passage - first[text]) * index.span
        there = shingles(numbers[begin[text] :][: lengths[text]][start : start + 2 * index.span].tolist())
        parts = [shingles(part.tolist()) for part in index.words[item]]
        shares = [len(part & there) / len(part) if part else 1.0 for part in parts]
        if min(shares) >= overlap and score > hits[text].get(int(item), (0, 0))[1]:
            hits[text][int(item)] = (index.names[item], float(score), *shares, start)
    return [[hit[i] for i in sorted(hit)] for hit in hits]


HITS = "array<struct<item_id:string,score:double,question_overlap:double,answer_overlap:double,passage:int>>"


def leaks(text: Column, index: ItemIndex, least: float, overlap: float) -> Column:
    """The items that each text gives away; none for null and empty texts."""
    kinds = [("item_id", pa.string()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()), ("passage", pa.int32())]

    def start():
        names = [k for k, _ in kinds]
        return lambda texts: pa.array([[dict(zip(names, hit)) for hit in found] for found in search(index, texts, least, overlap)], pa.list_(pa.struct(kinds)))

    return text_function(HITS, start)(text)


def word_lists(text: Column) -> Column:
    return text_function("array<string>", lambda: lambda texts: pa.array([words_of(t) for t in texts], pa.list_(pa.string())))(text)


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of about INDEX_ITEMS test items each, dealt by a hash; their word statistics cover all items.

    ``benchmark`` has ``item_id`` with ``question`` and ``answer``, or with one ``text``, of which the
    first half of the words asks and the rest answers.
    """
    name = F.col("item_id").cast("string").alias("name")
    if "question" in benchmark.columns:
        items = benchmark.select(name, word_lists(F.col("question")).alias("question"), word_lists(F.col("answer")).alias("answer"))
    else:
        split = benchmark.select(name, word_lists(F.col("text")).alias("words"))
        half = (F.size("words") / 2).cast("int")
        items = split.select("name", F.slice("words", F.lit(1), half).alias("question"), F.slice("words", half + 1, F.size("words")).alias("answer"))
    words = F.concat("question", "answer")
    items = materialised(items.distinct().where(F.size(words) > 0))
    count, mean, span = items.agg(F.count("*"), F.avg(F.size(words)), F.max(F.size(words))).first()
    indexes = -(-count // INDEX_ITEMS)
    holders = materialised(items.select("name", F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("*").alias("items")))
    for number in range(indexes):
        own = items.where(F.pmod(F.xxhash64("name", "question", "answer"), F.lit(indexes)) == number)
        used = own.select(F.explode(words).alias("word")).distinct()
        shared = Statistics(count, mean, span, dict(holders.join(used, "word").select("word", "items").toLocalIterator()))
        yield build_index([(r[0], " ".join(r[1]), " ".join(r[2])) for r in own.toLocalIterator()], shared)


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """One row for each document and test item that it gives away: ``doc_id, item_id, score, question_overlap, answer_overlap, passage``.

    ``score`` is the BM25 score over that of the item itself, at least ``least``; each overlap is the share
    of the question's or answer's word runs in the passage, at least ``overlap``. Null texts and items
    match nothing, repeated rows each give their rows, and empty tables give an empty result.
    """
    kind = benchmark.schema["item_id"].dataType
    result = None
    for index in item_indexes(benchmark):
        found = docs.select("doc_id", leaks(F.col("text"), index, least, overlap).alias("hits")).select("doc_id", F.inline("hits"))
        result = found if result is None else result.unionByName(found)
    if result is None:
        result = docs.select("doc_id", F.inline(F.array().cast(HITS)))
    return result.withColumn("item_id", F.col("item_id").cast(kind))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that give no test item away, with all their columns."""
    for index in item_indexes(benchmark):
        docs = docs.where(F.size(leaks(docs["text"], index, least, overlap)) == 0)
    return docs

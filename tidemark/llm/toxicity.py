"""Toxicity scores by a string-kernel support vector machine.

The kernel compares two words by the letter triples they share in order. Letters between them may be
skipped, up to two, each at a discount, so an insult with a foreign letter inserted or one left out stays
close to the original. Before that, accents, common digit substitutes and punctuation inside words are
folded away, and letters spaced apart are joined.

Labels belong to whole documents, but one or two words usually make a text toxic. Training therefore
begins with the few words that explain most toxic documents, fits the machine on Nyström features
(kernel values against landmark words), adds the harmless words that it mistakes and repeats.
The machine is linear in the triples, so it folds into one weight for each triple: scoring a text costs a
few table look-ups a letter, without a limit on its length.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import held_out, labelled_sample, text_function
from tidemark.llm.linear import fit_logistic, fit_svm, margin, sigmoid

LETTERS = 64
BLANK = 1
#: Digits that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Offsets of the second and third letter of a triple.
TRIPLES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
SKIP_DISCOUNT = 0.6
SHORTEST = 3
#: Texts that fitting takes apart at a time.
FITTED_TEXTS = 100
LONGEST = 64


def letter_table() -> np.ndarray:
    """The class of each code point below 65536: 0 to drop, BLANK between words, and 2 to 63 for letters."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isspace():
            table[code] = BLANK
        elif char.isalpha() or char in SUBSTITUTES:
            base = SUBSTITUTES.get(char) or unicodedata.normalize("NFKD", char.lower())[0]
            table[code] = 2 + ord(base) - ord("a") if "a" <= base <= "z" else 28 + ord(base) % (LETTERS - 28)
    return table


def folded(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all texts with one BLANK before, between and after words; where the blanks are; each word's text number."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths + 1)]).astype(np.int32)[: len(codes)]
    letters = table[np.minimum(codes, 0xFFFF)]
    kept = letters > 0
    letters, text = letters[kept], text[kept]
    kept = np.append((letters[1:] != BLANK) | (letters[:-1] != BLANK), True)  # the last of several blanks
    letters, text = letters[kept], text[kept]
    blanks = np.flatnonzero(letters == BLANK)
    single = np.diff(blanks) == 2
    if single.sum() >= 3:
        owner = text[np.minimum(blanks + 1, len(text) - 1)]
        both = single[:-1] & single[1:] & (owner[:-2] == owner[1:-1])  # around blank i + 1
        joins = both & (np.append(both[1:], False) | np.append(False, both[:-1]))
        kept = np.ones(len(letters), bool)
        kept[blanks[1:-1][joins]] = False
        letters, text = letters[kept], text[kept]
        blanks = np.flatnonzero(letters == BLANK)
    return letters, blanks, text[blanks[:-1] + 1]


def triples(letters: np.ndarray):
    """For each kind of triple: its number at each start, whether it stays within one word, and its discount."""
    wide = letters.astype(np.int32)
    words = np.cumsum(letters == BLANK, dtype=np.int32)
    for second, third in TRIPLES:
        n = max(0, len(wide) - third)
        number = (wide[:n] * LETTERS + wide[second : n + second]) * LETTERS + wide[third:]
        yield number, words[third - 1 : n + third - 1] == words[:n], SKIP_DISCOUNT ** (third - 2)


def self_similarity() -> np.ndarray:
    """The kernel of a word with itself by its length, if no triple repeats."""
    length = np.arange(LONGEST + 1)
    return np.maximum(1e-9, sum(np.maximum(0, length + 2 - third) * SKIP_DISCOUNT ** (2 * third - 4) for _, third in TRIPLES))


def word_margins(letters: np.ndarray, blanks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The kernel expansion ``weights`` at each word; words too short to judge get 0."""
    total = np.zeros(len(letters), np.float32)
    for number, inside, discount in triples(letters):
        total[: len(number)] += weights[number] * (inside * np.float32(discount))
    lengths = np.diff(blanks) - 1
    sums = np.add.reduceat(total, blanks[:-1]) if len(blanks) > 1 else total[:0]
    return np.where(lengths >= SHORTEST, sums / np.sqrt(self_similarity()[np.minimum(lengths, LONGEST)]), 0)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight a letter triple, the offset of a word's margin, and how the two worst words of a text make its score."""

    weights: np.ndarray
    offset: float
    document: np.ndarray

    def worst(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        """The margins of each text's worst two words; -2 where it has none."""
        letters, blanks, text = folded(texts, table)
        found = np.full((len(texts), 2), -2.0)
        if len(blanks) > 1:
            margins = word_margins(letters, blanks, self.weights) + self.offset
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            for place in (0, 1):
                most = np.maximum.reduceat(margins, starts)
                found[text[starts], place] = np.maximum(most, -2)
                at = np.flatnonzero(margins == np.repeat(most, np.diff(starts, append=len(text))))
                margins[at[np.diff(text[at], prepend=-1) > 0]] = -np.inf
        return np.minimum(found, 2)

    def scores(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        if not self.document.any():
            return np.zeros(len(texts))
        return sigmoid(margin(self.worst(texts, table), self.document))


def triple_entries(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sparse normalised triple profile of each word: word number, triple number, value."""
    blank = bytes([BLANK])
    letters = np.frombuffer(blank + blank.join(words) + blank, np.uint8)
    owner = np.cumsum(letters == BLANK) - 1
    scale = 1 / np.sqrt(self_similarity()[np.minimum([len(w) for w in words], LONGEST)])
    word, triple, value = [], [], []
    for number, inside, discount in triples(letters):
        word.append(owner[: len(number)][inside])
        triple.append(number[inside])
        value.append(discount * scale[word[-1]])
    return np.concatenate(word), np.concatenate(triple), np.concatenate(value)


def nystroem_svm(bad: list[bytes], clean: list[bytes], landmarks: int) -> tuple[np.ndarray, float]:
    """Triple weights and offset of a machine that tells ``bad`` from ``clean`` words, through kernel values against landmarks."""
    marks = bad[: landmarks // 2] + clean[: landmarks // 2]
    owner, triple, value = triple_entries(marks)
    used = np.unique(triple)
    place = np.full(LETTERS**3, len(used), np.int32)
    place[used] = np.arange(len(used))
    planes = np.zeros((len(marks), len(used) + 1), np.float32)
    np.add.at(planes, (owner, place[triple]), value)

    def kernel(words: list[bytes]) -> np.ndarray:
        owner, triple, value = triple_entries(words)
        known = place[triple] < len(used)
        owner, triple, value = owner[known], place[triple[known]], value[known]
        return np.stack([np.bincount(owner, plane[triple] * value, len(words)) for plane in planes], axis=1)

    size, vector = np.linalg.eigh(kernel(marks))
    root = vector[:, size > 1e-4] / np.sqrt(size[size > 1e-4])
    machine = fit_svm(kernel(bad + clean) @ root, np.repeat([1, 0], [len(bad), len(clean)]))
    weights = np.zeros(LETTERS**3, np.float32)
    weights[used] = ((root @ machine[:-1]) @ planes)[:-1]
    return weights, float(machine[-1])


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 400, rounds: int = 4, most_words: int = 8000) -> ToxicityModel:
    """Fit the machine on labelled texts; without both labels the model scores everything 0.

    ``landmarks`` is the number of Nyström features; ``most_words`` bounds the words of either kind that a
    round compares.
    """
    nothing = ToxicityModel(np.zeros(LETTERS**3, np.float32), 0.0, np.zeros(3))
    if len(set(toxic.tolist())) < 2:
        return nothing
    table = letter_table()
    documents: list[set[bytes]] = [set() for _ in texts]
    same: dict[bytes, bytes] = {}
    for first in range(0, len(texts), FITTED_TEXTS):
        letters, blanks, owner = folded(texts[first : first + FITTED_TEXTS], table)
        raw, ends = letters.tobytes(), blanks.tolist()
        for start, end, text in zip(ends, ends[1:], owner.tolist()):
            if end - start > SHORTEST:
                word = raw[start + 1 : end]
                documents[first + text].add(same.setdefault(word, word))
    found: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for words, label in zip(documents, toxic.tolist()):
        found[label].update(words)
    count = np.bincount(toxic, minlength=2)
    excess = {w: n / count[1] / ((found[0][w] + 0.5) / count[0]) for w, n in found[1].items()}
    suspects = {w for w, n in found[1].items() if n >= 3 and excess[w] >= 8}
    bad = explaining_words([sorted(words & suspects) for words, label in zip(documents, toxic.tolist()) if label])[:most_words]
    harmless = sorted((w for w in found[0] if excess.get(w, 0) < 4), key=lambda w: (zlib.crc32(w), w))
    if not bad or not harmless:
        return nothing
    clean = harmless[:most_words]
    del documents, same
    spelled = np.frombuffer(bytes([BLANK]) + bytes([BLANK]).join(harmless) + bytes([BLANK]), np.uint8)
    for _ in range(rounds):
        weights, offset = nystroem_svm(bad, clean, landmarks)
        margins = dict(zip(harmless, (word_margins(spelled, np.flatnonzero(spelled == BLANK), weights) + offset).tolist()))
        # Harmless words that look bad are the next round's first examples.
        hard = sorted((w for w in harmless if margins[w] > -0.9), key=lambda w: (-margins[w], w))[: most_words // 2]
        clean = list(dict.fromkeys(hard + clean))[:most_words]
    weights, offset = nystroem_svm(bad, clean, landmarks)
    model = ToxicityModel(weights, offset, np.zeros(3))
    worst = np.concatenate([model.worst(texts[i : i + FITTED_TEXTS], table) for i in range(0, len(texts), FITTED_TEXTS)])
    return ToxicityModel(weights, offset, fit_logistic(worst, toxic, steps=2000))


def explaining_words(documents: list[list[bytes]], each: int = 3, least: int = 3) -> list[bytes]:
    """The fewest words, roughly, of which every document that can has ``each``; words for under ``least`` more documents are left out.

    A word that toxic documents share by chance or as copies of each other explains none of them anew.
    """
    need = [each] * len(documents)
    holders: dict[bytes, list[int]] = {}
    for i, words in enumerate(documents):
        for word in words:
            holders.setdefault(word, []).append(i)
    heap = [(-len(places), word) for word, places in holders.items()]
    heapify(heap)
    chosen = []
    while heap and -heap[0][0] >= least:
        _, word = heappop(heap)
        gain = sum(need[i] > 0 for i in holders[word])
        if heap and gain < -heap[0][0]:
            heappush(heap, (-gain, word))
        elif gain >= least:
            chosen.append(word)
            for i in holders[word]:
                need[i] -= 1
    return chosen


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text from 0 to 1; null counts as empty."""

    def start():
        table = letter_table()
        return lambda texts: pa.array(model.scores(texts, table), pa.float64())

    return text_function("double", start)(text)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other documents of the training folds."""
    rows = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", per_class)
    return fit([r["text"] or "" for r in rows], np.array([r["label"] for r in rows], np.int64))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``predicted`` is 1 from ``threshold`` on. Only texts are scored. Null and empty texts score as a text
    without any suspicious word; copies score alike; without labels of both kinds all scores are 0.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

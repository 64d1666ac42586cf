"""Document fingerprints by winnowing, with Spark's own functions only.

Every run of ``run`` words has a rolling polynomial hash (modulo a prime). Of each window of ``window``
neighbouring runs the smallest hash is selected, the rightmost one of equal ones, together with its
position. Neighbouring windows mostly select the same one, so a fingerprint is much shorter than its text.
Still, two texts that share any ``run + window - 1`` words in a row share a selected hash, and its positions
tell where in either text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASE = 1_000_003
#: Characters of scripts without blanks between words: Thai, kana and ideographs. Each counts as a word.
UNSPACED = "\\u0E00-\\u0E7F\\u3040-\\u30FF\\u3400-\\u9FFF"
#: What lies between two words.
BETWEEN = f"[^\\p{{L}}\\p{{N}}]+|(?<=[{UNSPACED}])"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def winnowed(text: Column, run: int = 5, window: int = 8) -> Column:
    """The selected runs of words as an array of longs in order of position: the hash in the upper bits, the position below.

    Words are runs of letters and digits in lower case, counted from 0. A text with fewer than ``run`` words
    is one run; null, empty and wordless texts select nothing.
    """
    factors = [pow(BASE, run - 1 - j, PRIME) for j in range(run)]
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 33))

    def runs(hashes: Column) -> Column:
        first = F.slice(hashes, 1, F.greatest(F.size(hashes) - (run - 1), F.lit(1)))

        def packed(own: Column, i: Column) -> Column:
            terms = (F.coalesce(F.get(hashes, i + j), F.lit(0)) * factors[j] % PRIME for j in range(1, run))
            rolling = sum(terms, own * factors[0] % PRIME)
            # Turned round, so that the smallest number is the rightmost of equal hashes.
            return F.shiftleft(rolling % PRIME, 31) + (PRIME - i)

        return F.transform(first, packed)

    def smallest(runs: Column) -> Column:
        first = F.slice(runs, 1, F.greatest(F.size(runs) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(first, lambda own, i: F.least(own, *(F.get(runs, i + j) for j in range(1, window)))))

    selected = with_value(with_value(hashes, runs), smallest)
    return F.transform(selected, lambda run: F.shiftleft(F.shiftright(run, 31), 31) + (PRIME - run.bitwiseAND(F.lit(PRIME))))


def hashes_of(winnowed: Column) -> Column:
    return F.transform(winnowed, lambda run: F.shiftright(run, 31))


def positions_of(winnowed: Column) -> Column:
    return F.transform(winnowed, lambda run: run.bitwiseAND(F.lit(PRIME)).cast("int"))


def as_text(winnowed: Column) -> Column:
    """The selected hashes in order, eight hexadecimal digits each."""
    return F.array_join(F.transform(winnowed, lambda run: F.lower(F.lpad(F.hex(F.shiftright(run, 31)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The distinct hashes that two fingerprints share over all they have, from 0 to 1; two empty ones are alike."""
    both = F.size(F.array_union(hashes_of(a), hashes_of(b)))
    shared = F.size(F.array_intersect(hashes_of(a), hashes_of(b)))
    return F.when(both == 0, F.lit(1.0)).otherwise(shared / both)


def fingerprints(docs: DataFrame, run: int = 5, window: int = 8) -> DataFrame:
    """``doc_id, fingerprint, positions`` for every row of ``docs``, repeated rows and null ids included.

    ``fingerprint`` is text of eight hexadecimal digits for each selected run of words, ``positions`` the number of each
    run's first word. Equal texts have equal fingerprints; null, empty and wordless texts have empty ones.
    """
    selected = docs.select("doc_id", winnowed(F.col("text"), run, window).alias("selected"))
    return selected.select("doc_id", as_text(F.col("selected")).alias("fingerprint"), positions_of(F.col("selected")).alias("positions"))

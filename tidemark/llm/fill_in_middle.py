"""Fill-in-the-middle training examples: texts cut in three, with the middle moved to the end.

Cuts fall between units (runs of Latin letters, or single other characters), so each text's units must be
counted and the chosen ones located. A rolling hash over 16 characters cuts texts into chunks by content, so
that passages which many texts share fall into equal chunks. Of each chunk a task remembers how many units it has
and whether it begins and ends inside a run of letters. The chunk's own text is the key, which makes sure of equal
content. Sums over these summaries count a text's units and show which chunk holds a cut; only that chunk
is taken apart again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.common import small_batches, struct_array, text_slices

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where these bits of the rolling hash are zero: every 128 characters on average.
ENDS = np.uint32(0x7F << 25)
FACTOR = 0x9E3779B1
#: Characters hashed at a time; a chunk ends there in any case.
PIECE = 1 << 18
#: Characters of all chunks that one task remembers before it starts anew.
REMEMBERED = 16_000_000


def chunk_ends(text: str) -> np.ndarray:
    """Where the chunks of a text end. Each end depends on the 16 characters before it alone."""
    rolling = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint32(FACTOR)
    for step in (1, 2, 4, 8):  # a sum over twice as many characters each time
        later = rolling.copy()
        later[step:] += rolling[:-step] * np.uint32(pow(FACTOR, step, 1 << 32))
        rolling = later
    ends = np.flatnonzero((rolling & ENDS) == 0) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


class ChunkMemory:
    """Units of each chunk seen: how many begin in it, and whether its first and last characters are letters."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, bool, bool]] = {}
        self.size = 0

    def summary(self, chunk: str) -> tuple[int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            first, last = (c.isascii() and c.isalpha() for c in (chunk[0], chunk[-1]))
            found = self.known[chunk] = len(UNIT.findall(chunk)), first, last
            self.size += len(chunk)
        return found

    def cuts(self, text: str, *choices: int) -> tuple[int, ...]:
        """The number n of units, then for each choice the characters that the first ``choice % (n + 1)`` units take, smallest first."""
        chunks: list[tuple[int, int, bool]] = []  # where it begins, units that begin before it, whether it continues a run
        units, inside = 0, False
        for offset in range(0, len(text), PIECE):
            piece = text[offset : offset + PIECE]
            start = 0
            for end in chunk_ends(piece).tolist():
                count, first, last = self.summary(piece[start:end])
                joined = inside and first
                chunks.append((offset + start, units, joined))
                units += count - joined
                start, inside = end, last
        return units, *(self.locate(text, chunks, choice % (units + 1), units) for choice in sorted(choices, key=lambda c: c % (units + 1)))

    @staticmethod
    def locate(text: str, chunks: list[tuple[int, int, bool]], unit: int, units: int) -> int:
        """Where the given unit begins; the end of the text for the one after the last."""
        if unit == units:
            return len(text)
        low, high = 0, len(chunks)
        while high - low > 1:  # the last chunk before which at most `unit` units begin
            middle = (low + high) // 2
            low, high = (middle, high) if chunks[middle][1] <= unit else (low, middle)
        start, before, joined = chunks[low]
        for number, found in enumerate(UNIT.finditer(text, start), before - joined):
            if number == unit:
                return found.start()
        raise AssertionError("a chunk's summary doesn't fit its text")


def unit_cuts(text: Column, *choices: Column) -> Column:
    """``n, first, second``: the units of each text, and the characters before the two cuts that ``choices`` make."""
    small_batches()

    @arrow_udf("n long, first long, second long")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        memory = ChunkMemory()
        for texts, one, other in batches:
            pairs = zip(one.to_pylist(), other.to_pylist())
            found = [memory.cuts(text, *next(pairs)) for part in text_slices(texts) for text in part]
            yield struct_array(**{name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(("n", "first", "second"))})

    return apply(text, *choices)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``percent`` of the texts are cut at two of their ``n + 1`` places between units and rearranged; of these
    ``suffix_first`` percent put the suffix first (form ``spm``: suffix, prefix, middle), the others the prefix
    (``psm``). The rest stay as they are (``plain``), as do empty texts and those that contain a marker.
    Cuts and forms follow from the SHA-256 of seed and ``doc_id`` alone, so repeated rows get equal results. A
    null text counts as empty, a null id as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), *(h.alias(f"h{i}") for i, h in enumerate(numbers, 1)))
    cut = cut.withColumn("cut", unit_cuts(F.col("text"), F.col("h1"), F.col("h2")))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= percent)
    cut = cut.withColumn("form", F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    begin = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix)).otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix))
    rearranged = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "cut.n",
        "form",
        F.when(rearranged, F.col("cut.first")).alias("prefix_chars"),
        F.when(rearranged, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(rearranged, F.concat(begin, F.lit(MIDDLE), middle)).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring(output, F.instr(output, start) + len(start), F.length(output)), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )

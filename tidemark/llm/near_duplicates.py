"""Near-duplicate documents by SimHash, found through a covering code.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share most shingles differ in
few bits. Two fingerprints with at most three differing bits have at most one difference in one of
two 31-bit halves. Each half is covered by the codewords of the perfect Hamming code of length 31, the
anchors: every 31-bit word has exactly one anchor within distance 1. So two halves at distance 1
share an anchor within distance 2 (covering radius 1 plus threshold 1), and a fingerprint copied to
its at most 16 such anchors in either half meets all its near twins. Only fingerprints at one anchor
are compared, and each group of linked ones leaves as a star, not as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.common import join_ids, materialised, text_function
from tidemark.llm.components import components, local_roots

HALF_BITS = 31
HALF_MASK = (1 << HALF_BITS) - 1
#: Differing bits that the two halves can find; more would need a finer split.
MOST_BITS = 3
#: Fingerprints at one anchor that one group compares; fuller anchors are dealt out as pairs of blocks.
BLOCK_ROWS = 4096
#: Shingle hashes whose bits are unpacked at a time.
HASHES = 1 << 16


def simhash(text: str, shingle: int) -> int:
    """The fingerprint of a text as an unsigned number; 0 for a text without words.

    A-Z count as lower case, words end at ASCII white space, and a text of fewer than ``shingle`` words
    is one shingle. A bit is set if it is set in over half of the XXH64 hashes (seed 42) of all shingles.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES):
        part = hashes[start : start + HASHES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each text as a signed 64-bit number; null counts as empty."""

    def start():
        return lambda texts: pa.array(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return text_function("long", start)(text)


def anchors(word: Column) -> Column:
    """The codewords within distance 2 of a 31-bit word, an array of 1 or 16.

    Position p (1 to 31) is bit p - 1, and the syndrome is the XOR of the positions set. A codeword has
    syndrome 0; a word with another syndrome s becomes one by flipping position s, or p and q with
    p XOR q = s.
    """
    positions = range(1, HALF_BITS + 1)
    checks = [sum(1 << (p - 1) for p in positions if p >> k & 1) for k in range(5)]
    syndrome = sum((F.bit_count(word.bitwiseAND(F.lit(check))) % 2 * (1 << k) for k, check in enumerate(checks)), F.lit(0))
    flips = [[0]] + [[(1 << p >> 1) | (1 << (p ^ s) >> 1) for p in range(HALF_BITS + 1) if p < p ^ s] for s in positions]
    return F.transform(F.get(F.lit(flips), syndrome), lambda flip: word.bitwiseXOR(flip))


def linked(group: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars that connect the fingerprints which links of at most ``bits`` differing bits connect within each group.

    ``group`` is sorted; rows are compared at growing offsets for as long as their groups reach.
    """
    ends = np.searchsorted(group, group, side="right")
    a, b, at, offset = [], [], np.arange(len(group)), 1
    while len(at := at[at + offset < ends[at]]):
        close = at[np.bitwise_count((prints[at] ^ prints[at + offset]).view(np.uint64)) <= bits]
        a.append(close)
        b.append(close + offset)
        offset += 1
    if not a:
        return prints[:0], prints[:0]
    root = local_roots(len(group), np.concatenate(a), np.concatenate(b))
    member = np.flatnonzero(root != np.arange(len(group)))
    return prints[root[member]], prints[member]


def compare(bits: int):
    """A function over Arrow batches of sorted ``(place, print)`` rows that yields links ``(a, b)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = prints = np.zeros(0, np.int64)
        for batch in batches:
            place = np.concatenate([place, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            done = int(np.searchsorted(place, place[-1])) if len(place) else 0  # the last group may go on
            yield links(place[:done], prints[:done])
            place, prints = place[done:], prints[done:]
        yield links(place, prints)

    def links(place: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = linked(place, prints, bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def near_links(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``print`` just as all links of at most ``bits`` bits do."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be 0 to {MOST_BITS}")
    halves = F.array(*(F.struct(F.lit(h).alias("half"), F.shiftrightunsigned("print", HALF_BITS * h).bitwiseAND(F.lit(HALF_MASK)).alias("word")) for h in (0, 1)))
    words = prints.select("print", F.inline(halves))
    placed = words.select("print", "half", F.explode(anchors(F.col("word"))).alias("anchor")).select("print", (F.col("anchor") * 2 + F.col("half")).alias("anchor"))
    # Anchors with very many fingerprints: each of their blocks meets each other block in a group of its own.
    full = placed.groupBy("anchor").count().where(F.col("count") > BLOCK_ROWS).select("anchor", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("anchor", F.least(own, other), F.greatest(own, other)))
    full = materialised(full)
    dealt = placed if full.isEmpty() else placed.join(full, "anchor", "left")
    if "blocks" in dealt.columns:
        dealt = dealt.select(F.explode(F.when(F.col("blocks").isNull(), F.array(F.xxhash64("anchor"))).otherwise(pairs)).alias("place"), "print")
    else:
        dealt = dealt.select(F.xxhash64("anchor").alias("place"), "print")
    return dealt.repartition("place").sortWithinPartitions("place").mapInArrow(compare(bits), "a long, b long")


def fingerprint_roots(prints: DataFrame, bits: int) -> DataFrame:
    """``print, root`` for distinct fingerprints; linked ones share the smallest of them as ``root``."""
    roots = components(near_links(prints, bits)).withColumnRenamed("node", "print")
    return prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits`` bits; ``component_id`` is the
    smallest ``doc_id`` that links reach. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. Repeated rows share a component; a component of null ids only has a null
    ``component_id``. An empty table gives an empty result.
    """
    printed = materialised(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    firsts = materialised(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    rooted = materialised(firsts.join(fingerprint_roots(firsts.select("print"), bits), "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = materialised(rooted.join(smallest, "root").select("print", "component_id"))
    return printed.join(classes, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, bits: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component, with all its columns: the one with the smallest id.

    A null id comes last; among equal ids a hash of the text decides, and of equal rows one stays.
    """
    key = F.xxhash64("doc_id", F.xxhash64("text"))
    printed = docs.select("doc_id", key.alias("__key"), fingerprint(F.col("text"), shingle).alias("print"))
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__key")
    firsts = printed.groupBy("print", "doc_id", "__key").agg(F.count("*").alias("rows")).select("print", rank.alias("rank"), "rows")
    best = materialised(firsts.groupBy("print").agg(F.min(F.struct("rank", "rows")).alias("best")))
    kept = best.join(fingerprint_roots(best.select("print"), bits), "print").groupBy("root").agg(F.min("best").alias("best"))
    kept = materialised(kept.select(F.col("best.rank.__key").alias("__key"), F.col("best.rows").alias("__rows")))
    rows = join_ids(docs.withColumn("__key", key), kept, "__key")
    single = rows.where("__rows = 1")
    if not kept.where("__rows > 1").isEmpty():
        single = single.unionByName(rows.where("__rows > 1").dropDuplicates(["__key"]))
    return single.select(*docs.columns)

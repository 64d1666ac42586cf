"""Personal data in texts: fixed patterns, and identifiers that only their context gives away.

Addresses and numbers of a strict form are found first. These seeds teach which words people write before
an identifier ("call me at"). A graph links such contexts with the identifiers seen after them; in turns,
contexts earn confidence from their identifiers and identifiers from their contexts. Trusted contexts then
reveal identifiers that break the strict form.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.common import join_ids, materialised, small_batches, text_function, text_slices

KINDS = ("email", "ip", "card", "phone")
#: What follows the @ of an address, and what may stand before it.
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
#: Candidates for unseen identifiers are words with an @ or so many digits, and no longer than this. A number
#: goes on over the digit groups after it, as in "(555) 123 4567", up to the digits of the longest card number.
IDENTIFIER = re.compile(r"[0-9@]\S*")
LEAST_DIGITS, MOST_DIGITS, LONGEST = 5, 19, 64
NUMBER = re.compile(r"[0-9][0-9()./-]*")
NEXT_GROUP = re.compile(r"[ \xa0](?:[-/.][ \xa0])?\(?[0-9]++(?:[()./-]+[0-9]++)*+(?:x[0-9]++)?+\)?(?![\w@])")
BLANK = re.compile(r"[ \xa0]")
ADDRESS = re.compile(r"[0-9a-f]+([.:][0-9a-f]*){3,7}")
EDGES = ".,;:!?\"'()[]<>{}"
CONTEXT = re.compile(r"(\w+)\W+(\w+)\W*$")
CONTEXT_CHARS = 60


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all identifiers of a strict form, in order; kinds may overlap each other."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and EMAIL_NAME.match(text, start - 1):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, 0, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def fitting_ends(word: str) -> list[int | None]:
    """For each kind, where in ``word`` an identifier of that kind that begins it ends, or None; numbers take all groups they can."""
    cuts = [len(word[: m.start()].rstrip(" \xa0-/.")) for m in BLANK.finditer(word)] + [len(word)]
    digits = [len(DIGITS.sub("", word[:cut])) for cut in cuts]
    card, phone = (max((c for c, n in zip(cuts, digits) if least <= n <= most), default=None) for least, most in ((12, 19), (7, 15)))
    return [cuts[0] if "@" in word[: cuts[0]] else None, cuts[0] if ADDRESS.fullmatch(word[: cuts[0]]) else None, card, phone]


def mentions(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    """Strict spans and other words and runs of digit groups like identifiers that have two words before them, with those words as context.

    ``ends`` tells where each of the others ends if it is of the first, second, ... kind.
    """
    places = [(start, end, KINDS[kind]) for start, kind, end in strict]
    covered = iter(sorted((start, end) for start, _, end in strict))
    span, free = next(covered, None), 0
    for m in IDENTIFIER.finditer(text):
        start, end = m.start(), m.end()
        if start < free:
            continue
        while start and end - start <= LONGEST and not text[start - 1].isspace():
            start -= 1
        while span and span[1] <= start:
            span = next(covered, None)
        if NUMBER.fullmatch(m[0]) and not text[m.start() - 1 : m.start()].isalnum():
            digits = len(DIGITS.sub("", text[start:end]))
            while more := NEXT_GROUP.match(text, end):
                digits += len(DIGITS.sub("", more[0]))
                if digits > MOST_DIGITS or more.end() - start > LONGEST or (span and span[0] < more.end()):
                    break
                end = free = more.end()
        word = text[start:end]
        start += len(word) - len(word.lstrip(EDGES))
        end -= len(word) - len(word.rstrip(EDGES))
        word = text[start:end]
        if word.count(")") > word.count("(") and text[start - 1 : start] == "(":
            start -= 1
        elif word.count("(") > word.count(")") and text[end : end + 1] == ")":
            end += 1
        if LONGEST >= end - start >= LEAST_DIGITS and not (span and span[0] < end):
            if "@" in text[start:end] or len(DIGITS.sub("", text[start:end])) >= LEAST_DIGITS:
                places.append((start, end, None))
    found = []
    for start, end, kind in places:
        if before := CONTEXT.search(text[max(0, start - CONTEXT_CHARS) : start]):
            word = text[start:end].lower()
            ends = [] if kind else [e and start + e for e in fitting_ends(word)]
            found.append({"start": start, "ends": ends, "kind": kind, "context": f"{before[1]} {before[2]}".lower(), "word": word})
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


MENTION = [("start", pa.int32()), ("ends", pa.list_(pa.int32())), ("kind", pa.string()), ("context", pa.string()), ("word", pa.string())]
FOUND = "struct<counts:array<long>,spans:string,sha256:string,mentions:array<struct<start:int,ends:array<int>,kind:string,context:string,word:string>>>"


def strict_data(text: Column) -> Column:
    """A struct of the number of strict spans of each kind, the spans as text, their SHA-256, and the mentions."""

    def start():
        def find(texts: list[str]) -> pa.Array:
            spans = [strict_spans(t) for t in texts]
            listed = [joined(s) for s in spans]
            columns = [
                pa.array([[sum(x[1] == k for x in s) for k in range(len(KINDS))] for s in spans], pa.list_(pa.int64())),
                pa.array(listed, pa.string()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed], pa.string()),
                pa.array([mentions(t, s) for t, s in zip(texts, spans)], pa.list_(pa.struct(MENTION))),
            ]
            return pa.StructArray.from_arrays(columns, names=["counts", "spans", "sha256", "mentions"])

        return find

    return text_function(FOUND, start)(text)


def trusted_contexts(seen: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """``context, kind`` of the contexts that announce one kind of identifier.

    ``seen`` has a row for each mention. A context's confidence in a kind is the mean score of the distinct
    words after it, one doubtful word added; a word of unknown kind scores the chance that one of its
    contexts is right. Contexts need ``support`` words of a strict form.
    """
    edges = materialised(seen.groupBy("context", "word").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("context").agg(F.count("*").alias("n_words"))
    seeds = edges.where(F.col("kind").isNotNull()).select("context", "kind", F.lit(1.0).alias("score"), F.lit(1).alias("strict"))
    scored = seeds
    for last in [False] * (rounds - 1) + [True]:
        totals = scored.groupBy("context", "kind").agg(F.sum("score").alias("total"), F.sum("strict").alias("n_strict"))
        rated = totals.join(sizes, "context").withColumn("confidence", F.col("total") / (F.col("n_words") + 1))
        rated = materialised(rated.where(F.col("n_strict") >= support).select("context", "kind", "confidence"))
        if last:
            break
        unknown = edges.where(F.col("kind").isNull()).select("context", "word")
        words = unknown.join(rated, "context").groupBy("word", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score"))
        scored = seeds.unionByName(unknown.join(words, "word").select("context", "kind", "score", F.lit(0).alias("strict")))
    best = rated.where(F.col("confidence") >= confidence).groupBy("context").agg(F.max_by("kind", "confidence").alias("kind"))
    return best


def row_key(doc_id: Column, text: Column) -> Column:
    """Equal for rows with the same id and text, which have the same spans; never null."""
    return F.xxhash64(doc_id, F.xxhash64(text))


def discovered(found: DataFrame) -> DataFrame:
    """``__key, more``: the spans that trusted contexts add to rows of ``found``, each a struct of start, kind number and end."""
    seen = found.select("__key", F.inline("found.mentions"))
    known = trusted_contexts(seen).withColumnRenamed("kind", "likely")
    number = F.array_position(F.lit(list(KINDS)), F.col("likely")).cast("int") - 1
    more = seen.where(F.col("kind").isNull()).join(known, "context").withColumn("end", F.get("ends", number)).where(F.col("end").isNotNull())
    return more.groupBy("__key").agg(F.array_sort(F.collect_set(F.struct("start", number.alias("kind"), "end"))).alias("more"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_discovered`` for every row of ``docs``.

    Counts and hash cover the strict forms; ``spans`` lists all spans as ``kind:start:end`` in code points,
    by start and then kind. Null texts count as empty, repeated rows get equal results, and an empty table
    gives an empty result.
    """
    found = materialised(docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("__key"), strict_data(F.col("text")).alias("found")))
    rows = join_ids(found.select("doc_id", "__key", "found.counts", "found.spans", "found.sha256"), discovered(found), "__key", "left")
    strict = F.transform(F.filter(F.split("spans", ","), lambda s: s != ""), lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"),
        (F.array_position(F.lit(list(KINDS)), F.split_part(s, F.lit(":"), F.lit(1))).cast("int") - 1).alias("kind"),
        F.split_part(s, F.lit(":"), F.lit(3)).cast("int").alias("end"),
    ))
    listed = F.transform(F.array_sort(F.concat(strict, "more")), lambda s: F.concat_ws(":", F.get(F.lit(list(KINDS)), s["kind"]), s["start"], s["end"]))
    return rows.select(
        "doc_id",
        *(F.get("counts", i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.col("sha256").alias("base_sha256"),
        F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_join(listed, ",")).alias("spans"),
        F.coalesce(F.size("more"), F.lit(0)).cast("long").alias("n_discovered"),
    )


def masked(text: Column, more: Column) -> Column:
    """The texts with every strict and every span in ``more`` replaced by its kind in angle brackets."""
    small_batches()

    @arrow_udf("string")
    def mask(texts: pa.Array, more: pa.Array) -> pa.Array:
        others, result = iter(more.to_pylist()), []
        for part in text_slices(texts):
            for text in part:
                spans = sorted(strict_spans(text) + [(s["start"], s["kind"], s["end"]) for s in next(others) or []])
                pieces, free = [], 0
                for start, kind, end in spans:
                    if start >= free:
                        pieces += [text[free:start], f"<{KINDS[kind].upper()}>"]
                    free = max(free, end)
                result.append("".join([*pieces, text[free:]]))
        return pa.array(result, pa.string())

    return mask(text, more)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by marks such as ``<EMAIL>``, and ``n_chars``, if there is one, to match.

    Null texts stay null; no row is dropped or moved.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    found = materialised(docs.select(key.alias("__key"), strict_data(F.col("text")).alias("found")).where(F.size("found.mentions") > 0))
    rows = join_ids(docs.withColumn("__key", key), discovered(found), "__key", "left")
    text = F.when(F.col("text").isNotNull(), masked(F.col("text"), F.col("more")))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return rows.select(*docs.columns)

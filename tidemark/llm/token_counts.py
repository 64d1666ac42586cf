"""Token counts of whole texts by a public tokenizer file.

Texts are encoded in batches inside Arrow functions, which return lengths only. A text is first cut
at its safe boundaries, the single spaces between two visible characters: byte-level vocabularies
never merge across them, so the lengths of the pieces add up to that of the text. Pieces are counted
once and remembered, so a frequent word costs a look-up and a very long text no extra memory. Long pieces,
as in scripts without blanks, are cut further where punctuation follows a word, and not remembered.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import struct_array, text_function

#: Pieces whose length a task remembers; the memory starts anew beyond that.
REMEMBERED_PIECES = 400_000
#: Bytes of unknown pieces that one call of the library encodes.
ENCODE_BYTES = 1_000_000

SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
#: Also safe, but inside added tokens: before what is neither letter, digit nor white space, after a letter or digit.
WORD_END = re.compile(r"(?<=[^\W_])(?=[^\w\s])")
WHOLE_TEXT = re.compile(r"(?!)")
#: Characters of a piece that counts as long.
LONG_PIECE = 1000


def boundary(path: str) -> tuple[re.Pattern, list[str]]:
    """Where texts may be cut for the tokenizer at ``path``, and its added tokens: nowhere unless it is a byte-level one that keeps white space."""
    if not path.endswith(".json"):
        return WHOLE_TEXT, []
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    added = spec.get("added_tokens", [])
    wide = any(" " in t["content"] or t.get("lstrip") or t.get("rstrip") for t in added)
    return SAFE_BOUNDARY if plain and not spec.get("normalizer") and not wide else WHOLE_TEXT, [t["content"] for t in added]


def encoder(path: str):
    """A function from a list of texts to their numbers of tokens, without begin, end or added special tokens."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def batches_by_bytes(pieces: list[str]):
    """The pieces in lists of about ENCODE_BYTES each, however uneven their lengths are."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= ENCODE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def length_counter(path: str):
    """A function from a list of texts to an Arrow struct array of ``n_bytes`` and ``n_tokens``."""
    encode, (cuts, added) = encoder(path), boundary(path)
    known: dict[str, int] = {"": 0}

    def pieces_of(text: str) -> list[str]:
        pieces = cuts.split(text)
        if cuts is WHOLE_TEXT or max(map(len, pieces)) <= LONG_PIECE:
            return pieces
        return [part for p in pieces for part in ([p] if len(p) <= LONG_PIECE or any(a in p for a in added) else WORD_END.split(p))]

    def count(texts: list[str]) -> pa.Array:
        pieces = [pieces_of(text) for text in texts]
        if len(known) > REMEMBERED_PIECES:
            known.clear()
            known[""] = 0
        new = list({piece for parts in pieces for piece in parts if piece not in known})
        for batch in batches_by_bytes(new):
            known.update(zip(batch, encode(batch), strict=True))
        tokens = [sum(map(known.__getitem__, parts)) for parts in pieces]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del known[piece]
        return struct_array(n_bytes=pa.array([len(t.encode()) for t in texts], pa.int64()), n_tokens=pa.array(tokens, pa.int64()))

    return count


def token_lengths(text: Column, tokenizer: str) -> Column:
    """A struct of ``n_bytes`` and ``n_tokens`` for each text; null counts as empty."""
    return text_function("struct<n_bytes:long,n_tokens:long>", lambda: length_counter(tokenizer))(text)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; ``over_limit`` means more than ``limit`` tokens.

    ``tokenizer`` is a path that every executor can read. Null and empty texts have 0 tokens, repeated
    rows are each counted, other columns are ignored, and an empty table gives an empty result.
    """
    counted = docs.select("doc_id", token_lengths(F.col("text"), tokenizer).alias("counted"))
    return counted.select("doc_id", "counted.*", (F.col("counted.n_tokens") > limit).alias("over_limit"))

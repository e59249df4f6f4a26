"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by a pattern, and each word is encoded by itself: the
two neighbouring pieces whose union has the lowest rank are joined until no union
has a rank.  Each task encodes a word when it first meets it and remembers the
ids, so the frequent words of a corpus cost one lookup each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from fareline.llm.tables import for_python, worker_memory

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Longer words are encoded when met and not remembered, which bounds the memory.
LONGEST = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from a file with a base64 string and a rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


def word_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word.

    Possible joins wait in a heap by rank, the first of equals in front, so the
    time grows with the length of a word and hardly faster."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # The piece that begins at i ends at stops[i]; the one before it begins at starts[i].
    stops, starts = list(range(1, size + 1)), list(range(-1, size - 1))
    joins = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(joins)
    while joins:
        _, at, stop = heappop(joins)
        middle = stops[at]
        # A join is out of date if one of its pieces has changed since.
        if not at < middle < stop or stops[middle] != stop:
            continue
        stops[at], stops[middle] = stop, 0
        if stop < size:
            starts[stop] = at
            union = word[at:stops[stop]]
            if union in ranks:
                heappush(joins, (ranks[union], at, stops[stop]))
        if at:
            union = word[starts[at]:stop]
            if union in ranks:
                heappush(joins, (ranks[union], starts[at], stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:stops[at]]])
        at = stops[at]
    return ids


def token_ids(text: str | None, ranks: dict[bytes, int], memory: list[dict[str, list[int]]], size: int) -> list[int]:
    """Token ids of a text.  ``memory`` holds the words of late and those before; when
    there are more than ``size``, those that are used again are kept and the others go."""
    words = SPLIT.findall(text or "")
    if len(memory[0]) > size // 2:
        memory[:] = {}, memory[0]
    known, older = memory
    new = set(words).difference(known)
    known.update((w, older[w] if w in older else word_ids(w.encode(), ranks)) for w in new)
    ids = list(chain.from_iterable(map(known.__getitem__, words)))
    for word in new:
        if len(word) > LONGEST:
            del known[word]
    return ids


def encode_decode(docs: DataFrame, rank_path: str, table_size: int = 1 << 18,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)`` per row of ``docs``: the token ids of the whole
    text and the bytes they decode to, which equal the text's.

    Null and empty texts have no ids.  Repeated rows each return a row, an empty
    table none, other columns are ignored.  ``table_size`` bounds the words that a
    worker remembers between texts and changes only speed."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        pieces = {rank: piece for piece, rank in ranks.items()}
        memory = worker_memory("byte_bpe").setdefault(rank_path, [{}, {}])
        for batch in batches:
            found = [token_ids(text, ranks, memory, table_size) for text in batch.column(1).to_pylist()]
            decoded = [b"".join(map(pieces.__getitem__, ids)) for ids in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                                             names=[id_col, "ids", "decoded"])

    rows = for_python(docs, F.col(id_col).alias(id_col), F.col(text_col).alias("text"))
    schema = StructType([rows.schema[0]]).add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return rows.mapInArrow(run, schema)

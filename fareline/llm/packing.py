"""Best-fit packing of tokenized documents into fixed-length sequences."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python, stored, worker_memory

_MODELS: dict[str, object] = {}
CACHED_WORDS = 1 << 18
MARK = "|"  # a token of its own wherever it stands between blanks


def encoded_words(words: list[bytes], model_path: str) -> Iterator[tuple[bytes, bytes]]:
    """Every word with its token ids.  Hundreds are encoded as one text, in which
    a mark between blanks tells them apart; words that hold the mark are encoded alone."""
    if model_path not in _MODELS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        _MODELS[model_path] = Tokenizer.from_file(model_path)
    model = _MODELS[model_path]
    mark = model.encode(MARK, add_special_tokens=False).ids[0]
    plain = [w for w in words if MARK.encode() not in w]
    groups = [plain[at:at + 500] for at in range(0, len(plain), 500)] + [[w] for w in words if MARK.encode() in w]
    texts = [f" {MARK} ".join(w.decode() for w in group) for group in groups]
    for group, found in zip(groups, model.encode_batch_fast(texts, add_special_tokens=False)):
        ids = np.array(found.ids, dtype="<u4")
        raw, cuts = ids.tobytes(), np.flatnonzero(ids == mark) if len(group) > 1 else np.empty(0, np.int64)
        starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(raw)]
        yield from ((w, raw[a:b]) for w, a, b in zip(group, starts, ends, strict=True))


def token_bytes(texts: list[str | None], model_path: str) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in turn.  Each worker remembers the words of late; when
    they get too many, those that are used again are kept and the others go."""
    split = [t.encode("utf-8", "replace").split() if t else [] for t in texts]
    used = set().union(*split)
    memory = worker_memory("packing").setdefault(model_path, [{}, {}])  # lately and before that
    if len(memory[0]) + len(used.difference(memory[0])) > CACHED_WORDS // 2:
        memory[:] = {}, memory[0]
    known, older = memory
    new = used.difference(known)
    again = new.intersection(older)
    known.update((w, older[w]) for w in again)
    known.update(encoded_words(list(new - again), model_path))
    return [b"".join(map(known.__getitem__, words)) for words in split]


def token_pieces(docs: DataFrame, model_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document as token ids plus ``end_id``, cut into pieces of
    ``capacity`` tokens: ``(doc_id, piece, start, length, ids_crc32)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            out = []
            for doc, ids in zip(batch["doc_id"], token_bytes(list(batch["text"]), model_path)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at:at + 4 * capacity]
                    out.append((doc, k, at // 4, len(cut) // 4, zlib.crc32(cut)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = for_python(docs, F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: np.ndarray, capacity: int) -> tuple[pd.DataFrame, int]:
    """Placements of ``counts[n]`` pieces of each length ``n`` and the number of sequences.

    Supersteps go from the longest length down.  In each, all pieces of one
    length look for their successor among the gaps sorted by size: the smallest
    that holds them.  Pieces that want the same gaps take them by rank, in runs
    of neighbouring ranks; gaps shrink and the sweep repeats until all are
    placed, opening new sequences when no gap is large enough.  A run is
    ``(first_rank, first_sequence, offset)``, ranks counting from the longest
    piece.  Its cost depends on ``capacity`` and not on the number of pieces."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: runs of sequences
    runs, opened, rank = [], 0, 0
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        room = length
        while left:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:
                each = capacity // length
                gaps[capacity].append((opened, -(-left // each)))
                opened += -(-left // each)
                room = capacity
            first, n = gaps[room].pop()
            take = min(n, left)
            if take < n:
                gaps[room].append((first + take, n - take))
            runs.append((rank, first, capacity - room))
            gaps[room - length].append((first, take))
            rank, left = rank + take, left - take
            room = room - length if room - length >= length else room
    return pd.DataFrame(runs, columns=["rank", "sequence", "offset"], dtype="int64"), opened


def pack(docs: DataFrame, model_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Only documents longer than ``capacity`` are cut.  Pieces are
    range-sorted by length; their global rank and the runs of ``best_fit`` give
    each its place, so no task sees more than its own range.  A null or empty
    text is its end token alone.  Repeated rows and null ids are packed like
    any other row, an empty table gives no rows, other columns are ignored."""
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, model_path, capacity))
    # A row's number within its sorted partition is written down, so it holds however the files are read.
    ranked = stored(pieces.orderBy(F.desc("length"), F.xxhash64("doc_id", "piece"))
                    .withColumn("at", F.monotonically_increasing_id()))
    # Both lists are bounded: by the capacity, and by the number of partitions.
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in ranked.groupBy("length").agg(F.count("*")).collect():
        counts[length] = n
    parts = sorted(map(tuple, ranked.groupBy(F.shiftright("at", 33)).agg(F.count("*")).collect()))
    firsts = np.zeros(parts[-1][0] + 1 if parts else 1, dtype=np.int64)
    for (part, _), first in zip(parts, np.cumsum([0, *(n for _, n in parts)])):
        firsts[part] = first
    runs, _ = best_fit(counts, capacity)
    shared = spark.sparkContext.broadcast((firsts, *(runs[c].to_numpy() for c in runs)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts, ranks, sequences, offsets = shared.value
        for batch in batches:
            at = batch.pop("at").to_numpy()
            rank = firsts[at >> 33] + (at & ((1 << 33) - 1))
            run = np.searchsorted(ranks, rank, side="right") - 1
            yield batch.assign(sequence_id=sequences[run] + rank - ranks[run], offset=offsets[run])

    return ranked.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")

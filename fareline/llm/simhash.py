"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit position of the shingle hashes: set when
more than half of the document's shingles set it.  Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked
documents form components.

Equal fingerprints are gathered first, so a text copied a million times is one
row from there on.  Candidates are found without comparing everything: the 64
bits are cut into ``radius + 2`` bands, of which two at least are equal in any
linked pair, so each fingerprint is sent to one group per pair of bands.
Inside a group, fingerprints are stored as 64 bit planes (one long bit string
per bit position) and one fingerprint is compared with all others at once by
carry-save counters over the planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.tables import for_python, row_key, stored

BITS = 64
# Rows of one comparison task; larger groups are cut into tiles of this side.
TILE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of ``text``: ASCII lower case, words between
    ASCII white space, XXH64 (seed 42) of each run of ``shingle`` words.  A
    shorter text is one shingle; a null or blank one gives 0."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, row_key, fingerprint)`` per row of ``docs``, the fingerprint as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "row_key": batch["row_key"], "fingerprint": marks.view(np.int64)})

    rows = for_python(docs, F.col(id_col).cast("long").alias("id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, row_key string, fingerprint long")


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """Vertical layout: row ``b`` packs bit ``b`` of every fingerprint into 64-bit words."""
    width = -(-len(marks) // 64) * 64
    padded = np.zeros(width, dtype="<u8")
    padded[:len(marks)] = marks
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_radius(planes: np.ndarray, marks: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``marks``, a bit string of the plane columns at most
    ``radius`` bits away.

    The difference bits of one plane are added to all distances at once: each
    counter is itself a bit plane, a carry passes to the next, and a carry out
    of the last one marks a distance beyond the radius for good.  Comparison
    stops as soon as every column of the block is marked."""
    counters = max(1, (radius + 1).bit_length())
    limit = (1 << counters) - 1 - radius  # distances start here, so radius + 1 overflows
    shape = (len(marks), planes.shape[1])
    count = [np.full(shape, ~np.uint64(0) if limit >> k & 1 else np.uint64(0)) for k in range(counters)]
    beyond = np.zeros(shape, dtype=np.uint64)
    alive = np.arange(len(marks))
    for bit in range(BITS):
        own = -((marks[alive] >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
        carry = planes[bit][None, :] ^ own.astype(np.uint64)[:, None]
        for k in range(counters):
            count[k], carry = count[k] ^ carry, count[k] & carry
        beyond[alive] |= carry
        if bit % 8 == 7:
            going = (~beyond[alive]).any(axis=1)
            if not going.all():
                alive, count = alive[going], [c[going] for c in count]
                if not len(alive):
                    break
    return ~beyond


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two arrays of fingerprints that keep their components:
    of the pairs within ``radius`` only those that join two parts not yet joined."""
    planes, out_a, out_b = bit_planes(right), [], []
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for at in range(0, len(left), 256):
        near = within_radius(planes, left[at:at + 256], radius)
        bits = np.unpackbits(np.ascontiguousarray(near).view(np.uint8), axis=1, bitorder="little")[:, :len(right)]
        for i, j in zip(*np.nonzero(bits)):
            a, b = int(left[at + i]), int(right[j])
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[ra] = rb
                out_a.append(a)
                out_b.append(b)
    return np.array(out_a, dtype=np.uint64), np.array(out_b, dtype=np.uint64)


def linked_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` links between distinct ``fingerprint`` values that span every
    component of the relation "at most ``radius`` bits apart"."""
    bands = radius + 2
    edges = [round(BITS * k / bands) for k in range(bands + 1)]
    keys = []
    for pair in combinations(range(bands), 2):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(len(keys)), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    grouped = stored(marks.select("fingerprint", F.explode(F.array(*keys)).alias("band")))
    # Groups of one fingerprint have no pairs.  A large group is cut into s parts,
    # and every part meets every other in a tile of its own.
    sizes = (grouped.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("s", F.ceil(F.col("n") / TILE).cast("int")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(7)), F.col("s")).cast("int")
    tiles = (grouped.join(sizes, "band").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("s") - 1)))
             .select("fingerprint", "own", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                     F.col("s")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by tile; the last tile of a batch may go on in the next.
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            tile = batch["tile"].to_numpy()
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            yield links_of(batch.iloc[:starts[-1]], starts[:-1])
            rest = batch.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield links_of(rest, np.array([0]))

    def links_of(batch: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        marks = batch["fingerprint"].to_numpy().view(np.uint64)
        part = batch["own"].to_numpy()
        ends = np.r_[starts[1:], len(batch)]
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        twos = starts[ends - starts == 2]
        near = np.bitwise_count(marks[twos] ^ marks[twos + 1]) <= radius if len(twos) else np.empty(0, bool)
        a.append(marks[twos[near]])
        b.append(marks[twos[near] + 1])
        for lo, hi in zip(starts, ends):
            if hi - lo > 2:
                one = part[lo:hi] == part[lo]
                x, y = (marks[lo:hi][one], marks[lo:hi][~one]) if not one.all() else (marks[lo:hi],) * 2
                x, y = tile_links(x, y, radius)
                a.append(x)
                b.append(y)
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return (tiles.select("fingerprint", "own", "tile").repartition("tile").sortWithinPartitions("tile", "own")
            .mapInPandas(compare, "a long, b long").where("a <> b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id, component, row_key)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Where ids are missing or repeated it can name several components;
    ``component``, the smallest fingerprint, names one, and ``row_key`` one text
    under one id.  Null and blank texts have fingerprint 0 and are linked like any
    other; a null id takes part in links but never names a component, unless
    all ids of the component are null.  Repeated rows each return a row.  An
    empty table gives an empty result; other columns are ignored."""
    rows = stored(fingerprints(docs, shingle, id_col, text_col))
    marks = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = linked_fingerprints(marks.select("fingerprint"), radius)
    # Only fingerprints with a link take part in the search for components.
    groups = connected_components(links)
    named = stored(marks.join(groups, marks["fingerprint"] == groups["node"], "left")
                   .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "component").select("fingerprint", "component_id", "component")
    return (rows.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id", "component", "row_key"))

"""Removal of long strings that already occur earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier
(in a document with a smaller id, or further up in the same one) is removed.

*Routing.*  Equal strings must meet in one task.  Each window of ``length``
bytes is sent to a group by its minimizer, the least hashed ``SEED``-byte string
in it, which depends on the window's bytes alone.  Neighbouring windows mostly
share a minimizer and travel together as one block of text.  Equal blocks are
reduced to the first one, before the shuffle and again after it.

*Matching.*  In each group, the blocks that share a minimizer but differ are
looked at together.  The larger a corpus, the more blocks share a minimizer and
nothing else, so those without a window whose hash occurs twice are left out.
The others are joined into one text and its suffixes sorted.  Intervals of
suffixes with a common prefix are then refined breadth first: a prefix of
``l + 1`` bytes is a byte put in front of one of ``l``, so all boundaries with a
common prefix of ``l`` bytes follow from those of ``l - 1`` by one backward step
over the Burrows-Wheeler order.  This starts from the longest prefix that sorting
has already told apart and stops at ``length``; what is still in one interval
shares a string.

*Hot strings.*  Minimizers that a sample finds in many documents (a licence
line with different text around it) would gather most documents in one group.
Their windows are routed one by one, by their own digest, after each task has
settled its own repeats.  The sample only decides on the route; either one is
exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.spans import cut_spans, keyed
from fareline.llm.tables import for_python, stored

SEED = 24
SEGMENT = 1 << 19      # bytes of text hashed at once
FLUSH = 3 << 20        # bytes of text packed at once
GROUP_BYTES = 8 << 20  # text bytes per group of blocks
BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: list[np.ndarray] = []
BLOCK = np.dtype([("seed", "<u4"), ("doc", "<i8"), ("mark", "<i8"), ("start", "<i8"), ("windows", "<u2")])
WINDOW = np.dtype([("digest", "<u8", 2), ("doc", "<i8"), ("mark", "<i8"), ("start", "<i8")])


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(SEGMENT + 256, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of ``length`` bytes in a byte array of at most ``SEGMENT`` bytes."""
    powers, inverse = _powers()
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[:len(text)], out=sums[1:])
    hashed = (sums[length:] - sums[:-length]) * inverse[:len(text) - length + 1]
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    return hashed


def blocks_of(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(seed, start, windows)`` of the blocks of a byte array of at most
    ``SEGMENT`` bytes: maximal runs of windows with the same minimizer."""
    hashed = string_hashes(text, SEED)
    # The position in the low bits breaks ties and tells where the minimum is.
    low = np.uint64((1 << 21) - 1)
    least = (hashed & ~low) | np.arange(len(hashed), dtype=np.uint64)
    width, whole = 1, length - SEED + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return (hashed[at[first]] >> np.uint64(32)).astype(np.uint32), first, np.diff(np.r_[first, len(at)])


def may_share(texts: list[bytes], length: int) -> np.ndarray:
    """Whether each text, none longer than ``2 * length`` bytes, has a window of
    ``length`` bytes whose hash occurs twice in ``texts``.  Equal windows are never missed."""
    found, step = [], SEGMENT // (2 * length)
    sizes = np.array([len(t) for t in texts])
    for at in range(0, len(texts), step):
        joined = np.frombuffer(b"".join(texts[at:at + step]), dtype=np.uint8)
        own = sizes[at:at + step]
        left = np.repeat(np.cumsum(own), own) - np.arange(len(joined))  # bytes up to the end of the text
        found.append(string_hashes(joined, length)[(left >= length)[:len(joined) - length + 1]])
    hashed = np.concatenate(found)
    order = np.argsort(hashed)
    again = np.flatnonzero(hashed[order[1:]] == hashed[order[:-1]])
    out = np.zeros(len(texts), dtype=bool)
    out[np.repeat(np.arange(len(texts)), sizes - length + 1)[order[np.r_[again, again + 1]]]] = True
    return out


def shared_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffixes, first)``: the suffixes of ``text`` in sorted order, and where
    in it a new class of suffixes with the same first ``length`` symbols begins."""
    n = len(text)
    padded = np.r_[text.astype(np.int64), np.zeros(7, np.int64)]
    key = np.zeros(n, dtype=np.int64)
    for k in range(7):
        key = key << 9 | padded[k:n + k]
    # Classes by the first symbol; longer prefixes take their place while they are not too long.
    reach, told, classes = 7, 1, text
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
        if reach <= length:
            told, classes = reach, rank
        if reach >= length or rank[order[-1]] == n - 1:
            break
        key = rank * (n + 1)
        key[:-reach] += rank[reach:] + 1
        reach *= 2
    # onward[r]: place in the order of the suffix that is one symbol shorter.
    place = np.empty(n, dtype=np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    onward = np.append(place[1:], np.int32(0))[order]
    ordered = classes[order]
    bound = np.r_[True, ordered[1:] != ordered[:-1]]
    pending = np.flatnonzero(~bound)
    left, right = onward[pending - 1], onward[pending]
    for _ in range(told, length):
        interval = np.cumsum(bound, dtype=np.int32)
        apart = interval[left] != interval[right]
        if apart.any():
            bound[pending[apart]] = True
            pending, left, right = pending[~apart], left[~apart], right[~apart]
    return order, bound


def later_windows(blocks: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(block, offset)`` of the windows in ``blocks`` that equal an earlier one."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    joined = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    joined[ends - 1] = 0
    order, bound = shared_prefix_classes(joined, length)
    block = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(joined)) - (ends - sizes)[block]
    real = (offset < blocks["windows"][block])[order]
    # Classes are gathered over the suffixes that begin a whole window.
    group, at = np.cumsum(bound)[real], order[real]
    _, doc = np.unique(blocks["doc"], return_inverse=True)
    place = (doc[block[at]] << 40) + blocks["start"][block[at]] + offset[at]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    least = np.repeat(np.minimum.reduceat(place, first), np.diff(np.r_[first, len(group)]))
    late = at[place > least]
    return block[late], offset[late]


def _spans(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, windows: np.ndarray, length: int) -> pd.DataFrame:
    return pd.DataFrame({"doc": doc.astype(np.int64), "mark": mark.astype(np.int64), "start": start.astype(np.int64),
                         "stop": start.astype(np.int64) + windows + length - 1})


def first_and_later(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``WINDOW`` rows at the first place of their digest, and the others."""
    rows = windows[np.lexsort((windows["start"], windows["doc"], windows["digest"][:, 1], windows["digest"][:, 0]))]
    new = np.r_[True, (rows["digest"][1:] != rows["digest"][:-1]).any(axis=1)]
    first = rows[np.flatnonzero(new)][np.cumsum(new) - 1]
    late = (rows["doc"] != first["doc"]) | (rows["start"] != first["start"])
    return rows[~late], rows[late]


def _match(kind_blobs: list[tuple[int, bytes]], length: int) -> Iterator[pd.DataFrame]:
    """Removed spans of one group."""
    unpack = zstandard.ZstdDecompressor().decompress
    digests = [np.frombuffer(unpack(b), dtype=WINDOW) for kind, b in kind_blobs if kind]
    if digests:
        _, late = first_and_later(np.concatenate(digests))
        yield _merged(late["doc"], late["mark"], late["start"], length)
    firsts: dict[bytes, int] = {}
    heads, texts = [], []
    for kind, blob in kind_blobs:
        if not kind:
            raw = unpack(blob)
            n = int.from_bytes(raw[:4], "little")
            head = np.frombuffer(raw, dtype=BLOCK, count=n, offset=4)
            heads.append(head)
            at = 4 + n * BLOCK.itemsize
            for size in (head["windows"].astype(np.int64) + length - 1).tolist():
                texts.append(raw[at:at + size])
                at += size
    if not texts:
        return
    heads = np.concatenate(heads)
    order = np.lexsort((heads["start"], heads["doc"]))
    late = [i for i in order.tolist() if firsts.setdefault(texts[i], i) != i]
    # A repeated row has the same id and start as the first one and stays.
    late = np.array(late, dtype=np.int64)
    origin = np.array([firsts[texts[i]] for i in late], dtype=np.int64)
    late = late[(heads["doc"][late] != heads["doc"][origin]) | (heads["start"][late] != heads["start"][origin])]
    yield _spans(heads["doc"][late], heads["mark"][late], heads["start"][late], heads["windows"][late], length)
    left = np.fromiter(firsts.values(), dtype=np.int64, count=len(firsts))
    _, group, sizes = np.unique(heads["seed"][left], return_inverse=True, return_counts=True)
    left = left[np.lexsort((left, group))][np.repeat(sizes > 1, sizes)]
    seeds = heads["seed"][left]
    bounds = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1], True]) if len(left) else np.array([0])
    begin = 0
    for end in bounds[1:].tolist():  # groups of one minimizer stay whole
        if (end - begin) * 2 * length >= SEGMENT or end == len(left):
            part = left[begin:end]
            begin = end
            part = part[may_share([texts[i] for i in part], length)]
            if not len(part):
                continue
            block, offset = later_windows(heads[part], [texts[i] for i in part], length)
            rows = heads[part][block]
            yield _merged(rows["doc"], rows["mark"], rows["start"] + offset, length)


def _merged(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, length: int) -> pd.DataFrame:
    """Spans of single windows, neighbouring ones as one."""
    order = np.lexsort((start, mark, doc))
    doc, mark, start = doc[order], mark[order], start[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] != start[:-1] + 1)][:len(doc)])
    return _spans(doc[new], mark[new], start[new], np.diff(np.r_[new, len(doc)]), length)


def _segments(doc: int, mark: int, raw: bytes, length: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    for at in range(0, max(1, len(raw) - length + 1), SEGMENT - length + 1):
        if len(raw) - at >= length:
            yield doc, mark, at, np.frombuffer(raw, dtype=np.uint8, count=min(SEGMENT, len(raw) - at), offset=at)


def frequent_seeds(rows: DataFrame, length: int, sample_rows: int = 4000, share: float = 0.01) -> set[int]:
    """Minimizers found in over ``share`` of about ``sample_rows`` sampled distinct texts."""
    total = max(1, rows.count())
    chosen = rows.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < int(min(1.0, sample_rows / total) * (1 << 20)) + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(np.concatenate([blocks_of(s, length)[0] for *_, s in _segments(0, 0, t.encode(), length)]))
                     for t in batch["text"] if t and len(t.encode()) >= length]
            yield pd.DataFrame({"seed": np.concatenate([*found, np.empty(0, np.uint32)]).astype(np.int64)})

    counts = chosen.select("text").distinct().mapInPandas(run, "seed long").groupBy("seed").count()
    least = max(20, int(share * min(total, sample_rows)))
    return {r["seed"] for r in counts.where(F.col("count") > least).collect()}  # at most blocks per text / share


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc, mark, start, stop)``: byte spans, possibly overlapping, that cover
    exactly what is to be removed.  ``docs`` has ``doc``, ``mark`` and ``text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, round(size * 3.5 / GROUP_BYTES))
    rows = for_python(docs, "doc", "mark", "text")
    hot = docs.sparkSession.sparkContext.broadcast(np.array(sorted(frequent_seeds(rows, length)), dtype=np.uint32))

    def pack(parts: list, texts: list) -> Iterator[pd.DataFrame]:
        """One row per group and kind with everything that goes there."""
        heads = np.concatenate(parts)
        joined = b"".join(texts)
        ends = np.cumsum(heads["windows"].astype(np.int64) + length - 1)
        begins = ends - heads["windows"] - length + 1
        compress = zstandard.ZstdCompressor(level=6).compress
        out, spans, firsts = [], [], {}
        texts = [joined[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
        order = np.lexsort((heads["start"], heads["doc"])).tolist()
        same = lambda i, j: heads["doc"][i] == heads["doc"][j] and heads["start"][i] == heads["start"][j]
        late = [i for i in order if (j := firsts.setdefault(texts[i], i)) != i and not same(i, j)]
        repeats = [i for i in order if firsts[texts[i]] != i and same(i, firsts[texts[i]])]
        spans.append(_spans(heads["doc"][late], heads["mark"][late], heads["start"][late], heads["windows"][late], length))
        kept = np.sort(np.array([*firsts.values(), *repeats], dtype=np.int64))
        common = np.isin(heads["seed"][kept], hot.value)
        ahead = heads[kept[common]]
        if len(ahead):
            # Flat arrays: an object per window would take ten times the memory.
            counts, digests = ahead["windows"].astype(np.int64), bytearray()
            for text, n in zip([texts[i] for i in kept[common].tolist()], counts.tolist()):
                for k in range(n):
                    digests += hashlib.blake2b(text[k:k + length], digest_size=16).digest()
            windows = np.zeros(counts.sum(), dtype=WINDOW)
            windows["digest"] = np.frombuffer(digests, dtype="<u8").reshape(-1, 2)
            windows["doc"], windows["mark"] = np.repeat(ahead["doc"], counts), np.repeat(ahead["mark"], counts)
            windows["start"] = np.repeat(ahead["start"] - np.cumsum(counts) + counts, counts) + np.arange(len(windows))
            windows, later = first_and_later(windows)
            spans.append(_merged(later["doc"], later["mark"], later["start"], length))
            to = (windows["digest"][:, 0] % np.uint64(groups)).astype(np.int64)
            for g in np.unique(to).tolist():
                out.append((g, 1, compress(windows[to == g].tobytes())))
        kept = kept[~common]
        to = heads["seed"][kept] % np.uint32(groups)
        by = np.argsort(to, kind="stable")
        bounds = np.flatnonzero(np.r_[True, to[by][1:] != to[by][:-1]]) if len(by) else []
        for a, b in zip(bounds, [*bounds[1:], len(by)]):
            part = kept[by[a:b]]
            raw = len(part).to_bytes(4, "little") + heads[part].tobytes() + b"".join([texts[i] for i in part.tolist()])
            out.append((int(to[by[a]]), 0, compress(raw)))
        # Numbers in every row: a missing one would turn keys into floats, which are too short for them.
        packed = pd.DataFrame(out, columns=["group", "kind", "blob"]).assign(doc=0, mark=0, start=0, stop=0)
        yield pd.concat([packed, *[s.assign(group=np.arange(len(s)) % groups, kind=2, blob=None) for s in spans]], ignore_index=True)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heads, texts, held = [], [], 0
        for batch in batches:
            for doc, mark, text in zip(batch["doc"], batch["mark"], batch["text"]):
                for doc, mark, at, part in _segments(doc, mark, text.encode("utf-8", "replace") if text else b"", length):
                    seed, start, windows = blocks_of(part, length)
                    head = np.zeros(len(seed), dtype=BLOCK)
                    head["seed"], head["start"], head["windows"], head["doc"], head["mark"] = seed, start + at, windows, doc, mark
                    raw = part.tobytes()
                    heads.append(head)
                    texts.extend([raw[a:a + n + length - 1] for a, n in zip(start.tolist(), windows.tolist())])
                    held += len(raw)
                    if held >= FLUSH:
                        yield from pack(heads, texts)
                        heads, texts, held = [], [], 0
        if heads:
            yield from pack(heads, texts)

    def match(group: pd.DataFrame) -> pd.DataFrame:
        blobs = group["kind"] < 2
        found = [f for f in _match(list(zip(group["kind"][blobs], group["blob"][blobs])), length) if len(f)]
        done = group.loc[~blobs, ["doc", "mark", "start", "stop"]]
        return pd.concat([done, *found], ignore_index=True).astype("int64")

    routed = rows.mapInPandas(route, "group int, kind int, blob binary, doc long, mark long, start long, stop long")
    return routed.groupBy("group").applyInPandas(match, "doc long, mark long, start long, stop long")


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary, the bytes that stay), ``n_bytes``,
    ``n_removed`` and ``removed`` (array of ``start, stop`` byte spans, disjoint
    and in order).

    Null and empty texts have no bytes.  A null id comes before all others.
    Rows that share an id stand at the same place: equal strings at the same
    start do not remove each other, so repeated rows all get the same result.
    An empty table gives no rows; other columns stay as they are, unless they
    have the name of a result, which replaces them."""
    return cut_spans(docs, stored(repeated_spans(keyed(docs, id_col, text_col), length)), id_col, text_col)

"""Removal of lines, paragraphs or sentences that already occur earlier in the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.spans import cut_spans, keyed
from fareline.llm.tables import for_python

# What ends a unit and belongs to it.  Sentences end with their line at the latest.
BREAKS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n[ \t\r]*\n"),
          "sentence": re.compile(rb"[.!?]+[ \t]+|\n")}


def unit_digests(text: str | None, unit: str = "line", min_words: int = 20) -> list[tuple[int, int, bytes]]:
    """``(start, stop, digest)``, in bytes, of the shortest runs of units of ``text``
    with ``min_words`` words or more: the one that begins with each unit and the
    one that ends with it.  A unit that is long enough is a run by itself, and a
    text with fewer words is one run.

    A passage of whole units that occurs twice has the same runs in both places,
    whatever stands around it, and they cover it.  The digest is that of the words
    in lower case with single blanks, so runs that differ in case or white space
    only are equal."""
    raw = text.encode("utf-8", "replace") if text else b""
    units, words, ends, start = [], [], [0], 0
    for stop in [*(m.end() for m in BREAKS[unit].finditer(raw)), len(raw)]:
        if found := raw[start:stop].decode().lower().split():
            units.append((start, stop))
            words += found
            ends.append(len(words))
        start = stop
    least = min(min_words, len(words))
    runs, first = set(), 0
    for last in range(len(units)):
        while first <= last and ends[last + 1] - ends[first] >= least:
            runs.add((first, last))
            first += 1
        if first:
            runs.add((first - 1, last))
    return [(units[a][0], units[b][1], xxhash.xxh3_128_digest(" ".join(words[ends[a]:ends[b + 1]]))) for a, b in sorted(runs)]


def first_in_batch(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``(doc, mark, start, stop, digest)`` rows with ``late``: whether the same
    digest stands earlier among them.  Late rows are settled; a digest of their
    place spreads them over the tasks."""
    firsts: dict[bytes, tuple[int, int]] = {}
    for doc, mark, start, stop, digest in sorted(rows):
        late = firsts.setdefault(digest, (doc, start)) != (doc, start)
        yield doc, mark, start, stop, xxhash.xxh3_128_digest(b"%d %d" % (doc, start)) if late else digest, late


def remove_repeated_lines(docs: DataFrame, units: dict[str, int] | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``removed``
    (byte spans in the original text).

    ``units`` gives the least number of words per kind of unit, by default 20 for
    lines.  A unit is removed, with its end, if it belongs to a run of whole units
    with that many words or more that also stands earlier: in a document with
    a smaller id, or further up in the same one.  So the first occurrence of every
    unit stays, and so does a heading or phrase that recurs between other neighbours;
    a text with fewer words is compared as a whole.  With ``{"line": 20, "sentence": 30}``
    passages that begin and end inside lines go too.

    Only digests and places are shuffled, once.  Each batch of texts first settles
    its own repeats, so a line in every document is one row per batch.

    Null and empty texts have no units.  A null id comes before all others.
    Repeated rows stand at the same place and get the same result.  An empty
    table gives no rows; other columns stay, unless they have the name of a result."""
    least = units or {"line": 20}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(doc, mark, *found) for doc, mark, text in zip(batch["doc"], batch["mark"], batch["text"])
                    for unit, words in least.items() for found in unit_digests(text, unit, words)}
            yield pd.DataFrame(first_in_batch(rows), columns=["doc", "mark", "start", "stop", "digest", "late"])

    places = (for_python(keyed(docs, id_col, text_col), "doc", "mark", "text")
              .mapInPandas(run, "doc long, mark long, start long, stop long, digest binary, late boolean"))
    first = F.first(F.struct("doc", "start")).over(Window.partitionBy("digest").orderBy("doc", "start"))
    repeated = places.withColumn("first", first).where(F.col("late") | (F.struct("doc", "start") > F.col("first")))
    return cut_spans(docs, repeated.select("doc", "mark", "start", "stop"), id_col, text_col)

"""Which texts each filter of a corpus removes, for every order of the filters.

Five filters judge every text: too short (``A``), too few different words
(``B``), too many capitals (``C``), markup signs (``D``) and an earlier copy
(``E``).  Copies are found with compressed text tries.  Every task first
builds tries of its own texts, so that a text copied a million times leaves a
task once.  What is left is spread by text prefix: a prefix is lengthened only
where too much text shares it, so no range grows with a common opening.  Each
range then builds its trie over the full texts.

The failed filters of a text are a short string of letters.  What an order of
filters removes follows from those strings alone, so all 120 orders are
worked out from counts and the texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python, stored

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = b"#$%&*|"
# Texts that one task holds before it passes their first copies on, and texts of one range.
BLOCK_BYTES = 32 << 20
ROW = "doc_id long, part string, failed string, n long, text string"


def failed_filters(text: str) -> str:
    """Letters of the filters ``A`` to ``D`` that ``text`` fails."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (("A" if len(words) < 100 else "")
            + ("B" if 100 * len(set(words)) < 80 * len(words) else "")
            + ("C" if 100 * capitals > 10 * len(text) else "")
            + ("D" if len(raw.translate(None, MARKUP)) < len(raw) else ""))


def shared_length(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    at, step = 0, 64
    end = min(len(a), len(b))
    while at < end:
        if a[at:at + step] == b[at:at + step]:
            at, step = at + step, 2 * step
        elif step == 1:
            return at
        else:
            step = max(1, step // 8)
    return end


class TextTrie:
    """Compressed trie of texts that arrive in order.

    A node is ``[depth, rows]``: the length of the text on the way to it and,
    where a text ends, the rows of the smallest id seen there.  Only the way to
    the latest text can still change.  Nodes that leave it are traversed at
    once, so the trie needs no more memory than its longest way."""

    def __init__(self) -> None:
        self.way: list[list] = [[0, None]]
        self.text = ""

    def insert(self, text: str, row: tuple) -> Iterator[tuple]:
        """Add ``row = (id, part, failed, n)`` under ``text``.  Yields rows that are settled, as ``leave`` does."""
        shared = shared_length(self.text, text)
        yield from self.leave(shared)
        if self.way[-1][0] < shared:
            self.way.append([shared, None])  # splits the edge on which the texts part
        if self.way[-1][0] < len(text):
            self.way.append([len(text), None])
        self.text, node = text, self.way[-1]
        if node[1] is None or _before(row[0], node[1][0][0]):
            for late in node[1] or ():
                yield late, None
            node[1] = [row]
        elif node[1][0][0] == row[0]:
            node[1].append(row)
        else:
            yield row, None

    def leave(self, depth: int) -> Iterator[tuple]:
        """Traverse all nodes deeper than ``depth``: ``(row, text)`` of the
        smallest id of each text.  Rows of a copy come without text."""
        while self.way[-1][0] > depth:
            length, rows = self.way.pop()
            for row in rows or ():
                yield row, self.text[:length]

    def end(self) -> Iterator[tuple]:
        yield from self.leave(0)
        for row in self.way[0][1] or ():
            yield row, ""


def _before(a: int | None, b: int | None) -> bool:
    """Whether id ``a`` is smaller than ``b``; a missing id comes last."""
    return a is not None and (b is None or a < b)


def _table(found: list[tuple]) -> pd.DataFrame:
    """Rows that the trie has settled; those without a text are copies and fail ``E``."""
    rows = [(i, part, failed if text is not None else failed + "E", n, text) for (i, part, failed, n), text in found]
    out = pd.DataFrame(rows, columns=["doc_id", "part", "failed", "n", "text"])
    return out.astype({"doc_id": "Int64"})


def _ids(column: pd.Series) -> list:
    return [None if pd.isna(x) else int(x) for x in column]


def first_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed, n, text)`` of ``docs(doc_id, part, text)``: copies
    found within a task have failed ``E`` and no text; the others keep theirs.
    ``n`` equal rows are one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, int] = {}
        size = 0
        for batch in batches:
            for i, part, text in zip(_ids(batch["doc_id"]), batch["part"], batch["text"]):
                key = (text, i, part)
                if key not in held:
                    size += len(text)
                held[key] = held.get(key, 0) + 1
            if size > BLOCK_BYTES:
                yield from settle(held)
                held, size = {}, 0
        yield from settle(held)

    def settle(held: dict[tuple, int]) -> Iterator[pd.DataFrame]:
        trie, found, size, judged = TextTrie(), [], 0, (None, "")
        for text, i, part in sorted(held, key=lambda k: k[0]):
            if text is not judged[0] and text != judged[0]:
                judged = (text, failed_filters(text))
            for row in trie.insert(text, (i, part, judged[1], held[text, i, part])):
                found.append(row)
                size += len(row[1] or "")
            if size > BLOCK_BYTES // 8:
                yield _table(found)
                found, size = [], 0
        yield _table([*found, *trie.end()])

    return for_python(docs, "doc_id", "part", "text").mapInPandas(run, ROW)


def adaptive_prefix(texts: DataFrame, range_bytes: int = BLOCK_BYTES) -> Column:
    """A sort key of ``text``: a prefix of 8, 32, 128, ... characters, as short as
    possible so that less than ``range_bytes`` of text share it.

    The prefixes that are shared by more are collected as numbers.  There are at
    most as many per length as ranges fit into the whole table."""
    longest = texts.agg(F.max(F.length("text"))).first()[0] or 0
    lengths = [8]
    while lengths[-1] < longest:
        lengths.append(4 * lengths[-1])
    marks = [F.xxhash64(F.lit(k), F.substring("text", 1, k)) for k in lengths]
    sizes = texts.select(F.explode(F.array(*marks)).alias("mark"), F.octet_length("text").alias("size"))
    heavy = [r["mark"] for r in sizes.groupBy("mark").agg(F.sum("size").alias("size")).where(F.col("size") >= range_bytes).collect()]
    key = F.lit(None)
    for k, mark in zip(lengths, marks):
        fits = F.lit(True) if k == lengths[-1] or not heavy else ~mark.isin(heavy)
        # The opening keeps neighbours together; the number stands for the rest.
        here = F.struct(F.substring("text", 1, 8).alias("opening"), mark.alias("mark"))
        key = F.when(fits, here) if k == 8 else key.when(fits, here)
    return key


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``(doc_id, part, failed, n)``: the letters of the filters that each text fails.

    ``E`` means that a smaller id has the same text anywhere in the table.  A
    missing id counts as larger than all others, and rows that are equal in id and
    text are no copies of each other.  ``n`` rows equal in id, text and part are
    one.  Null texts are empty texts, a null part is an empty string, and an
    empty table gives no rows.  Other columns are ignored."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    local = stored(first_copies(rows))
    texts = local.where("text is not null")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TextTrie()
        for batch in batches:
            found = []
            for i, part, failed, n, text in zip(_ids(batch["doc_id"]), batch["part"], batch["failed"], batch["n"], batch["text"]):
                found.extend(trie.insert(text, (i, part, failed, n)))
            yield _table(found).drop(columns="text")
        yield _table(list(trie.end())).drop(columns="text")

    ranges = texts.withColumn("prefix", adaptive_prefix(texts)).repartitionByRange("prefix").sortWithinPartitions("text")
    settled = for_python(ranges, *local.columns).mapInPandas(run, "doc_id long, part string, failed string, n long")
    return settled.unionByName(local.where("text is null").drop("text"))


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of each order of the filters.

    ``failed`` comes from ``failures``, ``labels`` has ``doc_id, quality, toxic``
    (null, missing or 0: not labelled so).  Returns a row per part, order and
    step.  ``kept`` texts are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail no
    other filter.  ``good_lost`` and ``toxic_lost`` are removed here and labelled.
    ``shapley`` is what its filter removes, summed over all orders."""
    known = (labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_doc"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    counts = (failed.join(known, F.col("doc_id") == F.col("_doc"), "left")
              .groupBy("part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
              .agg(F.sum("n").alias("n")))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("passed", F.expr(f"translate('{FILTERS}', failed, '')"))
             # The first failed filter of the order removes the text.
             .withColumn("remover", F.expr("substring(translate(filter_order, passed, ''), 1, 1)")))
    fails, here = F.expr("contains(failed, filter)"), F.col("remover") == F.col("filter")
    left = (F.col("remover") == "") | F.expr("instr(filter_order, remover) > step")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    found = steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step"), "filter").agg(
        total(left).alias("kept"), total(here).alias("removed"), total(fails & ~here).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"), total(here & F.col("good")).alias("good_lost"),
        total(here & F.col("toxic")).alias("toxic_lost"))
    shares = found.groupBy(F.col("part").alias("_part"), F.col("filter").alias("_filter")).agg(F.sum("removed").alias("shapley"))
    return (found.join(shares, (F.col("part") == F.col("_part")) & (F.col("filter") == F.col("_filter")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))

"""Groups of spelling variants in the vocabulary of a corpus.

Two words are near if they differ by one inserted, deleted or replaced
character.  Such pairs are found without comparing words: every beginning of a
word is a node of a trie, every ending one of a trie of reversed words, and
both tries have numbered nodes.  A word that leaves out its character ``i``
is the pair (node before ``i``, node after ``i``).  It equals

* the same pair of another word, if only that character was replaced;
* the pair of nodes around a cut of a shorter word, if it was inserted.

So one grouping by pairs of numbers finds exactly the near words.  A pair is
shared by at most as many words as the alphabet has letters, and one more.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Different words that a task counts before it passes the counts on.
COUNTED = 1 << 19
# Beginnings up to this length are numbered by their characters, longer ones by a table.
SHORT = 3


def damaged(doc_id: int | None, run: str, every: int = 97) -> str:
    """``run`` without one character for one in ``every`` pairs of document and
    run, chosen by checksum: known misspellings with which grouping can be measured."""
    mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    at = mark % len(run)
    return run if mark % every else run[:at] + run[at + 1:]


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, every: int | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of letters in lower case (``A-Z`` only) with at least
    ``shortest`` characters and ``least`` occurrences over all texts.  With
    ``every``, runs are first ``damaged``.  Null texts have no words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["text"]):
                lower = text.encode("utf-8", "replace").lower().decode() if text else ""  # bytes have no letters but a to z
                found = Counter(LETTERS.findall(lower))
                if every is None:
                    counts.update(found)
                    continue
                # The checksum of "<id>:" is the start of that of every run.
                start = zlib.crc32(f"{'' if pd.isna(i) else int(i)}:".encode())
                for word, n in found.items():
                    if zlib.crc32(word.encode(), start) % every == 0:
                        word = damaged(None if pd.isna(i) else int(i), word, every)
                    counts[word] += n
            if len(counts) > COUNTED:
                yield table(counts)
                counts.clear()
        yield table(counts)

    def table(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame([(w, n) for w, n in counts.items() if len(w) >= shortest], columns=["word", "n"])

    rows = for_python(docs, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _packed(part: Column) -> Column:
    """Number of a beginning of up to ``SHORT`` characters: their code points in 21 bits each, after a one."""
    number = F.lit(1).cast("long")
    for k in range(1, SHORT + 1):
        code = F.ascii(F.substring(part, k, 1)).cast("long")
        number = F.when(F.length(part) >= k, F.shiftleft(number, 21) + code).otherwise(number)
    return number


def numbered_nodes(words: DataFrame, column: str) -> DataFrame:
    """``(word, nodes)`` of ``words(word, <column>)``: the numbers of the trie nodes
    on the way to ``column``, from the root on.

    Few beginnings are short but many words share them, so those are numbered by
    their characters.  The longer ones get the numbers of a stored table."""
    ways = words.select("word", F.explode(F.expr(f"transform(sequence(0, length({column})), k -> struct(k AS depth, substring({column}, 1, k) AS part))")).alias("w"))
    ways = ways.select("word", "w.depth", "w.part")
    long_ways = ways.where(F.col("depth") > SHORT)
    nodes = stored(long_ways.select("part").distinct().select(F.col("part").alias("_part"), (-1 - F.monotonically_increasing_id()).alias("node")))
    found = (ways.where(F.col("depth") <= SHORT).select("word", "depth", _packed(F.col("part")).alias("node"))
             .unionByName(long_ways.join(nodes, F.col("part") == F.col("_part")).select("word", "depth", "node")))
    gathered = found.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("way"))
    return gathered.select("word", F.col("way.node").alias("nodes"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for every word of ``words(word, n)`` that has near
    words: their number, and the one with the largest ``n`` (ties: the smallest) as ``struct(m, near)``, ``m`` being ``-n``."""
    before = numbered_nodes(words.select("word"), "word")
    after = numbered_nodes(words.select("word", F.reverse("word").alias("_reversed")), "_reversed")
    both = (words.join(before.withColumnRenamed("nodes", "_before"), "word")
            .join(after.select("word", F.reverse("nodes").alias("_after")), "word"))
    # _before[i] is the node of the first i characters, _after[i] that of all but those.
    # Of equal neighbours only the first counts as the inserted one, so a pair of words meets once.
    pairs = F.expr("""concat(
        transform(sequence(0, length(word)), i -> struct(_before[i] AS a, _after[i] AS b, true AS whole, true AS first)),
        transform(sequence(0, length(word) - 1), i -> struct(_before[i] AS a, _after[i + 1] AS b, false AS whole,
                  i = 0 OR substring(word, i, 1) <> substring(word, i + 1, 1) AS first)))""")
    groups = (both.select("word", "n", F.explode(pairs).alias("p"))
              .groupBy("p.a", "p.b").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("m"), F.col("word").alias("near"), "p.whole", "p.first"))).alias("group"))
              .where("size(group) > 1"))
    # Words that leave a character out are near each other.  The word that has
    # none to leave out is near those for which this is the first place to do so.
    others = "filter(group, y -> y.near <> x.near AND (NOT (x.whole OR y.whole) OR (x.first AND y.first)))"
    found = (groups.select(F.explode(F.expr(f"transform(group, x -> struct(x.near AS word, {others} AS others))")).alias("f"))
             .where("size(f.others) > 0").select("f.word", F.size("f.others").alias("n"), F.expr("struct(f.others[0].m, f.others[0].near)").alias("best")))
    return found.groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of ``forms(word, form)``, followed to the last form.

    Every round doubles the length of the steps.  A form is at least twice as
    frequent as its word, so the way is short and has an end."""
    ways = stored(forms.select("word", F.col("form").alias("root")).where("form is not null"))
    while True:
        ahead = ways.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = stored(ways.join(ahead, F.col("root") == F.col("_word"), "left")
                       .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("_moved")))
        ways = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return ways


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per row of ``words(word, n)``, whose
    words are different and have no nulls.

    ``form`` is the near word with the largest ``n`` (ties: the smallest), if that is
    at least ``ratio`` times the word's own, ``root`` the last form of a word and the word itself
    if it has none.  An empty table gives no rows; other columns are ignored."""
    words = stored(words.select("word", "n"))
    near = near_words(words).withColumnRenamed("word", "_near_word")
    is_form = -F.col("best.m") >= ratio * F.col("n")
    forms = stored(words.join(near, F.col("word") == F.col("_near_word"), "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.m")).alias("form_n")))
    ends = roots(forms).withColumnRenamed("word", "_word")
    return (forms.join(ends, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

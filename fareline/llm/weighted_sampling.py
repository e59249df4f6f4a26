"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  A word that occurs
``w`` times stands for its copies 1 to ``w``.  In each of several rounds every
copy falls by its hash into one of ``SAMPLES`` bins, and a bin's sample is the
copy with the least hash in the first round that reaches the bin.  So words are
drawn by weight, and equal copies fall alike in all texts: two texts agree in a
sample with a probability equal to their generalised Jaccard similarity, the
sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored

# With 128 samples the standard error of a likeness is at most 0.045.  Short
# texts take more rounds, until THROWS copies have fallen: the chance that one of
# a text's bins is still empty then is about 2 in 10 ** 12.
SAMPLES = 128
THROWS = 32 * SAMPLES
WORD_BREAK = "[ \\t\\n\\x0B\\f\\r]+"
EMPTY = -1


def paired_signatures(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with ``sig_a`` and ``sig_b``, the samples of columns ``a`` and ``b``
    as arrays of 16-bit numbers.  ``keys`` must identify rows; text without words
    has no row in the result.

    Copies are compared by their round and then by 48 bits of their hash.  Rounds
    after a bin's first don't change it, so texts of any length compare.  Of the
    least copy 16 bits are kept: different ones pass for equal once in 65,536."""
    sides = texts.select(*keys, F.explode(F.array(F.struct(F.lit(1).alias("one"), F.lit(0).alias("two"), F.col("a").alias("t")),
                                                  F.struct(F.lit(0).alias("one"), F.lit(1).alias("two"), F.col("b").alias("t")))).alias("s"))
    split = sides.select(*keys, "s.one", "s.two", F.split("s.t", WORD_BREAK).alias("words"))
    # Blanks at either end of a text split off an empty word each.
    rounds = F.ceil(F.lit(THROWS) / F.greatest(F.size("words") - 2, F.lit(1)))
    words = split.select(*keys, "one", "two", rounds.alias("rounds"), F.explode("words").alias("w")).where("w <> ''")
    weights = words.groupBy(*keys, F.xxhash64("w").alias("word")).agg(F.sum("one").alias("one"), F.sum("two").alias("two"), F.max("rounds").alias("rounds"))
    one = F.lit(1).cast("long")
    copies = weights.select("*", F.explode(F.sequence(one, F.greatest("one", "two"))).alias("copy"))
    thrown = copies.select("*", F.explode(F.sequence(one, F.col("rounds"))).alias("round")).withColumn("hash", F.xxhash64("word", "copy", "round"))
    fallen = thrown.select(*keys, "one", "two", "copy", F.col("hash").bitwiseAND(SAMPLES - 1).alias("bin"),
                           F.shiftleft("round", 48).bitwiseOR(F.shiftrightunsigned("hash", 16)).alias("sample"))
    least = fallen.groupBy(*keys, "bin").agg(*[F.min(F.when(F.col("copy") <= F.col(x), F.col("sample"))).alias(side) for x, side in (("one", "a"), ("two", "b"))])
    filled = [F.coalesce(F.shiftright(F.shiftleft(side, 48), 48), F.lit(EMPTY)).cast("short").alias(side) for side in "ab"]
    gathered = least.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("bin", *filled))).alias("s"))
    return gathered.select(*keys, F.col("s.a").alias("sig_a"), F.col("s.b").alias("sig_b"))


def likeness(one: Column, two: Column) -> Column:
    """Share of equal samples of two signatures: an estimate of generalised Jaccard similarity."""
    return F.size(F.filter(F.arrays_zip(one.alias("x"), two.alias("y")), lambda s: s["x"] == s["y"])) / F.lit(float(SAMPLES))


def as_text(signature: Column) -> Column:
    """A signature as text: four hexadecimal digits per sample."""
    return F.concat_ws("", F.transform(signature, lambda s: F.lower(F.lpad(F.hex(s.bitwiseAND(0xFFFF)), 4, "0"))))


def in_order(docs: DataFrame) -> DataFrame:
    """``(part, at, own, doc_id, text, next_text)``: every text with the one that
    follows by ``doc_id``, the first after the last.

    Texts are dealt out by ranges of ids, so neighbours mostly share a task.
    Each range ends with a copy of the text that follows it, which is not its ``own``."""
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), order.alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Several ranges for each task, since they are dealt out by hash.
    ranges = 4 * parts
    cuts = rows.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)])).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array(F.lit(0))
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda b: b < F.col("key"))))
    # One row per range: joined without moving the texts, and small in a window over all of them.
    least = rows.groupBy("part").agg(F.min("key").alias("key"))
    firsts = stored(rows.join(F.broadcast(least), ["part", "key"]).groupBy("part").agg(F.min("text").alias("text")))
    ring = Window.orderBy("part")
    after = stored(firsts.select("part", F.coalesce(F.lead("text").over(ring), F.first("text").over(ring)).alias("text")))
    # Every use of the result then needs the same rows and columns, so all share one
    # shuffle of the texts: no part is null, and the key is left behind.
    after = after.withColumn("part", F.coalesce("part", F.lit(0)))
    rows = rows.withColumn("own", F.lit(True)).unionByName(after.withColumn("own", F.lit(False)), allowMissingColumns=True)
    rows = rows.select("part", "own", "doc_id", "text")
    inside = Window.partitionBy("part").orderBy(F.desc("own"), F.asc_nulls_first("doc_id"), "text")
    return (rows.repartition(parts, "part").withColumn("at", F.row_number().over(inside)).withColumn("next_text", F.lead("text").over(inside))
            .select("part", "at", "own", "doc_id", "text", "next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text, of its edited copy, and how alike they are.

    The edited copy has its last quarter of characters replaced by as many from
    the start of the next text by ``doc_id``.  Columns: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Null and blank texts have no words; their fingerprints equal each other and
    no other.  Null ids come first, texts with equal ids are in order of their
    text, repeated rows each return a row, and an empty table returns none."""
    cut = F.floor(F.length("text") / 4).cast("int")
    texts = in_order(docs).select("part", "at", "own", "doc_id", F.length("text").cast("long").alias("n_chars"), F.col("text").alias("a"),
                                  F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"),
                                           F.substring("next_text", F.lit(1), cut)).alias("b"))
    rows = texts.select("part", "at", "own", "doc_id", "n_chars", F.sha2("b", 256).alias("edited_sha256"))
    none = F.array_repeat(F.lit(EMPTY).cast("short"), SAMPLES)
    signed = (rows.join(paired_signatures(texts.select("part", "at", "a", "b"), ["part", "at"]), ["part", "at"], "left")
              .withColumn("sig_a", F.coalesce("sig_a", none)).withColumn("sig_b", F.coalesce("sig_b", none)))
    following = F.lead("sig_a").over(Window.partitionBy("part").orderBy("at"))
    return (signed.withColumn("next_sig", following).where("own")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sig_a")).alias("fingerprint"),
                    as_text(F.col("sig_b")).alias("edited_fingerprint"), likeness(F.col("sig_a"), F.col("sig_b")).alias("near_edited"),
                    likeness(F.col("sig_a"), F.col("next_sig")).alias("near_next")))

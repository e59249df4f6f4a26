"""Dialogues rendered from the view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which turn markers are no markers."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(turns: DataFrame, narrator: str = "system", piece_turns: int = 256) -> DataFrame:
    """Every dialogue in ``turns(conv_id, turn, role, text)``, rendered once for each
    of its participants: ``conv_id, perspective, piece, n_turns, dialogue, masks``.

    In ``dialogue`` the turns of the participant named in ``perspective`` are the
    assistant's, those of the others are users' with their names in the header, and
    those of the ``narrator``, who is no participant, are the system's.  ``masks``
    are the character spans to learn from: the words and end marker of each turn of
    the assistant.

    A dialogue is one row, unless its turn numbers go beyond ``piece_turns``: each
    range of that many is a ``piece``, so the longest dialogue needs no single task.
    Turns with equal numbers are in order of speaker and text, and a row that is
    repeated word for word is one turn.  A turn without ``conv_id`` or number has no
    place among others and is a dialogue by itself.  A null or blank role is a speaker
    called ``unknown``; a null text is empty.  A dialogue of the narrator alone, like
    an empty table, gives no rows; other columns are ignored."""
    speaker = F.coalesce(F.nullif(F.trim(F.regexp_replace("role", r"\s+", " ")), F.lit("")), F.lit("unknown"))
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    said = (turns.select("conv_id", "turn", speaker.alias("speaker"), _plain(F.col("text")).alias("content")).distinct()
            .withColumn("key", F.when(placed, F.col("conv_id").cast("string"))
                        .otherwise(F.md5(F.to_json(F.struct("conv_id", "turn", "speaker", "content")))))
            .withColumn("piece", F.coalesce(F.floor(F.col("turn") / piece_turns), F.lit(0))))
    people = said.where(F.col("speaker") != narrator).select("key", F.col("speaker").alias("perspective")).distinct()
    pieces = said.groupBy("key", "conv_id", "piece").agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "content"))).alias("said"))

    def segment(turn: Column) -> Column:
        own = turn["speaker"] == F.col("perspective")
        role = (F.when(own, "assistant").when(turn["speaker"] == narrator, "system")
                .otherwise(F.concat(F.lit("user name="), _plain(turn["speaker"]))))
        return F.struct(own.alias("own"), F.concat(F.lit(OPEN), role, F.lit("\n")).alias("header"),
                        F.concat(turn["content"], F.lit(CLOSE)).alias("body"))

    def mask(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["header"])
        stop = start + F.length(part["body"])
        spans = F.when(part["own"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), stop.alias("stop")))))
        return F.struct((stop + 1).alias("at"), spans.otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))
    return (pieces.join(people, "key").withColumn("parts", F.transform("said", segment))
            .select("conv_id", "perspective", "piece", F.size("said").alias("n_turns"),
                    F.array_join(F.transform("parts", lambda p: F.concat(p["header"], p["body"], F.lit("\n"))), "").alias("dialogue"),
                    F.aggregate("parts", nothing, mask, lambda state: state["spans"]).alias("masks")))

"""Cutting byte spans out of texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULTS = ("kept", "n_bytes", "n_removed", "removed")


def _doc(id_col: str) -> Column:
    """The id as a number that is never null; a null id comes first."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))


def _mark(text_col: str) -> Column:
    """Tells apart different texts under one id."""
    return F.xxhash64(text_col)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, mark, text)``: the texts with the key under which spans are kept."""
    return docs.select(_doc(id_col).alias("doc"), _mark(text_col).alias("mark"), F.col(text_col).alias("text"))


def cut_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``removed``
    (disjoint spans in order) after the ``(doc, mark, start, stop)`` byte spans,
    which may overlap, are taken out of the texts."""
    gathered = (spans.groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
                .withColumnsRenamed({"doc": "_doc", "mark": "_mark"}))
    own = [c for c in docs.columns if c not in RESULTS]
    joined = docs.select(*own).withColumn("_d", _doc(id_col)).withColumn("_m", _mark(text_col)).join(
        gathered, (F.col("_d") == F.col("_doc")) & (F.col("_m") == F.col("_mark")), "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, removed array<struct<start:long,stop:long>>")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(text, spans):
            raw = t.encode("utf-8", "replace") if t else b""
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["stop"]) for s in (found if found is not None else ())):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            edges = [0, *(x for s in merged for x in s), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((kept, len(raw), len(raw) - len(kept), [{"start": a, "stop": b} for a, b in merged]))
        return pd.DataFrame(out, columns=list(RESULTS))

    return joined.withColumn("_cut", cut(F.col(text_col), F.col("_spans"))).select(*own, "_cut.*")

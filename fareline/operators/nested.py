"""Nested data: documents with arrays of structs, and their relational
form (a parent table plus one child table per list, linked by row ids)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fareline.functions.codes import snake_case


def nest_children(df: DataFrame, keys: Sequence[str], fields: Sequence[str], order: Sequence[str],
                  name: str = "items", count_name: str = "item_count", parts: int = 64) -> DataFrame:
    """One document per key holding its rows as an array of structs sorted
    by ``order`` (ascending, NULLs last, ties by the remaining fields).

    The rows of a key are first gathered in up to ``parts`` arrays by a hash, so a
    busy key is collected by many tasks; only joining and sorting those is left to
    the one that writes the document, which has to hold it whole anyway."""
    sort_cols = [*order, *[f for f in fields if f not in order]]
    # NULL sort values sort last: each key is (is-null flag, value).
    item = F.struct(*[x for c in sort_cols for x in (F.col(c).isNull().alias(f"__null_{c}"), F.col(c).alias(c))])
    part = F.pmod(F.xxhash64(*fields), F.lit(parts))
    gathered = df.select(*keys, *fields).groupBy(*keys, part.alias("__part")).agg(F.collect_list(item).alias("__items"))
    docs = gathered.groupBy(*keys).agg(F.array_sort(F.flatten(F.collect_list("__items"))).alias("__items"))
    items = F.transform("__items", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return docs.select(*keys, F.size("__items").alias(count_name), items.alias(name))


def unnest(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """One row per array element: the ``keep`` columns plus the element's
    fields."""
    return df.select(*keep, F.inline(column))


def row_id(*cols: str | Column) -> Column:
    """A row id: sha-256 text of the given values (NULL-safe)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def split_child_tables(df: DataFrame, name: str, id_col: str = "_row_id") -> dict[str, DataFrame]:
    """Relational form of nested documents: ``name`` holds the scalar and
    struct columns plus ``id_col``; every array of structs becomes a child
    table ``name__field`` with ``_parent_id``, ``_list_idx`` (0-based) and
    the element's fields, recursively for deeper arrays.  ``df`` must
    already carry ``id_col``."""
    tables: dict[str, DataFrame] = {}
    _split(df, name, id_col, tables)
    return tables


def _split(df: DataFrame, name: str, id_col: str, out: dict[str, DataFrame]) -> None:
    lists = [f.name for f in df.schema.fields
             if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)]
    out[name] = df.drop(*lists)
    for field in lists:
        child = df.select(F.col(id_col).alias("_parent_id"), F.posexplode(field).alias("_list_idx", "__e"))
        elem_fields = df.schema[field].dataType.elementType.fieldNames()
        child = child.select("_parent_id", F.col("_list_idx").cast("bigint"),
                             *[F.col(f"__e.{f}").alias(f) for f in elem_fields])
        child = child.withColumn(id_col, row_id("_parent_id", "_list_idx"))
        _split(child, f"{name}__{field}", id_col, out)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Flatten structs (names joined by ``__``) and snake-case every name."""
    cols = []

    def walk(path: list[str], names: list[str], dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk([*path, f.name], [*names, snake_case(f.name)], f.dataType)
        else:
            cols.append(F.col(".".join(f"`{p}`" for p in path)).alias("__".join(names)))

    for f in df.schema.fields:
        walk([f.name], [snake_case(f.name)], f.dataType)
    return df.select(*cols)

"""Stored Parquet tables: replace, append, and partition-level rewrites.

Plain Parquet tables cannot ``MERGE`` or ``DELETE``, so keyed merges,
delete-inserts and interval reloads rewrite only the partitions they touch:
the new content of those partitions is computed, written once to a staging
folder (which also cuts the lineage, so a lost executor never recomputes the
whole merge), and then swapped in with a dynamic partition overwrite.
Partitions that end up with no rows are overwritten with an empty file set.
Other partitions' files are never rewritten.

A full refresh writes a new build beside the old one, in a folder of its own
below the table's.  Readers take the newest complete build, so results that
were planned on an older one can still be read.  ``old_builds`` lists what a
clean-up may delete once nobody reads it any more.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.timefns import ts_lit
from fareline.session import storage_root

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BUILD = "build-"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def filesystem(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def _builds(spark: SparkSession, path: str) -> list[str]:
    """Names of the table's complete builds, oldest first."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    names = [x.getPath().getName() for x in fs.listStatus(p)]
    return sorted(n for n in names if n.startswith(BUILD) and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows: its newest build, or its own
    folder if it was never refreshed as a whole."""
    builds = _builds(spark, path)
    return f"{path}/{builds[-1]}" if builds else path


def old_builds(spark: SparkSession, path: str) -> list[str]:
    """Folders of replaced builds.  Results planned before the last refresh may still read them."""
    return [f"{path}/{name}" for name in _builds(spark, path)[:-1]]


def input_state(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short mark of the files below ``paths``: their names, sizes and times of change."""
    found = []
    for path in paths:
        fs, p = filesystem(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]


def is_built_from(spark: SparkSession, path: str, state: str) -> bool:
    """Whether the table's newest build was made from inputs in this ``input_state``."""
    builds = _builds(spark, path)
    return bool(builds) and builds[-1].split("-")[2] == state


def table_exists(spark: SparkSession, path: str) -> bool:
    """A stored table exists once a write has committed to its folder."""
    path = current_folder(spark, path)
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; schema differences between files are merged by
    name, so columns added later read NULL on older rows."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_folder(spark, path))


def overwrite_folder(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Discard the files of ``folder`` and write ``df`` there."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), state: str = "") -> None:
    """Make ``df`` the table's contents (full refresh).  ``state`` is the
    ``input_state`` it was made from, so that a later run can tell whether to
    build again."""
    name = f"{BUILD}{time.time_ns():020d}-{state}-{uuid.uuid4().hex[:8]}"
    overwrite_folder(df, f"{path}/{name}", partition_by)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (), open_partitions: int = 0) -> None:
    """Insert only; existing rows and files stay.

    A task sorts its rows by partition before it writes them.  Where tasks hold
    rows of few partitions, ``open_partitions`` lets each write to that many at
    once instead, and only sorts what is left when there are more."""
    spark = df.sparkSession
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(OPEN_WRITERS, "0")
    spark.conf.set(OPEN_WRITERS, str(open_partitions))
    try:
        writer.parquet(current_folder(spark, path))
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(current_folder(df.sparkSession, path)))


def staging_folder(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/fareline/_staging/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    fs, p = filesystem(spark, path)
    fs.delete(p, True)


def stage(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back: a durable lineage cut."""
    overwrite_folder(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def _partition_filter(cols: Sequence[str], values: Iterable[tuple]) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    if len(cols) == 1:
        c = F.col(cols[0])
        plain = [v[0] for v in values if v[0] is not None]
        cond = c.isin(plain) if plain else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | c.isNull()
        return cond
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c, x in zip(cols, v):
            one = one & (F.col(c).isNull() if x is None else F.col(c) == F.lit(x))
        cond = cond | one
    return cond


def _partition_dir(path: str, cols: Sequence[str], value: tuple) -> str:
    parts = []
    for c, v in zip(cols, value):
        if v is None:
            text = NULL_PARTITION
        elif isinstance(v, dt.datetime):
            text = v.strftime("%Y-%m-%d %H%%3A%M%%3A%S")
        else:
            text = str(v)
        parts.append(f"{c}={text}")
    return path.rstrip("/") + "/" + "/".join(parts)


def _swap_in(spark: SparkSession, path: str, staged: DataFrame, partition_by: Sequence[str],
             affected: Sequence[tuple]) -> None:
    """Overwrite the affected partitions with ``staged``; affected
    partitions that ``staged`` has no rows for are emptied."""
    overwrite_partitions(staged, path, partition_by)
    path = current_folder(spark, path)
    present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
    data_schema = StructType([f for f in staged.schema.fields if f.name not in partition_by])
    for value in affected:
        if tuple(value) in present:
            continue
        folder = _partition_dir(path, partition_by, tuple(value))
        if path_exists(spark, folder):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(folder)


def _key_match(keys: Sequence[str], other: str = "__b_") -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{other}{k}"))
    return cond


def replace_keys(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_by: Sequence[str], key_determines_partition: bool = False) -> None:
    """Delete every stored row whose key occurs in ``batch``, then insert all
    batch rows (repeated keys stay repeated).  With unique batch keys this is
    a keyed merge: matches are updated, the rest inserted.

    Only partitions holding a batch row or a stored row with a batch key are
    rewritten.  ``key_determines_partition`` skips the search for stored
    rows of a batch key in other partitions (true when the partition value is
    a function of the key)."""
    if not table_exists(spark, path):
        append_rows(batch, path, partition_by)
        return
    target = read_table(spark, path)
    batch_folder, folder = staging_folder(spark), staging_folder(spark)
    try:
        # The batch is used three times below; computing it once into a
        # durable folder keeps its upstream plan from running again.
        batch = stage(batch, batch_folder)
        batch_keys = batch.select(*keys).distinct()
        affected = {tuple(r) for r in batch.select(*partition_by).distinct().collect()}
        if not key_determines_partition:
            renamed = batch_keys.select(*[F.col(k).alias(f"__b_{k}") for k in keys])
            moved = target.join(renamed, _key_match(keys), "left_semi").select(*partition_by).distinct()
            affected |= {tuple(r) for r in moved.collect()}
        if not affected:
            return
        affected = sorted(affected, key=lambda v: tuple((x is None, str(x)) for x in v))
        old = target.where(_partition_filter(partition_by, affected))
        renamed = batch_keys.select(*[F.col(k).alias(f"__b_{k}") for k in keys])
        kept = old.join(renamed, _key_match(keys), "left_anti")
        new = kept.unionByName(batch, allowMissingColumns=True)
        staged = stage(new, folder)
        _swap_in(spark, path, staged, partition_by, affected)
    finally:
        remove_own_folder(spark, batch_folder)
        remove_own_folder(spark, folder)


def merge_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_by: Sequence[str], key_determines_partition: bool = False) -> None:
    """Upsert: rows of ``batch`` replace stored rows with the same key and
    the others are inserted.  ``batch`` should hold one row per key."""
    replace_keys(spark, path, batch, keys, partition_by, key_determines_partition)


def day_partitions(start: dt.datetime, end: dt.datetime) -> list[tuple]:
    """Dates of the days that overlap the half-open interval [start, end)."""
    last = (end - dt.timedelta(microseconds=1)).date()
    days, d = [], start.date()
    while d <= last:
        days.append((d,))
        d += dt.timedelta(days=1)
    return days


def replace_interval(spark: SparkSession, path: str, batch: DataFrame, ts: str,
                     start: dt.datetime, end: dt.datetime, day_col: str) -> None:
    """Make the stored rows with ``ts`` in [start, end) equal to ``batch``.

    The table is partitioned by ``day_col`` (the date of ``ts``).  Days that
    overlap the interval are rewritten with their rows outside the interval
    plus the batch; a day left without rows is emptied; other days are not
    touched.  Rerunning with the same batch changes nothing."""
    batch = batch.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) < ts_lit(end)))
    affected = day_partitions(start, end)
    if table_exists(spark, path):
        old = read_table(spark, path).where(_partition_filter([day_col], affected))
        outside = old.where((F.col(ts) < ts_lit(start)) | (F.col(ts) >= ts_lit(end)))
        new = outside.unionByName(batch, allowMissingColumns=True)
    else:
        new = batch
    folder = staging_folder(spark)
    try:
        staged = stage(new, folder)
        if not table_exists(spark, path):
            append_rows(staged.limit(0), path, [day_col])
        _swap_in(spark, path, staged, [day_col], affected)
    finally:
        remove_own_folder(spark, folder)


def overwrite_listed_partitions(spark: SparkSession, path: str, df: DataFrame,
                                partition_by: Sequence[str], listed: Sequence[tuple]) -> None:
    """Replace the listed partitions by the rows of ``df`` (a listed
    partition without rows is emptied); unlisted partitions are untouched."""
    df = df.where(_partition_filter(partition_by, listed))
    if not table_exists(spark, path):
        append_rows(df, path, partition_by)
        return
    folder = staging_folder(spark)
    try:
        staged = stage(df, folder)
        _swap_in(spark, path, staged, partition_by, listed)
    finally:
        remove_own_folder(spark, folder)


def max_value(spark: SparkSession, path: str, column: str):
    """Largest value of ``column`` in a stored table, or None if the table is
    absent or empty."""
    if not table_exists(spark, path):
        return None
    return read_table(spark, path).agg(F.max(column)).first()[0]


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """A named view: stores nothing and always reflects its sources."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_table_as(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a catalog table from a query."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def export_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write every named table as Parquet under ``root/<name>``."""
    for name, df in tables.items():
        overwrite_folder(df, f"{root.rstrip('/')}/{name}")


def newer_than_target(spark: SparkSession, path: str, df: DataFrame, ts: str) -> DataFrame:
    """Rows of ``df`` strictly later than the stored table's largest ``ts``;
    all rows when the table is absent or empty."""
    newest = max_value(spark, path, ts)
    return df if newest is None else df.where(F.col(ts) > ts_lit(newest))

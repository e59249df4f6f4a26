"""First or last row per key, as an aggregation.

Both operators pick one whole row per key with ``min``/``max`` over a struct
whose leading fields are the ordering columns.  Unlike a ``row_number``
window this is an ordinary aggregate: Spark runs a partial aggregate on the
map side, so a key holding a large share of the rows is reduced to one row
per map task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(order):
        # NULL ordering values always lose: for min they sort last, for max
        # they sort first.
        present = F.col(c).isNotNull() if latest else F.col(c).isNull()
        fields += [present.alias(f"__o{i}_null"), F.col(c).alias(c)]
    # Remaining columns break ties so the choice is deterministic.
    fields += [F.col(c) for c in rest]
    agg = F.max if latest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values, NULLs
    ranking last; NULL keys compare equal."""
    return _pick(df, keys, order, latest=False)


def keep_latest(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``version`` values, NULLs
    ranking last; NULL keys compare equal."""
    return _pick(df, keys, version, latest=True)

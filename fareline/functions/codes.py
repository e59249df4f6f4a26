"""Code tables and keys: vendor names, surrogate keys, column naming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company names of the vendor codes that have one; every other code has none.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

NULL_SENTINEL = "_null_"


def map_codes(col: Column | str, mapping: dict) -> Column:
    """``CASE`` over a dictionary; codes not in it give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def vendor_name(col: Column | str) -> Column:
    return map_codes(col, VENDOR_NAMES)


def surrogate_key(*cols: str) -> Column:
    """Hex md5 of the key columns as text joined by '-', NULL written as a
    sentinel, so equal keys give equal ids and NULLs compare equal."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``,
    ``PULocationID`` -> ``pu_location_id``, ``VendorID`` -> ``vendor_id``."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).strip("_").lower()

"""REST API sources.

* Page-numbered APIs: ``fetch_pages`` asks executors for pages in waves
  (``spark.range`` of page numbers, one fetch per row in ``mapInPandas``)
  until a wave holds an empty page; ``latest_pages``/``page_records`` turn
  a table of fetched pages (one row per fetch, retries included) into one
  row per record.
* Offset/limit APIs whose responses state the total: ``OffsetApiSource``
  is a Python data source that reads the total once, then gives every
  offset range to its own input partition, so executors fetch in
  parallel.

Records stay raw JSON text here; ``extract_records`` lands them as JSON
lines so the schema can be inferred over all records in parallel.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fareline.operators.dedup import keep_latest
from fareline.session import ship_library

PAGE_SCHEMA = StructType([StructField("page_number", LongType()), StructField("body", StringType())])


def latest_pages(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Per page number, the body of its latest successful (HTTP 200)
    fetch; failed fetches and older retries are ignored."""
    ok = fetches.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200) & F.col("body").isNotNull())
    return keep_latest(ok.select("page_number", "fetched_at", "body"), ["page_number"], ["fetched_at"])


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of the page bodies (JSON arrays), with its page
    number and 0-based position.  An empty page has no records; pages after it
    count like any other."""
    recs = pages.select("page_number", F.from_json("body", "array<string>").alias("recs"))
    return recs.select("page_number", F.posexplode("recs").alias("position", "record"))


def fetch_pages(spark: SparkSession, fetch: Callable[[int], str | None], wave: int = 64) -> DataFrame:
    """Fetch pages 1, 2, ... on executors, ``wave`` pages at a time, until a
    wave returns an empty page; returns (page_number, body) for the pages
    before the first empty one.  ``fetch(page)`` returns the JSON array
    text of a page (it must be picklable)."""
    def fetch_batch(batches: Iterator) -> Iterator:
        for pdf in batches:
            pdf = pdf.rename(columns={"id": "page_number"})
            pdf["body"] = [fetch(int(p)) for p in pdf["page_number"]]
            yield pdf[["page_number", "body"]]

    ship_library(spark)
    waves = []
    start = 1
    while True:
        got = spark.range(start, start + wave, numPartitions=min(wave, 64)).mapInPandas(fetch_batch, PAGE_SCHEMA)
        got = got.withColumn("n", F.size(F.from_json("body", "array<string>"))).checkpoint()
        waves.append(got)
        if got.where((F.col("n") == 0) | F.col("n").isNull()).limit(1).count():
            break
        start += wave
    pages = waves[0]
    for w in waves[1:]:
        pages = pages.unionByName(w)
    stop = pages.where((F.col("n") == 0) | F.col("n").isNull()).agg(F.min("page_number")).first()[0]
    return pages.where(F.col("page_number") < stop).select("page_number", "body")


def extract_records(records: DataFrame, folder: str, keys: tuple[str, ...] = ("page_number", "position")) -> None:
    """Land raw records as JSON lines ``{"_k0": .., "_k1": .., "r": {record}}``
    in ``folder`` (the load package)."""
    line = F.concat(F.lit("{"), *[F.concat(F.lit(f'"_k{i}":'), F.col(k).cast("string"), F.lit(","))
                                  for i, k in enumerate(keys)],
                    F.lit('"r":'), F.col("record"), F.lit("}"))
    records.select(line.alias("value")).write.mode("overwrite").text(folder)


def infer_records(spark: SparkSession, folder: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read landed records with a schema inferred over all of them: keys
    that are NULL in every record give no column, text in
    ``timestamp_format`` becomes a timestamp (read as UTC)."""
    return (spark.read.option("dropFieldIfAllNull", True).option("inferTimestamp", True)
            .option("timestampFormat", timestamp_format).option("prefersDecimal", False).json(folder))


# ------------------------------------------------------ offset/limit source

def http_fetch(url: str, timeout: float = 60.0) -> dict:
    """GET a JSON document (http, https or file URLs)."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _dig(doc: dict, path: str):
    for part in path.split("."):
        doc = doc[part]
    return doc


class OffsetRange(InputPartition):
    def __init__(self, start: int, stop: int):
        super().__init__((start, stop))
        self.start, self.stop = start, stop


class OffsetApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.limit = int(options.get("limit", "1000"))
        self.total_path = options.get("total_path", "total")
        self.records_path = options.get("records_path", "results")
        self.per_partition = int(options.get("pages_per_partition", "1"))

    def partitions(self):
        total = int(_dig(http_fetch(self.url.format(offset=0, limit=self.limit)), self.total_path))
        step = self.limit * self.per_partition
        return [OffsetRange(o, min(o + step, total)) for o in range(0, total, step)]

    def read(self, partition: OffsetRange):
        for offset in range(partition.start, partition.stop, self.limit):
            doc = http_fetch(self.url.format(offset=offset, limit=self.limit))
            for i, rec in enumerate(_dig(doc, self.records_path)):
                yield (offset + i, json.dumps(rec, separators=(",", ":")))


class OffsetApiSource(DataSource):
    """``spark.read.format("offset_api").option("url", ".../?offset={offset}&limit={limit}")``:
    one row per record (``record_offset``, raw ``record`` JSON)."""

    @classmethod
    def name(cls) -> str:
        return "offset_api"

    def schema(self) -> str:
        return "record_offset long, record string"

    def reader(self, schema) -> DataSourceReader:
        return OffsetApiReader(self.options)


def read_offset_paged(spark: SparkSession, url: str, limit: int = 1000, total_path: str = "total",
                      records_path: str = "results", pages_per_partition: int = 1) -> DataFrame:
    """Records of an offset/limit API, fetched in parallel by offset range."""
    ship_library(spark)
    spark.dataSource.register(OffsetApiSource)
    return (spark.read.format("offset_api").option("url", url).option("limit", limit)
            .option("total_path", total_path).option("records_path", records_path)
            .option("pages_per_partition", pages_per_partition).load())

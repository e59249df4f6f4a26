"""fareline: trip-data warehouse, reports, incremental loads, data checks,
streams and models, written as Spark DataFrame jobs."""

__version__ = "0.1.0"

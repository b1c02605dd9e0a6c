"""Paged JSON endpoints as a Spark data source.

The endpoint is read in parallel: partition ``i`` of ``n`` fetches pages
``i, i + n, i + 2n, ...`` and stops at its first empty or short page, so
every page is fetched by exactly one task and the read ends where the data
ends.  Each request is tried up to ``attempts`` times with a timeout; a page
that still fails fails the task, and with it the job, before anything is
written.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerlake.session import ship_package

# fetch(page, page_size, timeout) -> list of records (dicts)
Fetch = Callable[[int, int, float], list]


def http_json_fetch(url: str, page_param: str = "page", size_param: str = "per_page") -> Fetch:
    """A fetch function for a JSON endpoint returning a list per page."""

    def fetch(page: int, page_size: int, timeout: float) -> list:
        query = urllib.parse.urlencode({page_param: page, size_param: page_size})
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    return fetch


def fetch_with_retries(fetch: Fetch, page: int, page_size: int, attempts: int = 3,
                       timeout: float = 10.0, backoff: float = 0.0) -> list:
    last = None
    for attempt in range(attempts):
        try:
            return fetch(page, page_size, timeout)
        except Exception as exc:
            last = exc
            if backoff:
                time.sleep(backoff * (attempt + 1))
    raise RuntimeError(f"page {page} failed after {attempts} attempts") from last


class _Stride(InputPartition):
    def __init__(self, first: int, step: int):
        super().__init__(first)
        self.first, self.step = first, step


def paged_source(fetch: Fetch, schema: str, fields: list[str], name: str = "paged_json"):
    """Build a DataSource class serving pages from ``fetch``."""

    class _Reader(DataSourceReader):
        def __init__(self, options):
            self.page_size = int(options.get("page_size", 500))
            self.num_partitions = int(options.get("partitions", 4))
            self.attempts = int(options.get("attempts", 3))
            self.timeout = float(options.get("timeout", 10))
            self.first_page = int(options.get("first_page", 1))

        def partitions(self):
            return [_Stride(self.first_page + i, self.num_partitions) for i in range(self.num_partitions)]

        def read(self, partition):
            page = partition.first
            while True:
                records = fetch_with_retries(fetch, page, self.page_size, self.attempts, self.timeout)
                for rec in records:
                    yield tuple(rec.get(f) for f in fields)
                if len(records) < self.page_size:
                    return
                page += partition.step

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return _Reader(self.options)

    return _Source


def read_paged(spark: SparkSession, fetch: Fetch, schema: str, fields: list[str],
               page_size: int = 500, partitions: int = 8, attempts: int = 3,
               timeout: float = 10.0, name: str = "paged_json") -> DataFrame:
    """Read every record of a paged endpoint."""
    ship_package(spark)
    spark.dataSource.register(paged_source(fetch, schema, fields, name))
    return (spark.read.format(name).option("page_size", page_size).option("partitions", partitions)
            .option("attempts", attempts).option("timeout", timeout).load())

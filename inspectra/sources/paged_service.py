"""Parallel reader for the paged inspection service.

The service returns JSON arrays of records by ``limit`` and ``offset``, newest
first (inspection date, then id, both descending). ``service_source(fetch)``
builds a Spark Python data source that plans one input partition per page, so
executors fetch pages in parallel, and turns each record into the sixteen
all-text feed fields. ``total`` limits the scan (the last page is trimmed);
without it the source first asks the service for its record count.

A failed request raises inside its task, so Spark retries the page instead of
silently returning a partial scan. So does a page with fewer records than asked
for while the service counts more behind it, as when it caps its pages.
``max_partitions`` bounds how many pages are requested at once: pages are
grouped into at most that many partitions, each fetching its pages in turn.

``fetch(url, limit, offset) -> list[dict]`` and ``count(url) -> int`` are
injectable; the defaults speak HTTP with a 30-second timeout. The class is
built inside a function so that it, and the fetch functions it closes over,
travel to the Python workers by value.
"""

from __future__ import annotations

import json
import math
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inspectra.sources.tables import RAW_FIELDS

PAGE_SIZE = 2500
REQUEST_TIMEOUT_S = 30
SERVICE_ORDER = "inspection_date DESC, inspection_id DESC"
SOURCE_NAME = "inspection_service"


def http_fetch(url: str, limit: int, offset: int) -> list[dict]:
    """One page from the service; raises on any HTTP or decoding error."""
    q = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": SERVICE_ORDER})
    with urllib.request.urlopen(f"{url}?{q}", timeout=REQUEST_TIMEOUT_S) as resp:
        if resp.status != 200:
            raise OSError(f"page at offset {offset}: HTTP {resp.status}")
        return json.loads(resp.read().decode("utf-8"))


def http_count(url: str) -> int:
    q = urllib.parse.urlencode({"$select": "count(*)"})
    with urllib.request.urlopen(f"{url}?{q}", timeout=REQUEST_TIMEOUT_S) as resp:
        body = json.loads(resp.read().decode("utf-8"))
    return int(next(iter(body[0].values())))


def _text(v):
    """A JSON value as feed text: strings as they are, numbers as their digits."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def service_source(fetch: Callable[[str, int, int], list[dict]] = http_fetch,
                   count: Callable[[str], int] = http_count):
    """A Spark data source class reading the service through ``fetch``."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    fields = list(RAW_FIELDS)

    class Pages(InputPartition):
        def __init__(self, pages: list[tuple[int, int]]):
            super().__init__(pages)
            self.pages = pages

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.url = options["url"]
            self.page_size = int(options.get("page_size", PAGE_SIZE))
            self.max_partitions = int(options.get("max_partitions", 0)) or None
            total = options.get("total")
            self.total = int(total) if total not in (None, "", "all") else count(self.url)

        def partitions(self):
            n = math.ceil(self.total / self.page_size) if self.total else 0
            pages = [(i * self.page_size, min(self.page_size, self.total - i * self.page_size)) for i in range(n)]
            groups = min(n, self.max_partitions or n)
            return [Pages(pages[g::groups]) for g in range(groups)]

        def read(self, partition):
            for offset, limit in partition.pages:
                records = fetch(self.url, limit, offset)
                if len(records) < limit and offset + len(records) < (known := count(self.url)):
                    raise OSError(f"page at offset {offset}: {len(records)} of {limit} records, though the service counts {known}")
                for i, rec in enumerate(records[:limit]):
                    yield (offset + i, *[_text(rec.get(f)) for f in fields])

    class InspectionService(DataSource):
        @classmethod
        def name(cls):
            return SOURCE_NAME

        def schema(self):
            return "record_position bigint, " + ", ".join(f"{f} string" for f in fields)

        def reader(self, schema):
            return Reader(self.options)

    return InspectionService


def read_service(spark: SparkSession, url: str, total: int | None = None, page_size: int = PAGE_SIZE,
                 fetch: Callable[[str, int, int], list[dict]] = http_fetch,
                 count: Callable[[str], int] = http_count, max_partitions: int | None = None) -> DataFrame:
    """The newest ``total`` records of the service (all when None), one row per
    record with its position in the scan and the sixteen feed fields."""
    spark.dataSource.register(service_source(fetch, count))
    reader = spark.read.format(SOURCE_NAME).option("url", url).option("page_size", str(page_size))
    if total is not None:
        reader = reader.option("total", str(total))
    if max_partitions:
        reader = reader.option("max_partitions", str(max_partitions))
    return reader.load()

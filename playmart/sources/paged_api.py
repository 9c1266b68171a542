"""A Spark data source that reads lists page by page through a replaceable transport.

Each list (an endpoint, or the games of one release day) is one partition, so lists are fetched side
by side on the executors and a failed one leaves the others alone.  A transport is a function
``fetch(endpoint, day, page) -> (status, body)`` that Spark sends to the tasks: one that calls a web
service, or :class:`LandedPages`, which replays pages fetched earlier.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

from pyarrow.dataset import dataset
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from playmart.sources.tables import Warehouse

#: Lists without a day of their own; the longest of them are capped.
LOOKUPS = ("genres", "platforms", "stores", "tags")
CAPPED = ("games", "tags")
SCHEMA = "endpoint string, day date, page int, position int, record string, error string"

Transport = Callable[[str, dt.date | None, int], tuple[int | None, str | None]]


@dataclass
class List(InputPartition):
    endpoint: str
    day: dt.date | None = None


def read_list(fetch: Transport, endpoint: str, day: dt.date | None, cap: int | None) -> Iterator[tuple]:
    """(page, position, record) of a whole list; raises ValueError if a page can't be read.

    Reads on until a page without results, one that names no next page, or the ``cap``.
    """
    for page in count(1) if cap is None else range(1, cap + 1):
        status, body = fetch(endpoint, day, page)
        if status != 200:
            raise ValueError(f"page {page}: " + ("no response" if status is None else f"status {status}"))
        try:
            envelope = json.loads(body or "", parse_constant=_refuse)
        except ValueError:
            envelope = None
        if not isinstance(envelope, dict):
            raise ValueError(f"page {page}: no JSON object")
        results = envelope.get("results")
        results = results if isinstance(results, list) else []
        yield from ((page, i, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(results))
        if not results or envelope.get("next") in (None, ""):
            return


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is no JSON")


class LandedPages:
    """Replays landed pages: the answer to a request is the page of that number fetched last."""

    #: How Spark names the folder of a null partition value.
    NO_DAY = "__HIVE_DEFAULT_PARTITION__"

    def __init__(self, folder: str):
        self.folder = folder.replace("s3a://", "s3://", 1)
        self._list, self._pages = None, {}

    @classmethod
    def of(cls, wh: Warehouse, game_pages: DataFrame, lookup_pages: DataFrame) -> LandedPages:
        """Stores the pages by list, where every task can open those it replays."""
        last = F.max_by(F.struct("status", "body"), F.struct("fetched_at", "fetch_id")).alias("p")
        games = game_pages.withColumn("endpoint", F.lit("games"))
        pages = games.unionByName(lookup_pages, allowMissingColumns=True).groupBy("endpoint", "day", "page").agg(last)
        wh.write(pages.select("endpoint", "day", "page", "p.*"), "landing", "replayed_pages", ["endpoint", "day"])
        return cls(wh.folder("landing", "replayed_pages"))

    def __call__(self, endpoint: str, day: dt.date | None, page: int) -> tuple[int | None, str | None]:
        if self._list != (endpoint, day):
            files, folder = FileSystem.from_uri(f"{self.folder}/endpoint={endpoint}/day={day or self.NO_DAY}")
            self._list, self._pages = (endpoint, day), {}
            if files.get_file_info(folder).type != FileType.NotFound:
                rows = dataset(folder, filesystem=files, format="parquet").to_table(["page", "status", "body"]).to_pylist()
                self._pages = {r["page"]: (r["status"], r["body"]) for r in rows}
        return self._pages.get(page, (None, None))


def paged_api(fetch: Transport, days: list[dt.date], cap: int = 20) -> type[DataSource]:
    """The data source ``paged_api`` over a transport, to register with ``spark.dataSource.register``.

    Gives one row per record: endpoint, day (null for lookups), page, position and record.  A list of
    which any page fails gives a single row with the reason in ``error`` instead.
    """
    class Reader(DataSourceReader):
        def partitions(self) -> list[List]:
            return [*map(List, LOOKUPS), *(List("games", day) for day in days)]

        def read(self, part: List) -> Iterator[tuple]:
            try:
                # A list counts only as a whole, and a page cap or a lookup's size bounds it.
                rows = list(read_list(fetch, part.endpoint, part.day, cap if part.endpoint in CAPPED else None))
            except ValueError as error:
                yield part.endpoint, part.day, None, None, None, str(error)
            else:
                yield from ((part.endpoint, part.day, *row, None) for row in rows)

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    return PagedApi


def extract(wh: Warehouse, fetch: Transport, days: list[dt.date], cap: int = 20) -> tuple[DataFrame, DataFrame]:
    """Reads all lists once and stores them; returns (records, failed lists with the error of each)."""
    wh.spark.dataSource.register(paged_api(fetch, days, cap))
    stored = wh.write(wh.spark.read.format("paged_api").load(), "landing", "extracted_records")
    failed = F.col("error").isNotNull()
    return stored.where(~failed).drop("error"), stored.where(failed).select("endpoint", "day", "error")

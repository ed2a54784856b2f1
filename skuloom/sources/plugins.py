"""Custom source plug-ins. All sources share the same validation, resume and commit logic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple, Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skuloom.functions.sql import with_column_exprs, literal
from skuloom.functions.workers import register_module_by_value
from skuloom.operators.changes import run_struct, run_sort_key
from skuloom.operators.sequences import running_sum, scan
from skuloom.scratch import materialize

register_module_by_value(__name__)


class Delivery(NamedTuple):
    """Rows and batches in the landed tables' schemas; batches may also have an ``etag``."""

    rows: DataFrame
    batches: DataFrame


class Source(Protocol):
    """A source that reads each supplier's pages, resuming from its saved position."""

    name: str

    def pages(self, positions: DataFrame) -> Delivery:
        """Read from ``positions``: the ``next_cursor`` and ``etag`` of each known ``supplier``."""


def with_saved_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each supplier's ``next_cursor`` and ``etag``, defaulting to 0 and an empty etag."""
    joined = df.join(
        positions.select("supplier", "next_cursor", "etag"), "supplier", "left"
    )
    return joined.fillna({"next_cursor": 0, "etag": ""})


@dataclass(frozen=True)
class ArchiveSource:
    """Replays archived batches. Its etag is the sort key of the last batch that staged a page."""

    rows: DataFrame
    batches: DataFrame
    name: str = "archive"

    def pages(self, positions: DataFrame) -> Delivery:
        keyed_batches = with_column_exprs(
            self.batches, place=run_sort_key(run_struct(), "")
        )
        pending = with_saved_position(keyed_batches, positions).where("place > etag")
        ranked = scan(pending, ["supplier"], ["place"], {"turn": running_sum("1")})
        batches = materialize(with_column_exprs(ranked, etag="place"))
        # Only the first batch after an interruption skips the pages that are already staged.
        resume_cursors = batches.where("turn = 1 AND next_cursor <> 0").select(
            "batch_id", "next_cursor"
        )
        rows = self.rows.join(resume_cursors, "batch_id", "left")
        return Delivery(rows.where("coalesce(page >= next_cursor, true)"), batches)


class Page(NamedTuple):
    items: Sequence[Any]
    etag: str = ""
    last_modified: str = ""


class NotModified(Exception):
    """Raised by a page function when the catalog still matches the given etag."""


PageFunction = Callable[[str, int, str], Iterable[Page]]

# One row per item, plus a final status row for each supplier.
_FETCH_SCHEMA = pa.schema(
    {
        "supplier": pa.string(),
        "page": pa.int64(),
        "ordinal": pa.int32(),
        "item": pa.string(),
        "status": pa.string(),
        "error": pa.string(),
        "etag": pa.string(),
        "last_modified": pa.string(),
    }
)


@dataclass(frozen=True)
class PagedSource:
    """Calls ``read(supplier, cursor, etag)`` on the executors for each of ``suppliers``.

    ``read`` yields pages starting at ``cursor``. If it raises, the batch fails, earlier pages stay
    staged and the next ingest resumes after them. An already ingested ``label`` is skipped.
    """

    name: str
    suppliers: DataFrame
    read: PageFunction
    label: str = field(default_factory=lambda: uuid4().hex)

    def pages(self, positions: DataFrame) -> Delivery:
        cursors = with_saved_position(
            self.suppliers.select("supplier").distinct(), positions
        )
        partitioned = cursors.repartition(
            cursors.sparkSession.sparkContext.defaultParallelism
        )
        fetched = partitioned.mapInArrow(
            partial(_fetch_partition, self.read), from_arrow_schema(_FETCH_SCHEMA)
        )
        batch_id = f"concat({literal(f'{self.name}/{self.label}/')}, supplier)"
        landed = materialize(
            with_column_exprs(
                fetched, batch_id=batch_id, created_at="current_timestamp()"
            )
        )
        batches = landed.where("status IS NOT NULL").drop("page", "ordinal", "item")
        return Delivery(landed.where("status IS NULL"), batches)


def _fetch_partition(
    read: PageFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for position in batch.to_pylist():
            for rows in _fetch_catalog_rows(read, **position):
                yield pa.RecordBatch.from_pylist(rows, _FETCH_SCHEMA)


def _fetch_catalog_rows(
    read: PageFunction, supplier: str, next_cursor: int, etag: str
) -> Iterator[list[dict]]:
    status_row = {
        "supplier": supplier,
        "status": "fetched",
        "etag": "",
        "last_modified": "",
    }
    try:
        for page_number, page in enumerate(
            read(supplier, next_cursor, etag), next_cursor
        ):
            payloads = (json.dumps(item, default=str) for item in page.items)
            yield [
                {
                    "supplier": supplier,
                    "page": page_number,
                    "ordinal": ordinal,
                    "item": payload,
                }
                for ordinal, payload in enumerate(payloads)
            ]
            status_row |= {"etag": page.etag, "last_modified": page.last_modified}
    except NotModified:
        return
    except Exception as error:
        status_row |= {"status": "failed", "error": f"{type(error).__name__}: {error}"}
    yield [status_row]

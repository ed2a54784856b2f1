"""Test helpers for converting rows between Python, Parquet and Spark, and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from json import dumps
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skuloom.sources.tables import SCHEMAS
from tests.model.items import build_product


def to_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark, schema, rows):
    """Create a DataFrame from dicts; ``schema`` is a DDL string or a landed table name."""
    return spark.createDataFrame(to_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir, **tables):
    """Write all landed tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def load_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_ancestor_operators(df, text):
    """Return the names of plan operators whose line contains ``text``, plus their ancestors."""
    names, path = set(), []
    for line in get_executed_plan(df).splitlines():
        node_text = line.lstrip(" :+-")
        depth = len(line) - len(node_text)
        path = [
            *(node for node in path if node[0] < depth),
            (depth, node_text.partition(" ")[0]),
        ]
        if text in line:
            names.update(name for _, name in path)
    return names


def collect_scan_metrics(df):
    """Execute ``df`` and sum its file scan metrics. The plan must not contain an exchange."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [scans.apply(index).metrics() for index in range(scans.size())]
    names = ("numFiles", "numOutputRows")
    return {
        name: sum(metrics.apply(name).value() for metrics in scan_metrics)
        for name in names
    }


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.selectExpr(*columns).collect()), key=repr)


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        return tuple(
            sorted(
                (key, _normalize_for_comparison(child)) for key, child in value.items()
            )
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, comparing floats to 12 significant digits."""
    actual, expected = (
        Counter(map(_normalize_for_comparison, rows)) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:2]}\n"
            f"{len(missing)} of {expected.total()} lacking, such as {missing[:2]}"
        )


def day(offset):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=offset)


def item(external_id, **overrides):
    """Build a valid supplier item with optional field overrides."""
    defaults = {
        "sku": "HB-8",
        "name": "Hex bolt",
        "brand": "Ferro",
        "price": "2,40",
        "stock": "9",
    }
    return {
        "external_id": external_id,
        "currency": "€",
        "unit": "Box",
        **defaults,
        **overrides,
    }


def make_stored_rows(listings):
    """Convert listings to rows of the exported products table."""
    products = (
        build_product(listing["supplier"], item(**listing)) for listing in listings
    )
    return [
        p | {"payload": dumps(p, sort_keys=True), "missing": False} for p in products
    ]


def make_landed_batch(batch_id, supplier, created_at, pages, status="fetched"):
    """Build a batch row and its landed rows; ``pages`` maps page numbers to item lists."""
    batch = {"batch_id": batch_id, "supplier": supplier}
    rows = [
        batch
        | {
            "page": page,
            "ordinal": ordinal,
            "item": dumps(value),
            "fetched_at": created_at,
        }
        for page, items in pages.items()
        for ordinal, value in enumerate(items)
    ]
    return batch | {"status": status, "created_at": created_at}, rows


def landed(spark, *batches):
    """Build the feed rows and crawl batches DataFrames from ``make_landed_batch`` results."""
    rows_df = frame(spark, "feed_rows", [row for _, rows in batches for row in rows])
    return rows_df, frame(spark, "crawl_batches", [batch for batch, _ in batches])

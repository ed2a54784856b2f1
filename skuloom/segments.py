"""Table definitions and the Parquet layout of their segments, optimized for key lookups.

A clustered table is sorted and written in small row groups with min/max statistics. It may also be
*sharded* into directories by a hash of its first cluster column, and *bucketed* by Spark on all
cluster columns. Key lookups then prune directories, buckets and row groups, and bucketed joins need
no shuffle. Min/max statistics prune poorly on secondary cluster columns, so they get Bloom filters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from skuloom.functions.sql import with_column_exprs, literal, aggregate_by
from skuloom.metrics import Counts, observe_metrics
from skuloom.scratch import WRITE_OPTIONS

# Limits on the keys collected to the driver. Larger key sets would touch most files anyway.
MAX_LOOKUP_KEYS = 5_000
MAX_LOOKUP_KEY_BYTES = 4_096

# The longest IN list that Spark pushes down to Parquet as individual values, and the maximum
# number of values that it can handle in one scan's predicate.
_VALUES_PER_IN_LIST = 10
_VALUES_PER_SCAN = 1_000

# Every scanned row is compared with each pushed-down value. Beyond a few keys, pushdown only pays
# off if the table has several row groups per key, so that most row groups are skipped.
_MIN_PUSHDOWN_KEY_LIMIT = 100
_ROW_GROUPS_PER_PUSHDOWN_KEY = 4

# A row group this small takes one read, the same as checking its dictionary or column index.
_ROWS_PER_READ = 1_000
_STATS_FILTER_ONLY_OPTIONS = {
    f"parquet.filter.{name}.enabled": False for name in ("dictionary", "columnindex")
}

_ROWS_PER_FILE = 100_000
_MAX_SHARDS = 4_096


@dataclass(frozen=True)
class Table:
    """A stored table definition. Tables with a ``key`` are upserted; others are append-only.

    * ``columns``, ``optional``: ``name TYPE`` definitions. Writers may omit optional columns.
    * ``cluster_by``, ``group_rows``: the sort order within files, and the rows per row group.
    * ``shards``: the minimum number of shard directories per segment; larger segments get more.
    * ``prehashed``: the first cluster column is already a 64-bit hash, so shards are ranges of it.
    * ``netted_by``: a column summed over otherwise identical rows; zero-sum rows are dropped.
    * ``serial``: an integer column whose maximum is recorded on every write.
    * ``holds``: a predicate selecting the table's rows, if its files also serve another purpose.
    * ``counters``: named aggregates reported on every write of new rows.
    """

    name: str
    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    group_rows: int = 10_000
    shards: int = 0
    prehashed: bool = False
    bucketed: bool = False
    netted_by: str | None = None
    serial: str | None = None
    holds: str = "true"
    counters: tuple[tuple[str, str], ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(self.columns + self.optional)

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet().limit(0)

    def conform(self, df: DataFrame, keep_others: bool = False) -> DataFrame:
        """Select the table's columns and cast them to their declared types."""
        input_columns, cast_exprs = df.columns, {}
        for column in self.columns + self.optional:
            name, data_type = column.split(" ", 1)
            value = (
                "NULL"
                if column in self.optional and name not in input_columns
                else name
            )
            cast_exprs[name] = f"CAST({value} AS {data_type}) AS {name}"
        extra_columns = [
            name for name in input_columns if keep_others and name not in cast_exprs
        ]
        return df.selectExpr(*cast_exprs.values(), *extra_columns)


class Segment(NamedTuple):
    """The output directory of a single write, with its layout metadata."""

    path: str
    rows: int
    shards: int
    buckets: int
    last_serial: int | None = None


class LookupKeys(NamedTuple):
    """A small set of keys on the leading cluster ``columns``, with shard and bucket hashes."""

    columns: Sequence[str]
    keys: Sequence[Row]

    def worth_seeking(self, table: Table, segments: Sequence[Segment]) -> bool:
        """Return whether to prune row groups by key instead of testing all rows against a set."""
        row_groups = sum(segment.rows for segment in segments) // table.group_rows
        return len(self.keys) <= max(
            _MIN_PUSHDOWN_KEY_LIMIT, row_groups // _ROW_GROUPS_PER_PUSHDOWN_KEY
        )

    def condition(self, pushdown: bool = True) -> str:
        """Build a SQL predicate for the keys.

        Parquet treats a long IN list as one range when pruning, so ``pushdown`` uses short lists.
        """
        values = {column: {key[column] for key in self.keys} for column in self.columns}
        use_short_lists = (
            pushdown and sum(map(len, values.values())) <= _VALUES_PER_SCAN
        )

        def build_predicate(column: str) -> str:
            non_null = sorted(values[column] - {None})
            sql_values = (
                literal(value) if isinstance(value, str) else f"{value}L"
                for value in non_null
            )
            in_lists = batched(
                sql_values, _VALUES_PER_IN_LIST if use_short_lists else MAX_LOOKUP_KEYS
            )
            clauses = [f"{column} IN ({', '.join(in_list)})" for in_list in in_lists]
            return " OR ".join(
                [*clauses, f"{column} IS NULL" if None in values[column] else "false"]
            )

        return " AND ".join(f"({build_predicate(column)})" for column in self.columns)

    def in_parts(self, table: Table) -> list[LookupKeys]:
        """Split the keys into batches small enough for exact predicate pushdown in one scan each.

        Composite keys are not split, because a row could match several batches. Keys are sorted by
        shard, so different batches rarely open the same files.
        """
        if len(self.columns) > 1 or not self.keys:
            return [self]
        sorted_keys = sorted(self.keys, key=lambda key: self._place(table, key))
        return [
            self._replace(keys=batch)
            for batch in batched(sorted_keys, _VALUES_PER_SCAN)
        ]

    def file_pattern(self, table: Table, segment: Segment) -> str:
        """Build a regex matching the paths of the segment's files that may contain the keys."""
        shard_pattern = bucket_pattern = ""
        if segment.shards:
            shard_ids = {
                self._place(table, key) * segment.shards >> 32 for key in self.keys
            }
            shard_pattern = f"_shard=(?:{'|'.join(map(str, shard_ids))})/"
        if segment.buckets and len(self.columns) == len(table.cluster_by):
            bucket_ids = {key["_bucket"] % segment.buckets for key in self.keys}
            bucket_pattern = f"[^/]*_0*(?:{'|'.join(map(str, bucket_ids))})[.]"
        return f"/{segment.path}/{shard_pattern}{bucket_pattern}[^/]*$"

    def _place(self, table: Table, key: Row) -> int:
        """Return the upper 32 bits of the key's shard hash."""
        return key[self.columns[0] if table.prehashed else "_shard"] % 2**64 >> 32


def collect_lookup_keys(df: DataFrame, columns: Sequence[str]) -> LookupKeys | None:
    """Collect distinct keys for the longest prefix of ``columns`` within the limits, or None.

    A single oversized key disqualifies a prefix, which bounds the bytes collected to the driver.
    """
    for prefix_length in range(len(columns), 0, -1):
        prefix = columns[:prefix_length]
        hash_exprs = (
            f"xxhash64({prefix[0]}) AS _shard",
            f"hash({', '.join(prefix)}) AS _bucket",
        )
        within_limit = f"octet_length(concat_ws('', {', '.join(prefix)})) <= {MAX_LOOKUP_KEY_BYTES}"
        key_exprs = (
            f"IF({within_limit}, {column}, NULL) AS {column}" for column in prefix
        )
        keys_df = df.selectExpr(*key_exprs, f"{within_limit} AS _fits").distinct()
        keys = keys_df.selectExpr("*", *hash_exprs).take(MAX_LOOKUP_KEYS + 1)
        if len(keys) <= MAX_LOOKUP_KEYS and all(key["_fits"] for key in keys):
            return LookupKeys(prefix, keys)
    return None


def sum_net_amounts(df: DataFrame, amount_col: str) -> DataFrame:
    """Sum ``amount_col`` grouped by all other columns, and drop groups that net to zero."""
    group_cols = [column for column in df.columns if column != amount_col]
    return aggregate_by(
        df, group_cols, **{amount_col: f"int(sum({amount_col}))"}
    ).filter(f"{amount_col} <> 0")


class SegmentFiles:
    """Writes and reads the segments under one location."""

    def __init__(self, spark: SparkSession, location: str, buckets: int) -> None:
        self.spark = spark
        self.location = location
        self.buckets = buckets
        self._in_buckets = lru_cache(maxsize=64)(self._open_in_buckets)

    def write(
        self,
        table: Table,
        df: DataFrame,
        path: str,
        expected_rows: int,
        in_buckets: bool,
    ) -> tuple[Segment, Counts]:
        """Write a new segment and return it with the table counters observed during the write."""
        sort_cols = table.cluster_by
        buckets = self.buckets if table.bucketed else 0
        target_shards = min(
            expected_rows // (_ROWS_PER_FILE * max(buckets, 1)), _MAX_SHARDS
        )
        shards = table.shards and max(table.shards, target_shards)
        partition_cols = list(table.partition_by)
        if shards:
            df = with_column_exprs(df, _shard=shard_expr(table, shards))
            partition_cols = [*partition_cols, "_shard"]
        if not in_buckets:
            df = _repartition_for_write(table, df, buckets)
        metric_exprs = dict(table.counters, rows=f"count_if({table.holds})")
        if table.serial:
            metric_exprs["last_serial"] = f"max({table.serial})"
        df, get_metrics = observe_metrics(df, **metric_exprs)
        if sort_cols and not buckets:
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)

        writer = df.write.format("parquet").partitionBy(partition_cols)
        writer.options(**WRITE_OPTIONS)
        writer.options(path=f"{self.location}/{path}", **_parquet_options(table))
        if buckets:
            with self._passing_table() as name:
                writer.bucketBy(buckets, sort_cols).sortBy(sort_cols).saveAsTable(name)
        else:
            writer.save()
        metrics = get_metrics()
        row_count = metrics.pop("rows")
        last_serial = metrics.pop("last_serial", None)
        return Segment(path, row_count, shards, buckets, last_serial), metrics

    def read(
        self,
        table: Table,
        segments: Sequence[Segment],
        lookup_keys: LookupKeys | None = None,
    ) -> DataFrame:
        """Read and merge ``segments``. With ``lookup_keys``, return at least the matching rows."""
        if not (table.key and segments):
            df = self.read_all(table, segments, lookup_keys)
            return sum_net_amounts(df, table.netted_by) if table.netted_by else df
        if table.bucketed:
            segment_dfs = [
                _filter_by_lookup_keys(
                    table, self._in_buckets(table, x), [x], lookup_keys
                )
                for x in segments
            ]
        else:
            segment_dfs = [
                self.read_all(table, [segment], lookup_keys) for segment in segments
            ]
        return _merge_segments(
            table, [table.conform(segment_df) for segment_df in segment_dfs]
        )

    def read_all(
        self,
        table: Table,
        segments: Sequence[Segment],
        lookup_keys: LookupKeys | None = None,
    ) -> DataFrame:
        """Read all written rows, including those superseded or cancelled by later rows."""
        if not segments:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema)
        if table.group_rows <= _ROWS_PER_READ:
            reader.options(**_STATS_FILTER_ONLY_OPTIONS)
        paths = (f"{self.location}/{segment.path}" for segment in segments)
        df = reader.parquet(*paths, recursiveFileLookup=not table.partition_by)
        pushdown = lookup_keys and lookup_keys.worth_seeking(table, segments)
        key_batches = lookup_keys.in_parts(table) if pushdown else [lookup_keys]
        return reduce(
            DataFrame.union,
            (
                _filter_by_lookup_keys(table, df, segments, batch)
                for batch in key_batches
            ),
        )

    def join_by_shard(self, table: Table, segment: Segment, df: DataFrame) -> DataFrame:
        """Join on the first cluster column. A filtered, broadcast ``df`` enables shard pruning."""
        reader = self.spark.read.schema(f"{table.schema}, _shard INT")
        sharded_df = with_column_exprs(df, _shard=shard_expr(table, segment.shards))
        segment_df = reader.parquet(f"{self.location}/{segment.path}")
        return segment_df.join(sharded_df, ["_shard", table.cluster_by[0]]).drop(
            "_shard"
        )

    def _open_in_buckets(self, table: Table, segment: Segment) -> DataFrame:
        columns = ", ".join(table.cluster_by)
        with self._passing_table() as name:
            self.spark.sql(f"""CREATE TABLE {name} ({table.schema}) USING parquet
                    OPTIONS (recursiveFileLookup true)
                    CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {segment.buckets} BUCKETS
                    LOCATION {literal(f"{self.location}/{segment.path}")}""")
            return self.spark.table(name)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
        """
        name = f"skuloom_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def shard_expr(table: Table, shards: int) -> str:
    """Build a SQL expression for a row's shard id, splitting the hash space into equal ranges."""
    hash_expr = (
        table.cluster_by[0] if table.prehashed else f"xxhash64({table.cluster_by[0]})"
    )
    return f"int(shiftright(shiftrightunsigned({hash_expr}, 32) * {shards}, 32))"


def _repartition_for_write(table: Table, df: DataFrame, buckets: int) -> DataFrame:
    """Co-locate each output file's rows. Where keys may repeat, rebalancing splits skewed keys."""
    if not buckets:
        return df.hint("rebalance", "_shard") if table.shards else df
    if table.key:
        return df.repartition(buckets, *table.cluster_by)
    bucket_expr = f"pmod(hash({', '.join(table.cluster_by)}), {buckets})"
    return (
        with_column_exprs(df, _bucket=bucket_expr)
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def _parquet_options(table: Table) -> dict[str, int | bool]:
    options = (
        {"parquet.block.row.count.limit": table.group_rows} if table.cluster_by else {}
    )
    for column in table.cluster_by[1:]:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = table.group_rows
        options[f"parquet.enable.dictionary#{column}"] = False
    return options


def _filter_by_lookup_keys(
    table: Table,
    df: DataFrame,
    segments: Sequence[Segment],
    lookup_keys: LookupKeys | None,
) -> DataFrame:
    if lookup_keys is None:
        return df.filter(table.holds)
    path_regex = literal(
        "|".join(lookup_keys.file_pattern(table, segment) for segment in segments)
    )
    pruned_df = df.filter(f"_metadata.file_path RLIKE {path_regex}")
    condition = lookup_keys.condition(lookup_keys.worth_seeking(table, segments))
    return pruned_df.filter(f"{condition} AND {table.holds}")


def _merge_segments(table: Table, segment_dfs: list[DataFrame]) -> DataFrame:
    """Return each key's row from the latest segment that contains it.

    The first segment is usually far larger than the rest, so it only goes through an anti join.
    Bucketed segments are merged bucket by bucket, without a shuffle.
    """
    base_df, *delta_dfs = segment_dfs
    if not delta_dfs:
        return base_df
    ranked_dfs = (
        df.selectExpr("*", f"{rank} AS _segment") for rank, df in enumerate(delta_dfs)
    )
    updates_df = latest_df = reduce(DataFrame.unionByName, ranked_dfs)
    if len(delta_dfs) > 1:
        last_segment_expr = (
            f"max(_segment) OVER (PARTITION BY {', '.join(table.key)}) AS _last"
        )
        latest_df = updates_df.selectExpr("*", last_segment_expr).filter(
            "_segment = _last"
        )
    updates_df = updates_df.hint("merge") if table.bucketed else updates_df
    unchanged_df = base_df.join(updates_df, list(table.key), "left_anti")
    return unchanged_df.unionByName(latest_df.drop("_segment", "_last"))

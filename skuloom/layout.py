"""Table definitions for a catalog store."""

from __future__ import annotations

from skuloom.functions.product import KEY_COLUMNS
from skuloom.matching.keys import MATCH_KEY_TYPE
from skuloom.operators.changes import CHANGE_KINDS, RUN_TYPE
from skuloom.segments import Table

RUN_COLUMN = f"run {RUN_TYPE}"
PRODUCT_KEY_COLUMNS = ("supplier STRING", "external_id STRING")
DECISION = (
    "decision STRING",
    "confidence DOUBLE",
    "canonical_supplier STRING",
    "canonical_id STRING",
    "candidate_count BIGINT",
)

# Options for tables with one row per product. Each supplier's rows are stored in one directory.
PRODUCT_TABLE_OPTIONS = {
    "key": KEY_COLUMNS,
    "cluster_by": KEY_COLUMNS,
    "bucketed": True,
    "shards": 4,
}

# Runs not yet processed by a commit. A run is one attempt to read a catalog. Its status is
# skipped, failed, ready (fully staged) or committed, and `position` is the source position after
# its last staged page.
OPEN_RUNS = Table(
    "open_runs",
    (
        RUN_COLUMN,
        "supplier STRING",
        "status STRING",
        "outcome STRING",
        "pages_staged BIGINT",
        "rows_staged BIGINT",
        "position STRUCT<next_cursor: BIGINT, etag: STRING, last_modified: STRING>",
    ),
    optional=(
        "error STRING",
        "source_fingerprint STRING",
        """failure STRUCT<page: BIGINT, cause: STRING, ordinal: INT, detail: STRING,
                          status_code: INT, attempts: BIGINT>""",
    ),
)

# All runs, clustered by a hash of their batch id. `applied_in` is the commit that applied a run's
# staged rows, and `matched` indicates whether that commit ran matching on them.
RUNS = Table(
    "runs",
    (*OPEN_RUNS.columns, "batch_hash BIGINT"),
    optional=(*OPEN_RUNS.optional, f"applied_in {RUN_TYPE}", "matched BOOLEAN"),
    key=("run",),
    cluster_by=("batch_hash",),
    prehashed=True,
    counters=(
        ("pages_ingested", "sum(IF(applied_in IS NULL, pages_staged, 0))"),
        ("runs_failed", "count_if(applied_in IS NULL AND status = 'failed')"),
        (
            "runs_completed",
            "count_if(status = 'committed' OR outcome = 'not_modified')",
        ),
    ),
)

# Crawl state per supplier: the next crawl's cursor, set by the run `moved_in`, and the HTTP cache
# validators to send, set by the run `fetched_in`. `recorded_in` is the store version that saved
# the outcome of `last_run`.
STATES = Table(
    "states",
    (
        "supplier STRING",
        "next_cursor BIGINT",
        "completed BOOLEAN",
        "etag STRING",
        "last_modified STRING",
        "last_outcome STRING",
        "source_fingerprint STRING",
        *(f"{name} {RUN_TYPE}" for name in ("moved_in", "fetched_in", "last_run")),
        "recorded_in BIGINT",
    ),
    key=("supplier",),
    cluster_by=("supplier",),
)

# One row per staged page, with the source position after it and a digest of its raw items.
CHECKPOINTS = Table(
    "checkpoints",
    (
        RUN_COLUMN,
        "supplier STRING",
        "step BIGINT",
        "page BIGINT",
        "item_count BIGINT",
        "next_page BIGINT",
        "etag STRING",
        "last_modified STRING",
        "source_fingerprint STRING",
    ),
)

# Valid rows of ready runs; the next commit applies them all. `step` orders the pages of a run.
READY_ROWS = Table(
    "ready_rows",
    (RUN_COLUMN, "step BIGINT", "ordinal INT", *PRODUCT_KEY_COLUMNS, "payload STRING"),
)

# Valid rows of other runs, sharded by run and kept until a later run of the supplier applies them.
# Commits never rewrite them: applied rows are removed on compaction or once no pending rows remain.
STAGED = Table("staged", READY_ROWS.columns, cluster_by=("run",), shards=32)

QUARANTINE = Table(
    "quarantine",
    (
        "batch_id STRING",
        "page BIGINT",
        "ordinal INT",
        "fault STRING",
        "supplier STRING",
    ),
    optional=("detail STRING", "item STRING"),
)

# The four matching fields are copied out of the payload, so matching never reads or parses it.
# `listed_in` is the store version since which the product has been live with those fields.
PRODUCTS = Table(
    "products",
    (
        *PRODUCT_KEY_COLUMNS,
        "payload STRING",
        "fingerprint STRING",
        "missing BOOLEAN",
        "versions BIGINT",
        "sku STRING",
        "manufacturer_sku STRING",
        "brand STRING",
        "name STRING",
        "listed_in BIGINT",
    ),
    optional=(f"last_run {RUN_TYPE}",),
    **PRODUCT_TABLE_OPTIONS,
)

# One snapshot per applied row. `staged_in` differs from `run` for rows that were carried over. For
# rows imported from another store, `snapshot_id` is the only optional column populated.
SNAPSHOTS = Table(
    "snapshots",
    (RUN_COLUMN, *PRODUCT_KEY_COLUMNS, "payload STRING", "fingerprint STRING"),
    optional=(
        f"staged_in {RUN_TYPE}",
        "step BIGINT",
        "ordinal INT",
        "occurrence INT",
        "version_no BIGINT",
        "snapshot_id BIGINT",
    ),
    cluster_by=KEY_COLUMNS,
    bucketed=True,
    holds="run IS NOT NULL",
)

DELTAS = Table(
    "deltas",
    (RUN_COLUMN, *PRODUCT_KEY_COLUMNS, "occurrence INT", "kind STRING"),
    cluster_by=KEY_COLUMNS,
    bucketed=True,
    counters=tuple(
        (f"deltas_{kind}", f"count_if(kind = '{kind}')") for kind in CHANGE_KINDS
    ),
)

MATCHES = Table(
    "matches",
    (RUN_COLUMN, *PRODUCT_KEY_COLUMNS, "occurrence INT", *DECISION),
    counters=tuple(
        (f"matches_{decision.lower()}", f"count_if(decision = '{decision}')")
        for decision in ("MATCH", "MANUAL_REVIEW", "NO_MATCH")
    ),
)

# Imported or manually created reviews store `candidates` as JSON. Reviews queued by a commit store
# `tied_keys` instead, whose products are listed once in MATCH_CANDIDATES with the same `queued_in`,
# so n tied products take n rows rather than n lists of n ids.
REVIEWS = Table(
    "reviews",
    ("review_id BIGINT", "source_key STRING", "decision STRING"),
    optional=(
        "candidates STRING",
        "resolution STRING",
        "raised_by BIGINT",
        "answered_by BIGINT",
        "answered_at TIMESTAMP",
        RUN_COLUMN,
        "supplier STRING",
        "confidence DOUBLE",
        f"tied_keys ARRAY<{MATCH_KEY_TYPE}>",
        "queued_in BIGINT",
    ),
    key=("review_id",),
    cluster_by=("review_id",),
    serial="review_id",
)

MATCH_CANDIDATES = Table(
    "contenders",
    (
        "queued_in BIGINT",
        f"match_key {MATCH_KEY_TYPE}",
        *PRODUCT_KEY_COLUMNS,
        f"valid_from {RUN_TYPE}",
        f"valid_to {RUN_TYPE}",
    ),
)

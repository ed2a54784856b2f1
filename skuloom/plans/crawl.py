"""Web source crawls: request validation, pagination, data checks, staging, commit and checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions import http
from skuloom.functions.json_digest import source_fingerprint
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, safe_ratio, aggregate_by, utc_date
from skuloom.jobs import job
from skuloom.layout import CHECKPOINTS, DELTAS, RUNS, STATES
from skuloom.matching.decisions import Matcher, decide
from skuloom.operators import gate
from skuloom.operators.chains import PAGE_KEY
from skuloom.operators.changes import CHANGE_KINDS, run_struct, with_change_counts
from skuloom.operators.sequences import group_sum, running_sum, scan
from skuloom.operators.skew import groups_within
from skuloom.plans import views
from skuloom.plans.commit import commit, stage_runs
from skuloom.plans.runs import read_recorded_runs
from skuloom.scratch import materialize, scratch_scope, materialize_with_metrics
from skuloom.sources import feeds
from skuloom.sources.fetch import Fetcher
from skuloom.sources.plugins import with_saved_position
from skuloom.sources.tables import read_table, read_tables
from skuloom.store import Store, Transaction


def stage_crawls(
    changes: Transaction,
    requests: DataFrame,
    responses: DataFrame,
    kinds: Sequence[str],
    allowlist: http.Allowlist | None,
) -> None:
    """Traverse, validate and stage the pages of requests of ``kinds`` not yet in the store."""
    store = changes.store
    requests = feeds.filter_by_source_kind(requests, kinds)
    recorded_runs = read_recorded_runs(store, requests, feeds.EFFECTIVE_BATCH_ID)
    requested_runs = with_column_exprs(
        requests,
        run=run_struct(
            *feeds.get_crawl_order_columns(requests), feeds.EFFECTIVE_BATCH_ID
        ),
    )
    requests, request_metrics = materialize_with_metrics(
        requested_runs.join(recorded_runs, "run", "left_anti").drop("run")
    )
    if not request_metrics["rows"]:
        return

    pages = feeds.read_pages(requests, responses, kinds, source_fingerprint)
    checked_pages, metrics = materialize_with_metrics(
        feeds.check_pages(pages, feeds.sum_body_bytes(responses))
    )
    with groups_within(request_metrics["rows"] + metrics["rows"]):
        traversal = materialize(
            feeds.traverse_pages_until_error(requests, checked_pages)
        )
        outcomes = feeds.resolve_crawl_outcomes(
            requests, traversal, _committed_batch_ids(recorded_runs), allowlist
        )
    status_expr = """CASE WHEN outcome = 'committed' THEN 'ready'
                     WHEN outcome IN ('schema_changed', 'source_unavailable') THEN 'failed'
                     ELSE 'skipped' END"""
    pending_rows_expr = "sum(IF(status = 'ready', 0, rows_staged))"
    runs, metrics = materialize_with_metrics(
        with_column_exprs(_with_error_message(outcomes, responses), status=status_expr),
        waiting=pending_rows_expr,
    )

    admitted_runs = runs.filter("outcome NOT IN ('rejected', 'duplicate')")
    crawled_runs = admitted_runs.select("request_id", "run", "status")
    visited_pages = checked_pages.join(
        traversal.select(*PAGE_KEY, "step"), PAGE_KEY
    ).join(crawled_runs, "request_id")
    valid_rows = visited_pages.filter("faulty_items = 0 AND ordinal IS NOT NULL")
    violations = with_column_exprs(
        gate.explode_violations(visited_pages), batch_id="run.batch_id"
    )
    stage_runs(changes, runs, valid_rows, violations, metrics["waiting"])
    changes.append(
        CHECKPOINTS,
        traversal.filter("page_state = 'ok'").join(crawled_runs, "request_id"),
    )


def _with_error_message(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the failed page's attempt count to each ``failure`` and format an ``error`` message."""
    attempts = aggregate_by(responses, PAGE_KEY, attempts="count(DISTINCT response_id)")
    return with_column_exprs(
        with_column_exprs(outcomes, page="failure.page").join(
            attempts, PAGE_KEY, "left"
        ),
        failure="IF(failure IS NULL, NULL, struct(failure.*, coalesce(attempts, 0) AS attempts))",
        error="""concat('page ', page, ', status ', coalesce(string(failure.status_code), 'none'),
                        ': ', failure.cause,
                        coalesce(concat(' in item ', failure.ordinal), ''),
                        coalesce(concat(' (', nullif(failure.detail, ''), ')'), ''))""",
    )


def ingest_crawls(
    store: Store,
    requests: DataFrame,
    responses: DataFrame,
    kinds: Sequence[str] = feeds.ALL_KINDS,
    allowlist: http.Allowlist | None = None,
    matcher: Matcher | None = decide,
) -> None:
    """Stage and commit landed crawls to ``store``. This operation is idempotent."""
    with store.transaction() as changes:
        stage_crawls(changes, requests, responses, kinds, allowlist)
    commit(store, matcher)


def get_crawl_outcomes(store: Store, requested_at: datetime | None = None) -> DataFrame:
    """Return each crawl's outcome, counts and error, optionally filtered by ``requested_at``."""
    run_filter = (
        F.lit(True) if requested_at is None else F.col("run.started_at") == requested_at
    )
    runs, change_log = (
        store.read(table).filter(run_filter) for table in (RUNS, DELTAS)
    )
    return with_change_counts(runs, change_log).selectExpr(
        "run.serial AS request_id",
        "run.started_at AS requested_at",
        "run.batch_id",
        "supplier",
        "outcome",
        "pages_staged",
        "rows_staged",
        *CHANGE_KINDS,
        "error",
    )


class RequestRejectedError(ValueError):
    """Raised when a request has no supplier or its host is not in the allowlist."""


def crawl_all(
    store: Store,
    targets: DataFrame,
    fetcher: Fetcher | None = None,
    allowlist: http.Allowlist = http.LOCAL_HOSTS,
) -> DataFrame:
    """Fetch and ingest web sources from their saved positions, and return the outcomes.

    ``targets`` has the columns ``supplier``, ``source_kind``, ``url`` and a nullable ``batch_id``.
    Nothing is fetched for a host outside the allowlist or a batch id that is already committed.
    """
    now = datetime.now(UTC)
    with scratch_scope(store.spark):
        resumed_targets = with_saved_position(targets, store.read(STATES))
        resumed_targets = resumed_targets.withColumn("requested_at", F.lit(now))
        requests = materialize(
            with_column_exprs(
                resumed_targets,
                request_id="monotonically_increasing_id()",
                start_page="next_cursor",
            )
        )
        valid_requests = feeds.validate_requests(requests, allowlist).filter(
            "verdict = 'admitted'"
        )
        pending_requests = valid_requests.join(
            _committed_batch_ids(read_recorded_runs(store, valid_requests)),
            "batch_id",
            "left_anti",
        )
        ingest_crawls(
            store,
            requests,
            (fetcher or Fetcher()).land(pending_requests),
            allowlist=allowlist,
        )
    return get_crawl_outcomes(store, now)


def crawl(
    store: Store,
    supplier: str,
    url: str,
    batch_id: str | None = None,
    source_kind: str = "internal",
    fetcher: Fetcher | None = None,
    allowlist: http.Allowlist = http.LOCAL_HOSTS,
) -> DataFrame:
    """Run ``crawl_all`` for a single source.

    Raises ``RequestRejectedError`` before any network call if the request fails validation.
    """
    target = store.spark.sql(
        """SELECT string(?) AS supplier, string(?) AS source_kind,
                  string(?) AS url, string(?) AS batch_id""",
        args=[supplier, source_kind, url, batch_id],
    )
    verdict = target.selectExpr(
        feeds.admission_verdict_expr(http.host("url"), allowlist)
    ).first()[0]
    if verdict != "admitted":
        raise RequestRejectedError(
            f"cannot crawl {url!r} for supplier {supplier!r}: {verdict}"
        )
    return crawl_all(store, target, fetcher, allowlist)


def _committed_batch_ids(runs: DataFrame) -> DataFrame:
    return (
        runs.filter("status IN ('ready', 'committed')")
        .select("run.batch_id")
        .distinct()
    )


def _build_crawl_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kinds: Sequence[str],
    matcher: Matcher | None = decide,
) -> Store:
    store = Store(spark, output_dir)
    landing_tables = read_tables(spark, data_dir, "crawl_requests", "feed_responses")
    ingest_crawls(store, *landing_tables, kinds=kinds, matcher=matcher)
    return store


@job
def admit_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate crawl requests against the host allowlist and assign batch ids to admitted ones."""
    return feeds.validate_requests(
        read_table(spark, data_dir, "crawl_requests")
    ).selectExpr(
        "request_id",
        "host",
        "verdict",
        "IF(verdict = 'admitted', effective_batch_id, NULL) AS effective_batch_id",
        "verdict = 'admitted' AND coalesce(batch_id, '') = '' AS batch_id_generated",
    )


@job
def crawl_json_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest crawls of paginated JSON sources and report each request's outcome."""
    outcomes = get_crawl_outcomes(
        _build_crawl_store(spark, data_dir, output_dir, feeds.JSON_KINDS)
    )
    return outcomes.drop("requested_at", "batch_id", "error")


@job
def crawl_html_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest product cards from crawled shop pages and return the committed products."""
    store = _build_crawl_store(spark, data_dir, output_dir, ["html"])
    return views.products(store, "versions", "last_run.serial AS last_request_id")


@job
def crawl_dynamic_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rows captured from JavaScript-rendered shops and return the change log."""
    change_log = _build_crawl_store(spark, data_dir, output_dir, ["dynamic"]).read(
        DELTAS
    )
    return change_log.selectExpr(
        "run.serial AS request_id", *KEY_COLUMNS, "occurrence", "kind"
    )


@job
def crawl_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all crawls and return each supplier's crawl state, with its resume cursor and ETag."""
    store = _build_crawl_store(
        spark, data_dir, output_dir, feeds.ALL_KINDS, matcher=None
    )
    return store.read(STATES).select(
        "supplier", "next_cursor", "completed", "etag", "last_modified", "last_outcome"
    )


@job
def crawl_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all crawls and report the page, status code and cause of each failure."""
    runs = _build_crawl_store(
        spark, data_dir, output_dir, feeds.ALL_KINDS, matcher=None
    ).read(RUNS)
    return runs.filter("failure IS NOT NULL").selectExpr(
        "run.serial AS request_id",
        "supplier",
        "upper(outcome) AS error_code",
        "failure.*",
    )


@job
def crawl_checkpoint_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all crawls and list each staged page, its fingerprint and the commit that applied it."""
    store = _build_crawl_store(
        spark, data_dir, output_dir, feeds.ALL_KINDS, matcher=None
    )
    measures = {"checkpoint_no": running_sum("1"), "checkpoints": group_sum("1")}
    numbered_checkpoints = scan(
        store.read(CHECKPOINTS), ["supplier"], ["run", "step"], measures
    )
    return numbered_checkpoints.join(
        store.read(RUNS).select("run", "applied_in"), "run"
    ).selectExpr(
        "run.serial AS request_id",
        "page",
        "supplier",
        "checkpoint_no",
        "checkpoint_no = checkpoints AS is_current",
        "item_count AS rows_staged",
        "applied_in.serial AS commit_request_id",
        "source_fingerprint",
    )


@job
def crawl_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, failed and skipped crawls and their pages by date and source kind."""
    requests, responses = read_tables(
        spark, data_dir, "crawl_requests", "feed_responses"
    )
    checked_pages = feeds.check_pages(
        feeds.read_pages(requests, responses), feeds.sum_body_bytes(responses)
    )
    traversal = feeds.traverse_pages_until_error(
        requests, materialize(checked_pages.drop("payload", "item"))
    )
    runs = with_column_exprs(
        feeds.resolve_crawl_outcomes(requests, traversal),
        run_date=utc_date("run.started_at"),
    )
    counters = aggregate_by(
        runs,
        ["source_kind", "run_date"],
        requests="count(*)",
        runs_completed="count_if(outcome IN ('committed', 'not_modified'))",
        runs_failed="count_if(outcome IN ('schema_changed', 'source_unavailable'))",
        runs_skipped="count_if(outcome IN ('rejected', 'duplicate'))",
        pages_ingested="sum(pages_staged)",
        pages_in_committed_runs="sum(IF(outcome = 'committed', pages_staged, 0))",
    )
    return with_column_exprs(
        counters, error_rate=safe_ratio("runs_failed", "runs_failed + runs_completed")
    )

"""Ingestion and reporting for public catalog search pages."""

from __future__ import annotations

from time import perf_counter, time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import product
from skuloom.functions.sql import with_column_exprs, literal, safe_ratio, aggregate_by
from skuloom.jobs import job
from skuloom.layout import DELTAS, MATCHES, PRODUCTS, RUN_COLUMN
from skuloom.matching.decisions import decide
from skuloom.matching.rules import DECISION_COUNTS
from skuloom.operators.changes import CHANGE_KINDS, run_struct, with_change_counts
from skuloom.operators.sequences import lag, running_sum, scan, scan_all
from skuloom.operators.skew import semi_join, join_lookup, anti_join
from skuloom.plans.commit import prepare_commit, stage_runs
from skuloom.plans.pages import PROVENANCE_HEADERS, provenance_columns
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources import catalogs
from skuloom.sources.catalogs import DESCRIPTION_COLUMNS, SKIP_REASONS, CatalogRegistry
from skuloom.sources.tables import read_table
from skuloom.store import Store, Transaction

# Response metadata for each run and registered source, without the body. `outcome` equals the
# verdict, or is superseded for an accepted response that arrived too late to be applied.
OBSERVATIONS = Table(
    "catalog_observations",
    (
        RUN_COLUMN,
        "run_id BIGINT",
        "source_slug STRING",
        "source_label STRING",
        "base_url STRING",
        "product_type STRING",
        "documentation_url STRING",
        "license STRING",
        "request_url STRING",
        "retrieved_at TIMESTAMP",
        "status_code INT",
        "verdict STRING",
        "outcome STRING",
        "staged_in BIGINT",
        "error_message STRING",
        "response_sha256 STRING",
        "response_bytes BIGINT",
        *(f"{header} STRING" for header in PROVENANCE_HEADERS),
        "field_names ARRAY<STRING>",
        "records_accepted BIGINT",
        "records_skipped BIGINT",
        "skipped_reasons MAP<STRING, BIGINT>",
    ),
    key=("run_id", "source_slug"),
)

# Accepted bodies are third-party data, so they are stored separately from the reports.
RAW_RESPONSES = Table(
    "raw_responses",
    ("run_id BIGINT", "source_slug STRING", "response_sha256 STRING", "body STRING"),
)

# The folder containing a raw body, relative to the store's location.
RAW_LOCATION_EXPR = (
    f"regexp_extract(input_file_name(), '/({RAW_RESPONSES.name}/[^/]+)/[^/]+$')"
)

# Elapsed time from the start of staging to commit, by the store version of the staging transaction.
DURATIONS = Table("catalog_durations", ("staged_in BIGINT", "duration_ms DOUBLE"))

MANIFEST = "manifest"

# The mirror's full sighting history, kept so that late-arriving records can be merged in order.
SIGHTINGS = Table(
    "catalog_sightings",
    (
        "source_slug STRING",
        "external_id STRING",
        "retrieved_at TIMESTAMP",
        "response_id BIGINT",
        *(f"{field} STRING" for field in DESCRIPTION_COLUMNS),
    ),
)

MIRROR = Table(
    "catalog_mirror",
    (
        "source_slug STRING",
        "external_id STRING",
        *(f"{field} STRING" for field in DESCRIPTION_COLUMNS),
        "first_seen_at TIMESTAMP",
        "last_seen_at TIMESTAMP",
        "sightings BIGINT",
        "updates BIGINT",
    ),
    key=("source_slug", "external_id"),
)

_IS_ACCEPTED = "verdict = 'accepted'"
_IS_APPLIED = "outcome = 'accepted'"
_START_TIMES_MARK = "catalog_work_starts"

_PAGE_SIZE = f"""array_max(CAST(regexp_extract_all(
    regexp_extract(request_url, {literal(r"^[^?#]*[?]([^#]*)")}),
    {literal(r"(?:^|&)page_size=([0-9]{1,9})(?=&|\z)")}) AS ARRAY<INT>))"""

# Maps each metric name to the column that must be equal in both runs for a source to be counted.
_RUN_COMPARISON_COLUMNS = {
    "same_request": "request_url",
    "same_body": "response_sha256",
    "same_fields": "field_names",
}

_ERROR_MESSAGE = """CASE verdict
    WHEN 'no_response' THEN 'the run holds no response of this source'
    WHEN 'http_error' THEN coalesce(concat('HTTP status ', status_code), 'the request timed out')
    WHEN 'invalid_json' THEN 'the body is not a JSON object'
    WHEN 'not_a_list' THEN 'the body holds no list of products'
    WHEN 'missing_fields' THEN concat('no record has ', array_join(absent_fields, ' or '))
    WHEN 'duplicate_id' THEN 'two records have the same code' END"""


def stage_catalog_runs(
    txn: Transaction, responses: DataFrame, registry: CatalogRegistry
) -> None:
    """Stage each new accepted response as a full snapshot of its source's catalog.

    A late-arriving response is added to its original run. If its source already has a later accepted
    run, it is recorded as superseded, along with its body, and does not revert the catalog.
    """
    start_times = txn.store.mark(_START_TIMES_MARK) or []
    txn.set_mark(_START_TIMES_MARK, [*start_times, [txn.version, time()]])
    join_keys = list(OBSERVATIONS.key)
    existing_observations = txn.store.read(OBSERVATIONS)
    already_received = existing_observations.filter("verdict <> 'no_response'")
    new_responses = responses.join(already_received, join_keys, "left_anti")
    validated = catalogs.validate_responses(registry.known(new_responses))
    enriched = materialize(
        with_column_exprs(
            validated, **provenance_columns(), **catalogs.record_count_exprs()
        ).drop("headers")
    )
    new_observations = _build_observations(
        new_responses, existing_observations, enriched, registry
    ).join(already_received, join_keys, "left_anti")
    latest_runs = aggregate_by(
        existing_observations.filter(_IS_ACCEPTED), ["source_slug"], newest="max(run)"
    )
    outcome_expr = f"IF({_IS_ACCEPTED} AND run < newest, 'superseded', verdict)"
    observations = materialize(
        with_column_exprs(
            join_lookup(new_observations, latest_runs, ["source_slug"]),
            outcome=outcome_expr,
        )
    )
    runs = with_column_exprs(
        observations,
        supplier="source_slug",
        status=f"IF({_IS_APPLIED}, 'ready', IF(error_message IS NULL, 'skipped', 'failed'))",
        error="error_message",
        pages_staged=f"int({_IS_APPLIED})",
        rows_staged=f"IF({_IS_APPLIED}, records_accepted, 0)",
        position=f"IF({_IS_APPLIED}, (0, etag, last_modified), NULL)",
    )
    accepted = observations.filter(_IS_ACCEPTED).select("response_id", "run", "outcome")
    bodies = enriched.join(accepted, "response_id")
    records = catalogs.explode_response_records(
        bodies.filter(_IS_APPLIED), "run", "source_slug AS supplier"
    )
    products = product.normalize_text_fields(records.filter("skip_reason IS NULL"))
    skipped = records.filter("skip_reason IS NOT NULL")
    stage_runs(
        txn,
        runs,
        with_column_exprs(products, step="1", payload=product.payload()),
        with_column_exprs(
            skipped, batch_id="run.batch_id", page="1", fault="skip_reason"
        ),
    )
    txn.upsert(
        OBSERVATIONS, with_column_exprs(observations, staged_in=str(txn.version))
    )
    txn.append(RAW_RESPONSES, bodies)


def _build_observations(
    responses: DataFrame,
    existing_observations: DataFrame,
    validated: DataFrame,
    registry: CatalogRegistry,
) -> DataFrame:
    """Build one row per run and registered source, from that source's last response, if any."""
    join_keys = ["run_id", "source_slug"]
    metadata_columns = ", ".join(
        validated.drop(*join_keys, "base_url", "body", "records").columns
    )
    latest_responses = aggregate_by(
        validated, join_keys, answer=f"max_by(struct({metadata_columns}), response_id)"
    )
    run_starts = aggregate_by(responses, ["run_id"], start="min(retrieved_at)").join(
        aggregate_by(existing_observations, ["run_id"], recorded="min(run.started_at)"),
        "run_id",
        "left",
    )
    run_sources = registry.for_each_source(
        with_column_exprs(run_starts, start="coalesce(recorded, start)")
    )
    source_responses = run_sources.join(
        latest_responses.select(*join_keys, "answer.*"), join_keys, "left"
    )
    skip_entries = ", ".join(f"'{reason}', {reason}" for reason in SKIP_REASONS)
    return with_column_exprs(
        source_responses.fillna("no_response", "verdict").fillna(
            0, list(catalogs.record_count_exprs())
        ),
        run=run_struct(
            "start", "run_id", "printf('%d-%03d-%s', run_id, turn, source_slug)"
        ),
        error_message=_ERROR_MESSAGE,
        response_sha256=f"IF({_IS_ACCEPTED}, response_sha256, NULL)",
        response_bytes=f"IF({_IS_ACCEPTED}, response_bytes, NULL)",
        records_skipped=" + ".join(SKIP_REASONS),
        skipped_reasons=f"map_filter(map({skip_entries}), (_reason, _records) -> _records > 0)",
    )


def ingest_catalog_runs(
    store: Store, responses: DataFrame, registry: CatalogRegistry
) -> None:
    """Validate, map, match and commit the runs in ``responses``, isolating failures per source."""
    with store.transaction() as txn:
        stage_catalog_runs(txn, responses, registry)
    with store.transaction() as txn:
        prepare_commit(txn, decide)
        txn.write()
        durations = (
            (version, max(time() - start, 0))
            for version, start in store.mark(_START_TIMES_MARK)
        )
        values_sql = ", ".join(
            f"({version}, {1000 * seconds:.2f})" for version, seconds in durations
        )
        txn.append(
            DURATIONS,
            store.spark.sql(f"VALUES {values_sql} AS t(staged_in, duration_ms)"),
        )
        txn.set_mark(_START_TIMES_MARK, [])


def build_source_records(store: Store) -> DataFrame:
    """Build one record per run and source, with its provenance, change counts and match counts."""
    decision_counts = aggregate_by(store.read(MATCHES), ["run"], **DECISION_COUNTS)
    observations = with_change_counts(store.read(OBSERVATIONS), store.read(DELTAS))
    records = observations.join(decision_counts, "run", "left").fillna(
        0, list(DECISION_COUNTS)
    )
    return with_column_exprs(
        records, records_returned="records_accepted + records_skipped"
    )


def summarize_runs(store: Store, records: DataFrame) -> DataFrame:
    """Summarize ``build_source_records`` per run: totals, store size, rates, errors and sources.

    Each run is also compared with the previous one to show whether their metrics are comparable.
    """
    is_failed = "error_message IS NOT NULL"
    error_struct = (
        "struct(run, source_slug, verdict AS error_type, error_message AS message)"
    )
    detail_columns = ", ".join(
        column for column in records.columns if column not in ("run", "run_id")
    )
    comparison_columns = ", ".join(_RUN_COMPARISON_COLUMNS.values())
    runs = aggregate_by(
        with_column_exprs(records, source=f"struct({detail_columns})"),
        ["run_id"],
        started_at="min(run.started_at)",
        sources_attempted="count(*)",
        sources_succeeded=f"count_if(NOT {is_failed})",
        sources_superseded="count_if(outcome = 'superseded')",
        sources_failed=f"count_if({is_failed})",
        errors=f"sort_array(collect_list(IF({is_failed}, {error_struct}, NULL)))",
        records_accepted=f"sum(IF({_IS_APPLIED}, records_accepted, 0))",
        exact_auto_matches="sum(exact_auto)",
        manual_review="sum(manual_review)",
        page_size=f"max({_PAGE_SIZE})",
        fetch_seconds="(unix_micros(max(retrieved_at)) - unix_micros(min(retrieved_at))) / 1E6",
        pages_ingested=f"count_if({_IS_APPLIED})",
        no_match="sum(no_match)",
        taken=f"collect_list(IF({_IS_ACCEPTED}, struct(source_slug, {comparison_columns}), NULL))",
        new_keys="sum(created)",
        sources="collect_list(source)",
    )
    # A catalog product's SKU is derived from its id, so the store's set of SKUs only grows.
    created = store.read(DELTAS).filter("kind = 'created'")
    skus = created.join(store.read(PRODUCTS), list(product.KEY_COLUMNS))
    first_run_per_sku = aggregate_by(skus, ["sku"], run_id="min(run).serial")
    new_skus = aggregate_by(first_run_per_sku, ["run_id"], new_skus="count(*)")
    window_columns = {
        "unique_source_keys": running_sum("new_keys"),
        "unique_normalized_skus": running_sum("coalesce(new_skus, 0)"),
        "before": lag("struct(run_id, taken)"),
    }
    runs_with_totals = scan_all(
        runs.join(new_skus, "run_id", "left"), ["started_at", "run_id"], window_columns
    )

    def matching_source_count_expr(*fields: str) -> str:
        condition = " AND ".join(
            f"_now.{name} <=> _then.{name}" for name in ("source_slug", *fields)
        )
        match_count = (
            f"size(filter(taken, _now -> exists(before.taken, _then -> {condition})))"
        )
        return f"IF(before IS NULL, NULL, bigint({match_count}))"

    max_source_count = "greatest(size(taken), size(before.taken), 1)"
    return with_column_exprs(
        runs_with_totals,
        manual_review_rate=safe_ratio("manual_review", "records_accepted"),
        error_rate=safe_ratio("sources_failed", "sources_attempted"),
        previous_run_id="before.run_id",
        sources_compared=matching_source_count_expr(),
        **{
            name: matching_source_count_expr(field)
            for name, field in _RUN_COMPARISON_COLUMNS.items()
        },
        comparable=f"{matching_source_count_expr('request_url', 'field_names')} = {max_source_count}",
    ).drop("new_keys", "new_skus", "taken", "before")


def write_report(store: Store, name: str, rows: DataFrame) -> None:
    """Write JSON Lines to a new folder under the store's ``reports`` directory."""
    folder = f"{store.location}/reports/{name}/{store.version:012d}-{uuid4().hex}"
    rows.write.json(folder, ignoreNullFields=False)


def write_manifest(store: Store) -> DataFrame:
    """Write and return the ``build_source_records`` rows, with durations and raw body locations."""
    join_keys = list(OBSERVATIONS.key)
    raw_locations = store.read(RAW_RESPONSES).selectExpr(
        *join_keys, f"{RAW_LOCATION_EXPR} AS raw_place"
    )
    records_with_duration = build_source_records(store).join(
        store.read(DURATIONS), "staged_in", "left"
    )
    records = materialize(
        records_with_duration.join(raw_locations, join_keys, "left").drop(
            "run", "staged_in"
        )
    )
    write_report(store, MANIFEST, records)
    return records


def mirror_samples(
    store: Store, responses: DataFrame, registry: CatalogRegistry
) -> None:
    """Upsert single-page samples into the mirror, leaving products not in the samples unchanged.

    Each response is processed once, and the result does not depend on load order.
    """
    key_columns = list(MIRROR.key)
    order_by = ["retrieved_at", "response_id"]
    description_struct = f"struct({', '.join(DESCRIPTION_COLUMNS)})"
    with store.transaction() as txn:
        existing_sightings = store.read(SIGHTINGS)
        new_responses = anti_join(responses, existing_sightings, ["response_id"])
        accepted = catalogs.validate_responses(registry.known(new_responses)).filter(
            _IS_ACCEPTED
        )
        records = catalogs.explode_response_records(accepted, "source_slug", *order_by)
        sightings = product.normalize_text_fields(records.filter("skip_reason IS NULL"))
        new_sightings = materialize(SIGHTINGS.conform(sightings))
        history = new_sightings.unionByName(
            semi_join(existing_sightings, new_sightings, key_columns)
        )
        merged = aggregate_by(
            scan(history, key_columns, order_by, {"before": lag(description_struct)}),
            key_columns,
            last=f"max(struct({', '.join([*order_by, *DESCRIPTION_COLUMNS])}))",
            first_seen_at="min(retrieved_at)",
            last_seen_at="max(retrieved_at)",
            sightings="count(*)",
            updates=f"count_if(before <> {description_struct})",
        )
        txn.append(SIGHTINGS, new_sightings)
        txn.upsert(MIRROR, merged.select("*", "last.*"))


def _read_catalog_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CatalogRegistry]:
    registry = CatalogRegistry(read_table(spark, data_dir, "catalog_sources"))
    return read_table(spark, data_dir, "catalog_responses"), registry


def _ingest_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Ingest the runs and write their results along with the total processing time."""
    start_time = perf_counter()
    store = Store(spark, output_dir)
    ingest_catalog_runs(store, *_read_catalog_inputs(spark, data_dir))
    results = materialize(summarize_runs(store, build_source_records(store)))
    elapsed_seconds = f"{perf_counter() - start_time:.3f}D"
    write_report(
        store, "results", with_column_exprs(results, processing_seconds=elapsed_seconds)
    )
    return results


@job
def catalog_response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each public catalog response for transport errors and schema drift."""
    validated = catalogs.validate_responses(
        read_table(spark, data_dir, "catalog_responses")
    )
    return validated.select(
        "response_id",
        "run_id",
        "source_slug",
        "verdict",
        "field_names",
        "absent_fields",
    )


@job
def map_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map public catalog records to the common supplier schema, with a reason for any skipped."""
    responses, registry = _read_catalog_inputs(spark, data_dir)
    validated = catalogs.validate_responses(registry.known(responses))
    rows = catalogs.explode_response_records(validated, "response_id", "source_slug")
    return rows.select(
        "response_id", "ordinal", "source_slug", "skip_reason", *product.FIELDS
    )


@job
def catalog_source_shares(
    spark: SparkSession, data_dir: str, widest_bar: int = 500
) -> DataFrame:
    """Compare the public catalogs by accepted and skipped records, with a bar width for charts."""
    responses, registry = _read_catalog_inputs(spark, data_dir)
    count_exprs = {
        name: f"sum({expr})" for name, expr in catalogs.record_count_exprs().items()
    }
    count_exprs["responses"] = f"count_if({_IS_ACCEPTED})"
    totals = aggregate_by(
        catalogs.validate_responses(responses), ["source_slug"], **count_exprs
    )
    sources = registry.sources.join(totals, "source_slug", "left").fillna(
        0, list(count_exprs)
    )
    # Safe to collect: there is one row per source, and the registry is validated to be small.
    collected = aggregate_by(
        sources, [], shares="collect_list(struct(*))", top="max(records_accepted)"
    )
    return collected.selectExpr("top", "inline(shares)").selectExpr(
        "source_slug",
        "source_label",
        "responses",
        "records_accepted",
        f"{' + '.join(SKIP_REASONS)} AS records_skipped",
        *SKIP_REASONS,
        f"try_divide({widest_bar} * records_accepted, top) AS bar_width",
    )


@job
def accumulate_catalog_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally build a mirror of each public catalog from its single-page samples."""
    store = Store(spark, output_dir)
    mirror_samples(store, *_read_catalog_inputs(spark, data_dir))
    return store.read(MIRROR)


@job
def public_catalog_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the public catalog runs and write the manifest, one record per run and source.

    A late-arriving response is reported as superseded if its source has a later accepted run.
    """
    store = Store(spark, output_dir)
    ingest_catalog_runs(store, *_read_catalog_inputs(spark, data_dir))
    return write_manifest(store).selectExpr(
        "run_id",
        "source_slug",
        "source_label",
        "outcome AS verdict",
        "response_sha256",
        "response_bytes",
        "records_returned",
        "records_accepted",
        "records_skipped",
        *CHANGE_KINDS,
        *DECISION_COUNTS,
    )


@job
def public_catalog_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the public catalog runs and write each run's results: totals, rates and errors."""
    return _ingest_and_report(spark, data_dir, output_dir).selectExpr(
        "run_id",
        "sources_attempted",
        "sources_succeeded",
        "sources_failed",
        "transform(errors, _error -> concat(_error.source_slug, ':', _error.error_type)) AS errors",
        "records_accepted",
        "exact_auto_matches",
        "manual_review",
        "unique_source_keys",
        "unique_normalized_skus",
        "manual_review_rate",
        "error_rate",
    )


@job
def compare_catalog_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each catalog run's parameters, counters and comparability with the previous run.

    Two runs are comparable if they accepted the same sources, with the same requests and fields.
    """
    return _ingest_and_report(spark, data_dir, output_dir).selectExpr(
        "run_id",
        "page_size",
        "fetch_seconds",
        "sources_succeeded AS runs_completed",
        "pages_ingested",
        "exact_auto_matches AS matches_match",
        "manual_review AS matches_manual_review",
        "no_match AS matches_no_match",
        "previous_run_id",
        "sources_compared",
        *_RUN_COMPARISON_COLUMNS,
        "comparable",
    )

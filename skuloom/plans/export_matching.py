"""Match the full public catalogs against each other using their bulk exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, safe_ratio, aggregate_by
from skuloom.jobs import job
from skuloom.layout import MATCHES, PRODUCTS, QUARANTINE
from skuloom.matching.decisions import DECISION_COLUMNS
from skuloom.matching.pairs import with_reasons
from skuloom.matching.rules import DECISION_COUNTS, MATCH_FIELDS, with_folded_name
from skuloom.operators.changes import run_struct
from skuloom.plans.catalogs import write_report
from skuloom.plans.commit import commit, require_matches, stage_runs
from skuloom.plans.exports import TRACED_PRODUCTS, load_archive
from skuloom.plans.reviews import read_queued_reviews
from skuloom.plans.runs import read_recorded_runs
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.sources.catalogs import COLUMN_DEFAULTS, CatalogRegistry
from skuloom.sources.tables import read_table
from skuloom.store import Store


def commit_exported_catalogs(
    store: Store, archive: DataFrame, registry: CatalogRegistry
) -> DataFrame:
    """Load an export archive, commit each source's full catalog in order, and return the runs.

    Each source is matched against the preceding ones. Batch ids are derived from the latest export
    timestamp, so the same archive is committed only once.
    """
    load_archive(store, archive, registry)
    latest_export = archive.selectExpr(
        "coalesce(max(exported_at), timestamp_seconds(0)) AS newest"
    )
    batch_id_expr = "concat_ws('-', 'export', unix_micros(newest), source_slug)"
    source_runs = registry.for_each_source(latest_export).selectExpr(
        "source_slug AS supplier",
        f"{run_struct('newest', 'bigint(turn)', batch_id_expr)} AS run",
    )
    source_runs = materialize(source_runs)
    with store.transaction() as changes:
        products = with_column_exprs(
            store.read(TRACED_PRODUCTS), supplier="source_slug", **COLUMN_DEFAULTS
        )
        new_runs = source_runs.join(
            read_recorded_runs(store, source_runs, "run.batch_id"), "run", "left_anti"
        )
        runs_with_counts = new_runs.join(
            aggregate_by(products, ["supplier"], size="count(*)"), "supplier", "left"
        )
        runs, metrics = materialize_with_metrics(
            with_column_exprs(
                runs_with_counts,
                status="'ready'",
                outcome="'accepted'",
                pages_staged="1",
                rows_staged="coalesce(size, 0)",
                position="named_struct('next_cursor', 0, 'etag', '', 'last_modified', '')",
            )
        )
        if metrics["rows"]:
            staging_rows = with_column_exprs(
                products, step="1", ordinal="0", payload=product.payload()
            )
            stage_runs(
                changes,
                runs,
                staging_rows.join(runs, "supplier"),
                QUARANTINE.empty(store.spark),
            )
    commit(store)
    return source_runs


def explain_decisions(store: Store, runs: DataFrame) -> DataFrame:
    """Return the latest commits' match decisions, with the ``reasons`` for each top candidate."""
    decisions = store.read(MATCHES).join(runs, "run", "left_semi")
    matched_pairs = decisions.filter("decision = 'MATCH'").select(
        *KEY_COLUMNS, "canonical_supplier", "canonical_id"
    )
    review_pairs = (
        read_queued_reviews(store)
        .join(runs, "run", "left_semi")
        .selectExpr(
            "supplier",
            "substr(source_key, length(supplier) + 2)",
            "leader.supplier",
            "leader.external_id",
        )
    )
    listings = with_folded_name(
        store.read(PRODUCTS).select(*KEY_COLUMNS, *MATCH_FIELDS)
    )
    candidates = listings.selectExpr(
        "supplier AS canonical_supplier",
        "external_id AS canonical_id",
        "struct(*) AS leader",
    )
    top_candidates = (
        matched_pairs.union(review_pairs)
        .join(candidates, matched_pairs.columns[2:])
        .select(*KEY_COLUMNS, "leader")
    )
    return with_reasons(
        decisions.join(listings, list(KEY_COLUMNS)).join(
            top_candidates, list(KEY_COLUMNS), "left"
        )
    )


def build_matching_report(store: Store, runs: DataFrame) -> DataFrame:
    """Return one row with per-source decision counts and the overall manual review rate.

    The registry has few sources, so their counts fit in a single array.
    """
    decisions = runs.join(store.read(MATCHES), ["run", "supplier"], "left")
    source_counts = aggregate_by(
        decisions, ["run", "supplier"], products="count(decision)", **DECISION_COUNTS
    )
    count_columns = ", ".join(["products", *DECISION_COUNTS])
    source_expr = (
        f"struct(run.serial AS turn, supplier AS source_slug, {count_columns})"
    )
    return aggregate_by(
        source_counts,
        [],
        sources=f"sort_array(collect_list({source_expr}))",
        manual_review_rate=safe_ratio("sum(manual_review)", "sum(products)"),
    )


@job
def match_catalog_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the full public catalog exports and queue ties and weak matches for review."""
    store = Store(spark, output_dir)
    require_matches(store)
    registry = CatalogRegistry(read_table(spark, data_dir, "catalog_sources"))
    archive = read_table(spark, data_dir, "catalog_export_lines")
    runs = commit_exported_catalogs(store, archive, registry)
    write_report(store, "export_matching", build_matching_report(store, runs))
    return explain_decisions(store, runs).selectExpr(
        "supplier AS source_slug", "external_id", "sku", *DECISION_COLUMNS, "reasons"
    )

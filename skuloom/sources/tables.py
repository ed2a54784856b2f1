"""The landed tables, each a Parquet file or directory ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.session import apply_job_settings

HEADERS_COLUMN = "headers ARRAY<STRUCT<header_name: STRING, header_value: STRING>>"

SCHEMAS = {
    # Raw product rows landed by source plug-ins.
    "feed_rows": """batch_id STRING, supplier STRING, page BIGINT, ordinal INT, item STRING,
        fetched_at TIMESTAMP""",
    # Attempts to crawl a full catalog; status is committed, fetched, failed or running.
    "crawl_batches": "batch_id STRING, supplier STRING, status STRING, created_at TIMESTAMP",
    # Products, their versions and the review queue, as exported from an existing store.
    "stored_products": "supplier STRING, external_id STRING, payload STRING, missing BOOLEAN",
    "stored_snapshots": """snapshot_id BIGINT, batch_id STRING, supplier STRING,
        external_id STRING, payload STRING, created_at TIMESTAMP""",
    "stored_reviews": """review_id BIGINT, source_key STRING, decision STRING, candidates STRING,
        resolution STRING""",
    # Requests to the review queue; action_kind is resolve or add.
    "review_actions": """action_id BIGINT, action_kind STRING, review_id BIGINT, resolution STRING,
        source_key STRING, candidates STRING, submitted_at TIMESTAMP""",
    # Requests to crawl a web source, and every HTTP attempt made for them.
    "crawl_requests": """request_id BIGINT, supplier STRING, source_kind STRING, url STRING,
        batch_id STRING, start_page BIGINT, requested_at TIMESTAMP""",
    "feed_responses": f"""response_id BIGINT, request_id BIGINT, page BIGINT, status_code INT,
        {HEADERS_COLUMN}, body STRING, fetched_at TIMESTAMP""",
    # The registry of public catalogs, their search pages and the lines of their bulk exports.
    "catalog_sources": """source_slug STRING, source_label STRING, base_url STRING,
        product_type STRING, documentation_url STRING, license STRING, run_order INT""",
    "catalog_responses": f"""response_id BIGINT, run_id BIGINT, source_slug STRING,
        request_url STRING, status_code INT, {HEADERS_COLUMN}, body STRING, retrieved_at TIMESTAMP""",
    "catalog_export_lines": """export_id BIGINT, line_no BIGINT, source_slug STRING,
        file_format STRING, line_text STRING, exported_at TIMESTAMP""",
    # Requests to the accounting system's import endpoint.
    "import_packets": "packet_id BIGINT, received_at TIMESTAMP, body STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]

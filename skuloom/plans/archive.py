"""Verification of archived public catalog response bodies against their manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.files import HadoopFileSystem
from skuloom.functions.sql import aggregate_by
from skuloom.jobs import job
from skuloom.plans.catalogs import (
    MANIFEST,
    OBSERVATIONS,
    RAW_LOCATION_EXPR,
    RAW_RESPONSES,
    public_catalog_run,
)
from skuloom.plans.pages import PROVENANCE_HEADERS
from skuloom.scratch import output_folder

_OBSERVATION_KEY = list(OBSERVATIONS.key)


def verify_archive(spark: SparkSession, location: str) -> DataFrame:
    """Return each accepted source's provenance and whether its body is intact, altered or absent.

    Only the manifests and raw bodies under ``location`` are read, so an archive can be verified
    after being moved, or without the rest of its store. The latest manifest of each run is used.
    An unreadable file is treated as absent and does not prevent the others from being verified.
    """
    manifest_schema = f"{OBSERVATIONS.schema}, duration_ms DOUBLE, raw_place STRING"
    manifests = spark.read.json(f"{location}/reports/{MANIFEST}/*", manifest_schema)
    entries = manifests.filter("verdict = 'accepted'")
    entries_with_path = entries.selectExpr(
        *_OBSERVATION_KEY, "struct(*) AS entry", "_metadata.file_path AS file"
    )
    latest_entries = aggregate_by(
        entries_with_path, _OBSERVATION_KEY, entry="max_by(entry, file)"
    ).select("entry.*")

    lenient_reader = spark.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    folders = filter(
        HadoopFileSystem(spark, location).exists, [f"{location}/{RAW_RESPONSES.name}"]
    )
    bodies = lenient_reader.schema(RAW_RESPONSES.schema).parquet(
        *folders, recursiveFileLookup=True
    )
    checksums = bodies.selectExpr(
        *_OBSERVATION_KEY,
        f"{RAW_LOCATION_EXPR} AS raw_place",
        "sha2(body, 256) AS raw_sha256",
        "bigint(octet_length(body)) AS raw_bytes",
    )
    return latest_entries.join(
        checksums.distinct(), [*_OBSERVATION_KEY, "raw_place"], "left"
    ).selectExpr(
        *_OBSERVATION_KEY,
        "request_url",
        "status_code AS http_status",
        "license",
        *PROVENANCE_HEADERS,
        "field_names",
        "duration_ms",
        "raw_sha256",
        "raw_bytes",
        """CASE WHEN raw_sha256 IS NULL THEN 'absent'
                WHEN raw_sha256 = response_sha256 AND raw_bytes = response_bytes THEN 'intact'
                ELSE 'altered' END AS raw_state""",
    )


@job
def verify_catalog_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the public catalogs, then verify the archived raw bodies against the manifests."""
    location = output_folder(spark, output_dir)
    public_catalog_run(spark, data_dir, location)
    return verify_archive(spark, location)

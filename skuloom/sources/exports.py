"""Read and write bulk exports of public catalogs, partitioned as ``source_slug=<slug>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import json_tokens
from skuloom.functions.sql import with_column_exprs_once, let, literal
from skuloom.sources.catalogs import RECORD_FIELDS, json_record, text_record

FORMATS = ("jsonl", "csv")
CSV_COLUMNS = ("code", "product_name", "brands", "quantity", "last_modified_t", "url")
IS_HEADER = "file_format = 'csv' AND line_no <= 1"

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = literal(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(CSV_COLUMNS) - 1}}}\z")

_CSV_HEADER = ",".join(CSV_COLUMNS)

# These options make the CSV writer add a header to each file and write the lines verbatim.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "sep": "\x1e\x1f\x1e",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_archived_records(lines: DataFrame, file_format: str) -> DataFrame:
    """Return one format's deduplicated archived lines as restored files hold them, minus headers.

    Empty CSV lines become a space, since the writer would drop them. A record identical to the
    header is quoted so it is not mistaken for one. Neither change affects the line's meaning.
    """
    data_lines = lines.filter(
        f"file_format = {literal(file_format)} AND NOT ({IS_HEADER})"
    )
    line_expr = _strip_line_ending("coalesce(line_text, '')")
    if file_format == "csv":
        quoted_header = ",".join(f'"{column}"' for column in CSV_COLUMNS)
        line_expr = f"decode({line_expr}, '', ' ', {literal(_CSV_HEADER)}, {literal(quoted_header)}, {line_expr})"
    deduplicated_df = data_lines.dropDuplicates(["export_id", "line_no"])
    return deduplicated_df.selectExpr(
        "source_slug", "export_id", "line_no", f"{line_expr} AS line"
    )


def _strip_line_ending(line_expr: str) -> str:
    return f"trim(TRAILING chr(13) FROM {line_expr})"


def write_export_files(lines: DataFrame, file_format: str, path: str) -> None:
    """Restore the archived lines of one format as export files in a new directory at ``path``."""
    records = get_archived_records(lines, file_format)
    writer = records.selectExpr("source_slug", f"line AS `{_CSV_HEADER}`").write
    if file_format == "csv":
        # Override the comment character, or the writer would quote lines that start with '#'.
        writer.partitionBy("source_slug").options(
            **_RAW_LINE_OPTIONS, comment="\n"
        ).csv(path)
    else:
        writer.partitionBy("source_slug").text(path)


def read_export_lines(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the record lines of all export files under ``path`` as ``(source_slug, file, line)``.

    Spark's CSV reader silently drops blank lines and repairs truncated ones, so the files are read
    as text with headers removed, and ``with_records`` validates each line before parsing it.
    """
    if file_format not in FORMATS:
        raise ValueError(f"exports come as one of {FORMATS}, not {file_format!r}")
    raw_df = spark.read.schema("value STRING, source_slug STRING").text(
        path, lineSep="\n"
    )
    if not raw_df.inputFiles():
        raw_df = raw_df.limit(0)
    line_expr = f"{_strip_line_ending('value')} AS line"
    lines = raw_df.selectExpr("source_slug", "_metadata.file_path AS file", line_expr)
    return (
        lines.filter(f"line <> {literal(_CSV_HEADER)}")
        if file_format == "csv"
        else lines
    )


def with_records(lines: DataFrame, file_format: str) -> DataFrame:
    """Parse each ``line`` into a ``record`` column using the format's declared schema."""
    if file_format == "jsonl":
        error_expr = f"""CASE WHEN trim(line) = '' THEN 'blank_line'
                              WHEN {json_tokens.parse("line")} IS NULL THEN 'invalid_json'
                              ELSE 'not_object' END"""
        fields = json_tokens.parse_fields("line", RECORD_FIELDS)
        return with_column_exprs_once(lines, record=json_record(fields, error_expr))
    schema = ", ".join(f"{column} STRING" for column in CSV_COLUMNS)
    valid_line = f"IF(line RLIKE {_CSV_RECORD}, line, NULL)"
    parsed_line = f"""from_csv({valid_line}, '{schema}', map('escape', '"'))"""
    field_exprs = {name: f"coalesce(_sent.{name}, '')" for name in RECORD_FIELDS}
    record_expr = text_record(field_exprs, "IF(_sent IS NULL, 'malformed_line', NULL)")
    return with_column_exprs_once(lines, record=let("_sent", parsed_line, record_expr))

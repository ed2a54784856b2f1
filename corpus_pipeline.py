"""Five-stage pipeline from raw documents to token ids, with intermediate results in Parquet.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, including any extra ones. Texts are never truncated, null text is treated as empty, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.files import TemporaryDirectory
from skuloom.llm.boilerplate import strip_boilerplate
from skuloom.llm.decontamination import drop_contaminated_documents
from skuloom.llm.jobs import encode_with_checksums, read_corpus_table, toxicity_model
from skuloom.llm.near_duplicates import drop_near_duplicates
from skuloom.llm.toxicity import drop_toxic
from skuloom.scratch import scratch_scope, shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on ``labels``. Duplicates get the same result."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that contain only boilerplate.

    ``n_chars``, if present, is recomputed for modified texts. All other rows pass through
    unchanged, including duplicates.
    """
    stripped_df = strip_boilerplate(
        docs.select(F.struct("*").alias("row"), "source", "text")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_removed") == 0
    filtered_df = stripped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Rows are also deduplicated by doc_id. Texts with no words and rows with a null id are never
    treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, a token count and round-trip checksums.

    Existing columns with the same names are overwritten.
    """
    return encode_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory.

    Each intermediate result is deleted once the next is written. The final result is written to
    ``output_dir``, which must not exist yet, or by default to a temporary directory that lasts
    until Spark stops.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = TemporaryDirectory(spark, shared_folder(spark))
        path = (
            stage_number == len(STAGES) and output_dir
        ) or f"{stage_dir.location}/{name}"
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(path)
        previous_dir = stage_dir
    return docs

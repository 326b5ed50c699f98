"""Turn raw documents into packed training sequences: filter, deduplicate lines and documents, redact secrets, pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the last
preserve their input columns, modifying only ``text`` and the derived ``n_chars``. Empty input produces empty output.
See each operator for its handling of nulls, ties and duplicate rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.llm import (
    columns,
    line_dedup,
    quality_rules,
    secret_examples,
    secret_scan,
    simhash,
)
from filingmill.llm.queries import packing_plan, read_table
from filingmill.storage.scratch import Rolling


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text, or fail the static rules or those learned from ``labels``."""
    return quality_rules.drop_rejected(
        docs, quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence. Rows are kept even if their text becomes empty."""
    return _apply_text_transform(docs, line_dedup.remove_repeated_lines)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. All rows are kept, and null text stays null."""
    forest = secret_scan.fit_forest(secret_examples.generate_synthetic_findings(spark))
    redacted = F.col("redacted")
    return _apply_text_transform(
        docs,
        lambda df: secret_scan.scan(df, forest, path_col="source").withColumn(
            "text", redacted
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = Rolling(spark)
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, taking only ``text`` from its output, and recompute ``n_chars`` if present."""
    transformed_df = columns.apply_preserving_columns(
        docs, ("doc_id", "text", "source"), transform
    )
    return (
        transformed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else transformed_df
    )

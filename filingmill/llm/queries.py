"""Queries that run each corpus operator with default settings on ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.llm import (
    columns,
    embedding_dedup,
    line_dedup,
    packing,
    pii,
    pii_examples,
    quality_classifier,
    quality_rules,
    secret_examples,
    secret_scan,
    segmentation,
    simhash,
    substring_dedup,
    vocabularies,
)

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine similarity >= 0.95), near-duplicate group and keep flag."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and secret spans, using the ``source`` column as the file path."""
    forest = secret_scan.fit_forest(secret_examples.generate_synthetic_findings(spark))
    scanned = secret_scan.scan(
        read_table(spark, data_dir, "documents"), forest, path_col="source"
    )
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        _format_structs(F.col("secrets"), "start", "end").alias("spans"),
        F.col("redacted").alias("text"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return quality_classifier.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_passages",
        "top_passage",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, fixed and learned rule results, and any learned rule that rejected it."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality_rules.apply_rules(
        docs, quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with their CRC32 checksum."""
    chunks = packing.tokenize(
        docs, vocabularies.resolve_tokenizer_uri(PACKING_TOKENIZER_FILE)
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with per-kind counts and a SHA-256 digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.fit_tagger(pii_examples.generate_synthetic_annotations(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        F.sha2(
            _format_structs(filter_spans(*pii.PATTERN_KINDS), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the retained bytes."""
    return substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        columns.covered_length(F.col("removed_runs")).alias("n_removed"),
        F.size("removed_runs").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows; return each document's remaining text and removed line ranges."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        _format_structs(F.col("removed_runs"), "start", "end").alias("removed"),
        "text",
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four SentencePiece segmentations per document and whether each round-trips to the input text."""
    return segmentation.encode(
        read_table(spark, data_dir, "documents"),
        vocabularies.resolve_tokenizer_uri(SENTENCEPIECE_MODEL_FILE),
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a delimited string, such as ``3:7,12:20``."""
    entries = F.transform(
        structs,
        lambda struct: F.concat_ws(
            ":", *(struct[name].cast("string") for name in fields)
        ),
    )
    return F.array_join(entries, ",")

"""Archive audits: discarded lines, duplicate objects, and reconciliation of the raw table with its source files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.text import decode_lines, invalid_bytes
from filingmill.operators.joins import lookup_join
from filingmill.operators.sequences import add_running_offset
from filingmill.schema import RECORD_FIELDS
from filingmill.sources.archive import Archive, BlockArchive
from filingmill.sources.frames import date_frame
from filingmill.sources.index_format import classify_line, n_fields
from filingmill.sources.tables import SnapshotTable
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import materialize

SUSPECT_SCHEMA = "ds string, line_no bigint, reason string, n_fields int, line string"
# Objects are compared in pages of this size.
PAGE_BYTES = 2**18


def audit_files(archive: Archive) -> DataFrame:
    """Return each file's line counts by category and the number of invalid bytes dropped."""
    content = F.col("content")
    chunks_df = archive.stretches().withColumn("invalid_bytes", invalid_bytes(content))
    lines_df = chunks_df.select(
        "ds",
        "invalid_bytes",
        F.posexplode_outer(decode_lines(content)).alias("index", "line"),
    )
    chunk_invalid_bytes = F.when(F.zeroifnull("index") == 0, F.col("invalid_bytes"))
    line_counts_df = lines_df.groupBy(
        "ds", classify_line(F.col("line")).alias("kind")
    ).agg(
        F.count("line").alias("n_lines"),
        F.sum(chunk_invalid_bytes).alias("invalid_bytes"),
    )

    def count_lines(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("n_lines")))

    file_stats_df = line_counts_df.groupBy("ds").agg(
        F.sum("invalid_bytes").alias("invalid_bytes"),
        F.sum("n_lines").alias("n_lines"),
        count_lines("no_pipe").alias("no_pipe_lines"),
        count_lines("short").alias("short_lines"),
        count_lines("header").alias("header_lines"),
        count_lines("record", "surplus").alias("n_records"),
        count_lines("surplus").alias("surplus_records"),
    )
    return archive.files().join(file_stats_df, "ds", "left").fillna(0)


def suspect_lines(archive: Archive) -> DataFrame:
    """Return the lines that the loader drops as too short or truncates to five fields, with their line numbers."""
    line = F.col("line")
    malformed_df = archive.numbered_lines(
        keep=classify_line(line).isin("short", "surplus")
    )
    return malformed_df.select(
        "ds",
        "line_no",
        classify_line(line).alias("reason"),
        n_fields(line).alias("n_fields"),
        line,
    )


def suspect_lines_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table that stores ``suspect_lines`` for manual review."""
    return warehouse.snapshot_table("suspect_lines", SUSPECT_SCHEMA)


def find_duplicate_objects(
    archive: BlockArchive, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """For each object, return the number of objects with identical content and the smallest of their keys.

    Only objects that share their size with another are hashed, and no task has to load a whole object.
    """
    sizes_df = materialize(
        archive.objects().withColumn(
            "n_same_size", F.count("*").over(Window.partitionBy("n_bytes"))
        )
    )
    candidates_df = lookup_join(
        archive.blocks,
        sizes_df.filter(F.col("n_same_size") > 1),
        ["object_key"],
        "left_semi",
    )
    duplicate_window = Window.partitionBy("n_bytes", "fingerprint")
    return sizes_df.join(
        _compute_fingerprints(materialize(candidates_df), page_bytes),
        "object_key",
        "left",
    ).select(
        "object_key",
        "n_bytes",
        F.count("*").over(duplicate_window).alias("n_copies"),
        F.min("object_key").over(duplicate_window).alias("first_key"),
    )


def reconcile(archive: Archive, raw_df: DataFrame) -> DataFrame:
    """Compare each file's records with the rows loaded for its date, including duplicates.

    ``missing_rows`` are only in the file and ``extra_rows`` only in raw. Dates present in only one source cannot
    match, so their fields are set to null, which lets them be counted without shuffling their rows.
    """
    ds = F.col("index_file_date")
    archived_dates = archive.dates()
    common_dates = [
        day
        for (day,) in raw_df.filter(ds.isin(archived_dates))
        .select(ds)
        .distinct()
        .collect()
    ]

    def tag_source(df: DataFrame, in_file: int) -> DataFrame:
        fields = [
            F.when(ds.isin(common_dates), F.col(name)).alias(name)
            for name in RECORD_FIELDS
        ]
        return df.select(
            ds.alias("ds"),
            *fields,
            F.lit(in_file).alias("in_file"),
            F.lit(1 - in_file).alias("in_raw")
        )

    combined_df = tag_source(archive.records(), 1).union(
        tag_source(raw_df.filter(ds.isNotNull()), 0)
    )
    counts_df = combined_df.groupBy("ds", *RECORD_FIELDS).agg(
        F.sum("in_file").alias("in_file"), F.sum("in_raw").alias("in_raw")
    )
    count_diff = F.col("in_file") - F.col("in_raw")
    totals_df = (
        counts_df.unionByName(
            date_frame(archive.spark, archived_dates), allowMissingColumns=True
        )
        .groupBy("ds")
        .agg(
            F.sum("in_file").alias("file_records"),
            F.sum("in_raw").alias("raw_rows"),
            F.sum(F.when(count_diff > 0, count_diff)).alias("missing_rows"),
            F.sum(F.when(count_diff < 0, -count_diff)).alias("extra_rows"),
        )
        .fillna(0)
    )
    status = (
        F.when(~F.col("ds").isin(archived_dates), "no_file")
        .when(F.col("missing_rows") + F.col("extra_rows") == 0, "match")
        .when(F.col("raw_rows") == 0, "not_loaded")
        .otherwise("differs")
    )
    return totals_df.withColumn("status", status)


def _compute_fingerprints(blocks_df: DataFrame, page_bytes: int) -> DataFrame:
    """Compute a content fingerprint for each object, independent of its block boundaries.

    The content is split into fixed-size pages. Each page is hashed independently with its page number using
    SHA-256, and the hashes are combined with XOR. Offsets are computed by ordering block sizes, never block content.
    """
    terminated_df = blocks_df.select(
        "object_key", "block_id", F.concat("content", F.lit(b"\n")).alias("content")
    )
    sizes_df = materialize(
        terminated_df.select(
            "object_key", "block_id", F.octet_length("content").alias("size")
        )
    )
    with_offsets_df = terminated_df.join(
        add_running_offset(sizes_df, "object_key", "block_id", "size").drop(
            "object_key"
        ),
        "block_id",
    )
    offset, page = F.col("offset"), F.col("page")
    page_range = F.sequence(
        F.floor(offset / page_bytes), F.floor((offset + F.col("size") - 1) / page_bytes)
    )
    start = F.greatest(page * page_bytes - offset, F.lit(0))
    fragment = F.col("content").substr(
        (start + 1).cast("int"), ((page + 1) * page_bytes - offset - start).cast("int")
    )
    # Latin-1 maps bytes to characters one-to-one, so the fragments can be concatenated as strings.
    fragments = F.sort_array(
        F.collect_list(F.struct(offset, F.decode(fragment, "ISO-8859-1").alias("text")))
    )
    pages_df = (
        with_offsets_df.withColumn("page", F.explode(page_range))
        .groupBy("object_key", page)
        .agg(fragments.alias("pieces"))
    )
    digests_df = pages_df.select(
        "object_key",
        F.sha2(F.concat_ws("", page, F.lit(":"), "pieces.text"), 256).alias("digest"),
    )
    digest_words = [
        F.conv(F.substring("digest", 15 * i + 1, 15), 16, 10).cast("bigint")
        for i in range(4)
    ]
    return digests_df.groupBy("object_key").agg(
        F.array(*map(F.bit_xor, digest_words)).alias("fingerprint")
    )

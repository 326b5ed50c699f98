"""Staging layer: the latest record for each filing, as a transformation, a view or a materialized table."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.functions.dates import real_day
from filingmill.functions.hashing import sort_prefix_hash
from filingmill.functions.text import is_digits
from filingmill.operators.bloom import screen
from filingmill.operators.joins import fits_broadcast, lookup_join
from filingmill.operators.latest import latest_per_key
from filingmill.schema import (
    FILING_VALUES,
    POSITION,
    RAW_COLUMNS,
    RAW_SCHEMA,
    extend_raw_schema,
)
from filingmill.sources.tables import SnapshotTable
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.locations import Location
from filingmill.storage.scratch import (
    ScratchFolder,
    materialize,
    materialize_and_count,
    materialized,
)


def dedup_order_columns(columns: Sequence[str]) -> list[str]:
    """Return the deduplication sort columns (descending): load time, index date, line position, then the values."""
    return [
        "loaded_at",
        "index_file_date",
        *([POSITION] if POSITION in columns else []),
        *FILING_VALUES,
    ]


def stage(raw_df: DataFrame) -> DataFrame:
    """Return the latest record per filename, with ``cik`` cast to string. Null filenames are treated as one key."""
    latest_df = latest_per_key(
        raw_df, ["filename"], dedup_order_columns(raw_df.columns)
    )
    return latest_df.withColumn("cik", F.col("cik").cast("string")).select(*RAW_COLUMNS)


def get_valid_filings(raw_df: DataFrame) -> DataFrame:
    """Return staged rows for reporting: those with a filename, a numeric CIK, a form type and a valid ``day``."""
    staged_df = stage(raw_df.dropna(subset="filename")).withColumn(
        "day", real_day(F.col("date_filed"))
    )
    valid_df = staged_df.filter(is_digits(F.col("cik"))).dropna(
        subset=["form_type", "day"]
    )
    return valid_df.select("filename", "cik", "company_name", "form_type", "day")


def publish_view(spark: SparkSession, table_name: str, view_name: str) -> DataFrame:
    """Create and return a view that applies the ``stage`` logic to a catalog table and reflects later loads."""
    order_sql = ", ".join(dedup_order_columns(spark.table(table_name).columns))
    overrides = {"filename": "filename", "cik": "CAST(latest.cik AS string)"}
    select_sql = ", ".join(
        f"{overrides.get(name, f'latest.{name}')} AS {name}" for name in RAW_COLUMNS
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_sql} "
        f"FROM (SELECT filename, max(struct({order_sql})) AS latest FROM {table_name} GROUP BY hash(filename), filename)"
    )
    return spark.table(view_name)


def build_change_feed(
    raw_df: DataFrame, new_df: DataFrame, dates: Collection[str]
) -> DataFrame:
    """Return each filing's staging ``change`` and values when ``new_df`` replaces ``dates`` in ``raw_df``.

    Deletes carry the old values; a new load time or index date alone is not a change. One aggregation finds the
    latest records before and after, restricted to the affected filenames if their hashes can be broadcast.
    """
    is_replaced = _index_date_in(dates)
    affected_hashes_df = materialize(
        _filename_hashes(raw_df.filter(is_replaced), new_df)
    )
    if fits_broadcast(affected_hashes_df):
        raw_df = _filter_by_filename_hashes(raw_df, affected_hashes_df)
    candidates_df = raw_df.withColumns(
        {"before": F.lit(True), "after": ~is_replaced}
    ).unionByName(
        new_df.withColumns({"before": F.lit(False), "after": F.lit(True)}),
        allowMissingColumns=True,
    )
    sort_key = F.struct(*dedup_order_columns(candidates_df.columns))
    latest_df = candidates_df.groupBy(sort_prefix_hash("filename"), "filename").agg(
        F.max(F.when(F.col("before"), sort_key)).alias("old"),
        F.max(F.when(F.col("after"), sort_key)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    old_values, new_values = (
        F.struct(*(record[name].alias(name) for name in FILING_VALUES))
        for record in (old, new)
    )
    change = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old_values != new_values, "update")
    )
    value_cols = [F.coalesce(new, old)[name].alias(name) for name in FILING_VALUES]
    return latest_df.select("filename", change.alias("change"), *value_cols).dropna(
        subset="change"
    )


class MaterializedStaging:
    """A materialized staging table that avoids deduplicating on every query.

    Uses merge-on-read: a merge stores upserts and deletes as pending changes without rewriting the base table.
    Readers apply them until ``compact`` is run. An interrupted write leaves the existing data readable.
    """

    def __init__(self, warehouse: Warehouse):
        self.raw = warehouse.raw
        self.table = warehouse.snapshot_table("stored_staging", RAW_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current row for each filing. Only base rows that may be updated or deleted are joined."""
        version = self.table.require_current()
        base_df = self.table.read(version)
        pending_table = _pending_changes_table(version)
        if pending_table.current() is None:
            return base_df
        changes_df = pending_table.read()
        replaced_df = changes_df.filter(~F.col("inserted").eqNullSafe(True))
        candidates_df, unaffected_df = screen(
            _add_filename_hash(base_df),
            "filename_hash",
            _add_filename_hash(replaced_df),
        )
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct("filename").alias("key")
        unmatched_df = lookup_join(
            candidates_df.select("*", join_key),
            replaced_df.select(join_key),
            ["key"],
            "left_anti",
        )
        dfs = (unaffected_df, unmatched_df, changes_df.filter(~F.col("deleted")))
        return reduce(DataFrame.union, (df.select(*RAW_COLUMNS) for df in dfs))

    def rebuild(self) -> DataFrame:
        """Rebuild staging from the full raw table. Hashes identify duplicate filenames; other rows skip the shuffle."""
        raw_df = _add_filename_hash(self.raw.read_with_positions())
        with materialized(
            raw_df.groupBy("filename_hash").count().filter(F.col("count") > 1)
        ) as duplicate_hashes_df:
            candidates_df, unique_df = screen(
                raw_df, "filename_hash", duplicate_hashes_df
            )
            return self.table.replace(
                stage(candidates_df).union(unique_df.select(*RAW_COLUMNS))
            )

    def compact(self) -> DataFrame:
        """Write a new table version with the pending changes applied."""
        return self.table.replace(self.read())

    def merge(self, dates: Collection[str]) -> DataFrame:
        """Upsert and delete the filings affected by a completed reload of ``dates``, regardless of its size."""
        if (version := self.table.current()) is None:
            return self.rebuild()
        pending_table = _pending_changes_table(version)
        with ScratchFolder(version.spark) as scratch:
            changes_df = self._changes(dates, scratch)
            if pending_table.current():
                combined_df = changes_df.withColumn("is_new", F.lit(True)).unionByName(
                    pending_table.read(), allowMissingColumns=True
                )
                # Only a filing's earliest change indicates whether it exists in the base table.
                first_inserted = F.min(F.struct("is_new", "inserted"))[
                    "inserted"
                ].alias("inserted")
                changes_df = latest_per_key(
                    combined_df,
                    ["filename"],
                    ["is_new", "deleted", *dedup_order_columns(RAW_COLUMNS)],
                    [first_inserted],
                )
            pending_table.replace(changes_df.to(pending_table.schema))
        return self.read()

    def _changes(self, dates: Collection[str], scratch: ScratchFolder) -> DataFrame:
        """Diff the stored and reloaded rows of each filing that was staged from ``dates`` or now appears in them.

        The stored row already outranks all rows from other dates, so those are read only for filings whose stored
        row was removed with no replacement at least as recent. Unaffected rows are excluded by filename hash alone.
        """

        def pack_record(name: str, df: DataFrame) -> DataFrame:
            return df.select(
                "filename", F.struct(*dedup_order_columns(df.columns)).alias(name)
            )

        def align_by_filename(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
            agg_exprs = [F.max(name).alias(name) for name in combined_df.columns[1:]]
            return (
                combined_df.groupBy(sort_prefix_hash("filename"), "filename")
                .agg(*agg_exprs)
                .select(*combined_df.columns)
            )

        def recency_key(name: str) -> Column:
            return F.struct(f"{name}.loaded_at", f"{name}.index_file_date")

        stored_df = self.read()
        reloaded_df = self.raw.read_with_positions(dates)
        other_dates_df = stored_df.filter(~_index_date_in(dates))
        shared_hashes_df = (
            _add_filename_hash(other_dates_df)
            .select("filename_hash")
            .join(_filename_hashes(reloaded_df), "filename_hash", "left_semi")
        )
        affected_df = stored_df.filter(_index_date_in(dates)).union(
            _filter_by_filename_hashes(other_dates_df, scratch.store(shared_hashes_df))
        )
        old, new = F.col("old"), F.col("new")
        needs_fallback = old["index_file_date"].isin(list(dates)) & (
            new.isNull() | (recency_key("new") < recency_key("old"))
        )
        pairs_df = align_by_filename(
            pack_record("old", affected_df), pack_record("new", reloaded_df)
        )
        pairs_df, n_unresolved = materialize_and_count(
            pairs_df.withColumn("new", new.dropFields(POSITION)),
            needs_fallback,
            scratch,
        )
        candidate_cols = [
            new,
            F.when(
                ~F.coalesce(old["index_file_date"].isin(list(dates)), F.lit(False)), old
            ),
        ]
        if n_unresolved:
            unresolved_df = pairs_df.filter(needs_fallback)
            resolved_df = pairs_df.filter(~needs_fallback.eqNullSafe(True))
            fallback_df = stage(
                _filter_by_filename_hashes(
                    self.raw.read_with_positions(),
                    scratch.store(_filename_hashes(unresolved_df)),
                )
            )
            unresolved_df = align_by_filename(
                unresolved_df, pack_record("heir", fallback_df)
            ).filter(old.isNotNull())
            pairs_df = resolved_df.unionByName(unresolved_df, allowMissingColumns=True)
            candidate_cols = [*candidate_cols, F.col("heir")]
        changed_df = pairs_df.withColumn("winner", F.greatest(*candidate_cols)).filter(
            ~F.col("winner").eqNullSafe(old)
        )
        flags = [
            F.col("winner").isNull().alias("deleted"),
            old.isNull().alias("inserted"),
        ]
        return changed_df.select("filename", "winner.*", *flags)


def _pending_changes_table(version: Location) -> SnapshotTable:
    """Return the pending changes table for a version. Reads of the version itself ignore the ``_changes`` folder.

    ``inserted`` is true when the filing is known to be absent from that version.
    """
    return SnapshotTable(
        version / "_changes", extend_raw_schema("deleted boolean, inserted boolean")
    )


def _index_date_in(dates: Collection[str]) -> Column:
    return F.coalesce(F.col("index_file_date").isin(list(dates)), F.lit(False))


def _filename_hashes(*dfs: DataFrame) -> DataFrame:
    """Return distinct 64-bit hashes of the filenames, including null. A collision only adds an extra candidate."""
    filenames_df = reduce(DataFrame.union, (df.select("filename") for df in dfs))
    return filenames_df.select(F.xxhash64("filename").alias("filename_hash")).distinct()


def _add_filename_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("filename_hash", F.xxhash64("filename"))


def _filter_by_filename_hashes(df: DataFrame, stored_hashes_df: DataFrame) -> DataFrame:
    hashed_df = _add_filename_hash(df)
    if not fits_broadcast(stored_hashes_df):
        hashed_df, _ = screen(hashed_df, "filename_hash", stored_hashes_df)
    return lookup_join(
        hashed_df, stored_hashes_df, ["filename_hash"], "left_semi"
    ).drop("filename_hash")

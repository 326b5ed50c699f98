"""Export staging data as tables and files for downstream teams."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from filingmill.functions.dates import real_day_dashes_allowed
from filingmill.functions.filings import accession, base_form, is_amendment
from filingmill.functions.text import is_digits
from filingmill.quality.rules import RowRule, broken_rules
from filingmill.schema import RAW_SCHEMA, extend_raw_schema
from filingmill.sources import transfer
from filingmill.sources.archive import FolderArchive, object_key, task_storage
from filingmill.sources.index_format import HEADER, render_record
from filingmill.sources.tables import SnapshotTable
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.locations import Location, VersionedDirectory
from filingmill.storage.scratch import ScratchFolder, materialized

log = logging.getLogger(__name__)

TYPED_SCHEMA = (
    "filename string, cik_number bigint, company_name string, base_form string, is_amendment boolean, "
    "filed_on date, filed_year int, accession string"
)
# Any integer with up to this many digits fits in a bigint.
_MAX_CIK_DIGITS = 18


@dataclass(frozen=True)
class ExportResult:
    """The exported dates, with counts of rows written and rows skipped because the format cannot represent them."""

    dates: list[str]
    n_written: int
    n_left_out: int


def clean_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of staged rows that pass every rule."""
    return warehouse.snapshot_table("clean_filings", RAW_SCHEMA)


def quarantine_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of staged rows that fail validation, with their violations in ``broken_rules``."""
    return warehouse.snapshot_table(
        "quarantined_filings", extend_raw_schema("broken_rules string")
    )


def typed_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of staged filings with typed numeric and date columns, partitioned by filing year."""
    return warehouse.snapshot_table("typed_filings", TYPED_SCHEMA, ["filed_year"])


def quarantine_invalid_rows(
    staged: DataFrame, rules: Sequence[RowRule], warehouse: Warehouse
) -> DataFrame:
    """Write valid rows to ``clean_table`` and invalid rows to ``quarantine_table``, and return the invalid rows."""
    with materialized(
        staged.withColumn("broken_rules", broken_rules(rules))
    ) as validated:
        clean_table(warehouse).replace(validated.filter(F.col("broken_rules") == ""))
        return quarantine_table(warehouse).replace(
            validated.filter(F.col("broken_rules") != "")
        )


def export_typed(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``typed_table`` and return it. Values that cannot be cast become null; their rows are kept."""
    cik, form_type = F.col("cik"), F.col("form_type")
    typed = staged.dropna(subset="filename").withColumns(
        {
            "cik_number": F.when(
                is_digits(cik) & (F.length(cik) <= _MAX_CIK_DIGITS),
                cik.try_cast("bigint"),
            ),
            "base_form": base_form(form_type),
            "is_amendment": is_amendment(form_type),
            "filed_on": real_day_dashes_allowed(F.col("date_filed")),
            "accession": accession(F.col("filename")),
        }
    )
    return typed_table(warehouse).replace(
        typed.withColumn("filed_year", F.year("filed_on"))
    )


def get_latest_export(destination: Location) -> FolderArchive:
    """Return the index files from the latest completed export to ``destination``."""
    return FolderArchive(
        destination.spark, VersionedDirectory(destination).require_current().uri
    )


def export_index_files(staged: DataFrame, destination: Location) -> ExportResult:
    """Export staged rows as one index file per date, sorted by filename and available via ``get_latest_export``.

    Each export is a new version that fully replaces the previous one, so a date that no longer has rows has no file.
    Sorting and formatting are distributed evenly across the cluster, even when the data is skewed by date. Only the
    final step, which concatenates each date's part files, is a sequential copy.
    """
    spark = staged.sparkSession
    ds, line = F.col("ds"), F.col("line")
    observation = Observation()
    sorted_df = (
        staged.withColumnRenamed("index_file_date", "ds")
        .repartitionByRange(ds, "filename")
        .withColumn("line", F.when(is_digits(ds, 8), render_record()))
        .observe(
            observation,
            F.collect_set(F.when(line.isNotNull(), ds)).alias("dates"),
            F.count(line).alias("n_written"),
            F.count_if(line.isNull()).alias("n_left_out"),
        )
        .dropna(subset="line")
        .sortWithinPartitions(ds, "filename")
    )
    with ScratchFolder(spark) as scratch, VersionedDirectory(
        destination
    ).new_version() as version:
        parts_uri = f"{scratch.uri}/parts"
        sorted_df.select("ds", "line").write.partitionBy("ds").option(
            "maxRecordsPerFile", 0
        ).text(parts_uri, "none")
        metrics = observation.get
        if metrics["dates"]:
            _concat_part_files(scratch / "parts", FolderArchive(spark, version.uri))
    log.info(
        "Exported %d rows; %d do not fit the format",
        metrics["n_written"],
        metrics["n_left_out"],
    )
    return ExportResult(
        sorted(metrics["dates"]), metrics["n_written"], metrics["n_left_out"]
    )


def _concat_part_files(folder: Location, destination: FolderArchive) -> None:
    part_files = folder.spark.read.load(
        folder.uri, "binaryFile", recursiveFileLookup=True
    )
    ds, part_no = (
        F.regexp_extract("path", r"/ds=([0-9]{8})/part-([0-9]+)[^/]*\z", group)
        for group in (1, 2)
    )
    parts = part_files.select(
        destination.target(object_key(ds)).alias("target"), "path"
    )
    sorted_parts = parts.repartition(
        folder.spark.sparkContext.defaultParallelism, "target"
    )
    sorted_parts = sorted_parts.sortWithinPartitions("target", part_no.cast("bigint"))
    task = partial(
        transfer.join_parts,
        f"{HEADER}\n".encode(),
        task_storage(folder),
        task_storage(destination.folder),
    )
    sorted_parts.mapInArrow(task, "target string").count()

"""The archive of daily index files, backed by a folder or a table of blocks."""

import codecs
import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmill.functions.text import decode_lines
from filingmill.operators.layout import repartition_for_write
from filingmill.operators.sequences import add_running_offset
from filingmill.sources import transfer
from filingmill.sources.frames import local_frame
from filingmill.sources.index_format import parse_records
from filingmill.storage.locations import Location
from filingmill.storage.scratch import materialize

# The index file for date DS has the key raw/master_index/DS.idx. Objects with any other key are not index files.
INDEX_FOLDER = "raw/master_index"
INDEX_SUFFIX = ".idx"
_FILE_KEY = rf"{INDEX_FOLDER}/([0-9]{{8}}){re.escape(INDEX_SUFFIX)}"
_FILE_GLOB = "[0-9]" * 8 + INDEX_SUFFIX

# These characters are percent-encoded in file names, as is any "%" that could be mistaken for an escape sequence.
_UNSAFE_FILENAME_CHARS = "/\\\0"
_ESCAPE_CODES = "|".join(
    f"{ord(character):02X}" for character in f"%{_UNSAFE_FILENAME_CHARS}"
)

_CHUNK_SCHEMA = "ds string, part bigint, content string"


class MissingFiles(FileNotFoundError):
    """Raised when one or more requested dates have no file in the archive."""

    def __init__(self, dates: Collection[str | None]):
        super().__init__(
            f"The archive has no index file for {', '.join(map(repr, dates))}"
        )
        self.dates = list(dates)


def object_key(ds: Column) -> Column:
    """Build the object key of a date's index file."""
    return F.concat(F.lit(f"{INDEX_FOLDER}/"), ds, F.lit(INDEX_SUFFIX))


def file_date(key: Column) -> Column:
    """Extract the date from an index file's object key, or return null for any other key."""
    return F.nullif(F.regexp_extract(key, rf"^{_FILE_KEY}\z", 1), F.lit(""))


def task_storage(location: Location) -> transfer.Storage:
    """Create a storage client for use on executors, with the same endpoint, region and credentials as Spark."""
    options = {
        option: location.s3_setting(setting)
        for setting, option in transfer.S3_OPTIONS.items()
    }
    return transfer.Storage(
        {option: value for option, value in options.items() if value}
    )


class Archive(ABC):
    """Index files keyed by date. Methods that take ``dates`` read all files when it is None."""

    spark: SparkSession

    @abstractmethod
    def objects(self) -> DataFrame:
        """Return ``object_key`` and ``n_bytes`` for every object, including non-index files."""

    @abstractmethod
    def dates(self) -> list[str]:
        """Return the sorted dates that have a file, even an empty one. The list is bounded at one entry per day."""

    @abstractmethod
    def stretches(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the files as undecoded, line-aligned chunks: ``ds``, ``part`` and ``content``.

        A part is a file split read by a single task. Raises ``MissingFiles`` if a requested date has no file.
        """

    @abstractmethod
    def lines(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the decoded lines: ``ds``, ``part``, ``seq`` and ``line``. ``seq`` is consecutive within a part."""

    def files(self) -> DataFrame:
        """Return ``ds`` and ``n_bytes`` for every index file."""
        return (
            self.objects()
            .select(file_date(F.col("object_key")).alias("ds"), "n_bytes")
            .dropna(subset="ds")
        )

    def records(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the parsed records with their source file date and position."""
        return parse_records(self.lines(dates))

    def gathered(self, dates: Collection[str]) -> "Archive":
        """Cluster the given dates' data by file, so each task reads few files and writes few partitions."""
        return self

    def numbered_lines(
        self, dates: Collection[str] | None = None, keep: Column | None = None
    ) -> DataFrame:
        """Return ``ds``, ``line_no`` and ``line``, optionally filtered by ``keep``, a predicate on ``line``.

        A line number is the position within a part plus that part's line offset, so no task sorts a whole file.
        Split boundaries can differ between scans, so a single scan is materialized and used twice.
        """
        lines = self.lines(dates)
        if keep is None:
            counts = lines.withColumn("n_lines", F.lit(1))
        else:
            keys = [
                F.when(keep, F.col("seq")).alias("kept_seq"),
                F.when(keep, F.col("line")).alias("line"),
            ]
            counts = lines.groupBy("ds", "part", *keys).agg(
                F.min("seq").alias("seq"), F.count("*").alias("n_lines")
            )
        counts = materialize(counts)
        parts = counts.groupBy("ds", "part").agg(
            F.sum("n_lines").alias("n_lines"), F.min("seq").alias("first_seq")
        )
        part_offsets = add_running_offset(materialize(parts), "ds", "part", "n_lines")
        shifts = part_offsets.select(
            "ds", "part", (F.col("offset") + 1 - F.col("first_seq")).alias("shift")
        )
        numbered = counts.dropna(subset="line").join(
            materialize(shifts), ["ds", "part"]
        )
        return numbered.select(
            "ds", (F.col("seq") + F.col("shift")).alias("line_no"), "line"
        )

    def _require(self, dates: Collection[str]) -> None:
        if missing := set(dates).difference(self.dates()):
            raise MissingFiles(sorted(missing))


class FolderArchive(Archive):
    """An archive backed by a folder. Large files are split across tasks on read."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.folder = Location(spark, uri) / INDEX_FOLDER

    def target(self, key: Column) -> Column:
        """Build the destination URI for a key in the index folder, escaping the name to prevent path traversal."""
        name = F.regexp_replace(
            F.substr(key, F.lit(len(INDEX_FOLDER) + 2)), f"%(?={_ESCAPE_CODES})", "%25"
        )
        for character in _UNSAFE_FILENAME_CHARS:
            name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
        return F.concat(F.lit(f"{self.folder.uri}/"), name)

    def objects(self) -> DataFrame:
        return local_frame(
            self.spark, self._listing(), "object_key string, n_bytes bigint"
        )

    def dates(self) -> list[str]:
        return sorted(
            match[1]
            for key, _ in self._listing()
            if (match := re.fullmatch(_FILE_KEY, key))
        )

    def stretches(self, dates: Collection[str] | None = None) -> DataFrame:
        if dates is None:
            dates = self.dates()
        else:
            self._require(dates)
        if not dates:
            return local_frame(self.spark, [], _CHUNK_SCHEMA)
        files = {ds: self.folder / (ds + INDEX_SUFFIX) for ds in dates}
        chunks = self.spark.read.text([file.uri for file in files.values()]).select(
            _date_from_file_name().alias("ds"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("value").alias("content"),
        )
        bom_dates = [
            ds for ds, file in files.items() if file.starts_with(codecs.BOM_UTF8)
        ]
        return _restore_byte_order_marks(chunks, bom_dates) if bom_dates else chunks

    def lines(self, dates: Collection[str] | None = None) -> DataFrame:
        lines = self.stretches(dates).select(
            "ds", "part", F.explode(decode_lines(F.col("content"))).alias("line")
        )
        return lines.select(
            "ds", "part", F.monotonically_increasing_id().alias("seq"), "line"
        )

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the date ``ds`` of each new index file in the folder. Spark skips zero-byte files."""
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(pathGlobFilter=_FILE_GLOB, maxFilesPerTrigger=files_per_batch)
            # Disable partition discovery, or a subfolder named like a partition would hide its sibling files.
            .option("recursiveFileLookup", "true")
            # Pick up newly copied files even if they retain an old modification time.
            .option("maxFileAge", "36500d")
            .load(self.folder.create_folder().uri)
        )
        in_index_folder = F.col("path") == F.concat(
            F.lit(f"{self.folder.uri}/"), "_metadata.file_name"
        )
        return files.filter(in_index_folder).select(_date_from_file_name().alias("ds"))

    def _listing(self) -> list[tuple[str, int]]:
        files = (entry for entry in self.folder.entries() if entry.is_file)
        return [
            (f"{INDEX_FOLDER}/{_unescape_name(file.name)}", file.n_bytes)
            for file in files
        ]


class BlockArchive(Archive):
    """An archive backed by a table of ``block_id``, ``object_key`` and ``content``.

    Each object consists of its blocks concatenated in ``block_id`` order, separated by a single LF.
    """

    def __init__(self, blocks: DataFrame):
        self.spark = blocks.sparkSession
        self.blocks = blocks

    def objects(self) -> DataFrame:
        return self.blocks.groupBy("object_key").agg(
            (F.sum(F.octet_length("content") + 1) - 1).alias("n_bytes")
        )

    def dates(self) -> list[str]:
        return list(self._dates)

    def stretches(self, dates: Collection[str] | None = None) -> DataFrame:
        ds = file_date(F.col("object_key")).alias("ds")
        return self._blocks_of(dates).select(
            ds, F.col("block_id").alias("part"), "content"
        )

    def lines(self, dates: Collection[str] | None = None) -> DataFrame:
        lines = F.posexplode(decode_lines(F.col("content"))).alias("seq", "line")
        return (
            self.stretches(dates)
            .select("ds", "part", lines)
            .withColumn("seq", F.col("seq").cast("bigint"))
        )

    def gathered(self, dates: Collection[str]) -> "BlockArchive":
        subset = type(self)(repartition_for_write(self._blocks_of(dates), "object_key"))
        subset._dates = sorted(dates)
        return subset

    def unpack_into(self, destination: FolderArchive) -> FolderArchive:
        """Write the objects in the index folder to ``destination`` as files, byte for byte."""
        key = F.col("object_key")
        has_safe_name = key.rlike(rf"^{INDEX_FOLDER}/\w[\w.-]{{0,200}}\z")
        blocks = (
            self.blocks.filter(has_safe_name)
            .repartition(key)
            .sortWithinPartitions(key, "block_id")
        )
        contents = blocks.select(destination.target(key).alias("target"), "content")
        contents.mapInArrow(
            partial(transfer.join_blocks, task_storage(destination.folder)),
            "target string",
        ).count()
        return destination

    def _blocks_of(self, dates: Collection[str] | None) -> DataFrame:
        key = F.col("object_key")
        if dates is None:
            return self.blocks.filter(file_date(key).isNotNull())
        self._require(dates)
        return self.blocks.filter(
            key.isin([f"{INDEX_FOLDER}/{ds}{INDEX_SUFFIX}" for ds in dates])
        )

    @cached_property
    def _dates(self) -> list[str]:
        return sorted(row.ds for row in self.files().select("ds").collect())


def _unescape_name(name: str) -> str:
    return re.sub(f"%({_ESCAPE_CODES})", lambda match: chr(int(match[1], 16)), name)


def _date_from_file_name() -> Column:
    return F.substring_index("_metadata.file_name", ".", 1)


def _restore_byte_order_marks(chunks: DataFrame, dates: list[str]) -> DataFrame:
    """Restore the leading BOM (U+FEFF) that Spark's text reader strips from the given dates' files."""
    in_first_part = F.col("ds").isin(dates) & (F.col("part") == 0)
    first_parts = chunks.filter(in_first_part).withColumn(
        "scan_order", F.monotonically_increasing_id()
    )
    # Append an empty chunk so that a BOM-only file still has a row to hold the BOM.
    empty_chunks = local_frame(
        chunks.sparkSession, [(ds, 0, "") for ds in dates], _CHUNK_SCHEMA
    )
    is_first_chunk = (
        F.row_number().over(
            Window.partitionBy("ds").orderBy(F.asc_nulls_last("scan_order"))
        )
        == 1
    )
    content = F.concat(F.when(is_first_chunk, "\ufeff").otherwise(""), "content").alias(
        "content"
    )
    restored = first_parts.unionByName(empty_chunks, allowMissingColumns=True).select(
        "ds", "part", content
    )
    return chunks.filter(~in_first_part).unionByName(restored)

"""Tests for reading index files from a folder and from a block table. The malformed lines are synthetic."""

import codecs

import pytest
from pyspark.sql import functions as F

from filingmill.quality import audit
from filingmill.schema import BLOCK_SCHEMA, POSITION, RECORD_FIELDS
from filingmill.session import settings
from filingmill.sources.archive import (
    INDEX_FOLDER,
    BlockArchive,
    FolderArchive,
    MissingFiles,
)
from filingmill.sources.dataset import Dataset
from filingmill.sources.frames import local_frame
from tests.support import row_multiset, make_index_file, write_archive

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize(
    ("line", "records"),
    [
        (b"Description: daily feed", []),
        (b"1|A|10-K|20240131", []),
        (b" cik | COMPANY NAME |x|y|z", []),
        (b"1|A|4|d|f|extra", [("1", "A", "4", "d", "f")]),
        (b"1|A|B|4|d|f", [("1", "A", "B", "4", "d")]),
        (b"||||", [("", "", "", "", "")]),
        (b"CIK|Acme|4|d|f", [("CIK", "Acme", "4", "d", "f")]),
        (b'1|"A|4|d|f', [("1", '"A', "4", "d", "f")]),
        (b"\t007 |A\xc2\xa0|4|d|f", [("007", "A", "4", "d", "f")]),
        (b"1|Caf\xe9|4|d|f", [("1", "Caf", "4", "d", "f")]),
        (b"1|\xef\xbf\xbd\xff|4|d|f", [("1", "\ufffd", "4", "d", "f")]),
        (b"\xef\xbb\xbf1|A|4|d|f", [("\ufeff1", "A", "4", "d", "f")]),
        (
            b"1|A|4|d|f\x0c2|B|4|d|g",
            [("1", "A", "4", "d", "f"), ("2", "B", "4", "d", "g")],
        ),
    ],
)
def test_parses_line_into_records(spark, tmp_path, line, records):
    archive = write_archive(spark, tmp_path, {"20240131": line})
    assert archive.records().select(*RECORD_FIELDS).collect() == records


def test_preserves_line_order_across_input_splits(spark, tmp_path):
    names = [f"{i * 7919 % 1000}" for i in range(300)]
    content = b"\xef\xbb\xbfPreamble\r\n\r\n" + make_index_file(*names).replace(
        b"7\n", b"7\x0c"
    )
    archive = write_archive(spark, tmp_path, {"20240131": content, "20240201": content})
    with settings(spark, SMALL_SPLIT_CONF):
        assert archive.lines().select(F.spark_partition_id()).distinct().count() > 10
        numbered_lines = (
            archive.numbered_lines(["20240131"])
            .orderBy("line_no")
            .select("line_no", "line")
            .collect()
        )
        records = archive.records(["20240201"]).orderBy(POSITION).collect()
    assert numbered_lines == list(
        enumerate(filter(None, content.decode().splitlines()), 1)
    )
    assert [row.filename for row in records] == [
        f"filings/data/{name}" for name in names
    ]


def test_bom_only_file_yields_one_line(spark, tmp_path):
    archive = write_archive(spark, tmp_path, {"20240131": codecs.BOM_UTF8})
    assert archive.numbered_lines().collect() == [
        ("20240131", 1, codecs.BOM_UTF8.decode())
    ]


def test_unpacked_folder_matches_block_archive(spark, datasets):
    dataset = Dataset(spark, datasets["awkward"])
    folder_archive = dataset.archive.unpack_into(dataset.new_archive_folder())
    assert folder_archive.dates() == dataset.archive.dates()
    assert row_multiset(folder_archive.numbered_lines()) == row_multiset(
        dataset.archive.numbered_lines()
    )
    assert row_multiset(audit.audit_files(folder_archive)) == row_multiset(
        audit.audit_files(dataset.archive)
    )


def test_listing_requires_exact_filename_pattern_and_includes_empty_files(
    spark, tmp_path
):
    root = tmp_path / "an archive, 100% odd"
    archive = write_archive(
        spark,
        root,
        {
            "20240131": b"",
            "20240130": make_index_file("a"),
            "2024013": make_index_file("b"),
        },
    )
    (root / INDEX_FOLDER / "20240201.idx.tmp").write_bytes(make_index_file("c"))
    (root / INDEX_FOLDER / "20240202.idx").mkdir()
    write_archive(
        spark,
        root / INDEX_FOLDER / "year=2024",
        {"20240130": make_index_file("d", "e")},
    )
    assert archive.dates() == ["20240130", "20240131"]
    assert archive.records().count() == 1


def test_raises_when_requested_file_is_missing(spark, tmp_path, datasets):
    for archive in (
        write_archive(spark, tmp_path, {"20240131": b""}),
        Dataset(spark, datasets["awkward"]).archive,
    ):
        with pytest.raises(MissingFiles, match="19990101"):
            archive.lines(["20240131", "19990101"])


def test_missing_folder_is_empty_but_invalid_location_raises(spark, tmp_path):
    assert FolderArchive(spark, str(tmp_path / "nowhere")).dates() == []
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        FolderArchive(spark, "unknown://store/archive").dates()
    with pytest.raises(ValueError, match="location is required"):
        FolderArchive(spark, "")


@pytest.mark.parametrize("page_bytes", [1, 4, 1000])
def test_detects_duplicate_objects_regardless_of_block_boundaries(spark, page_bytes):
    objects = {
        "whole": [b"one\ntwo\n\xff\n"],
        "cut": [b"one", b"two\n\xff", b""],
        "reordered": [b"two", b"one\n\xff", b""],
        "other invalid byte": [b"one\ntwo\n\xfe\n"],
        "empty": [b""],
        "also empty": [b""],
        "line feed": [b"", b""],
    }
    blocks = [
        (key, content) for key, contents in objects.items() for content in contents
    ]
    archive = BlockArchive(
        local_frame(
            spark, [(i * 9000, *block) for i, block in enumerate(blocks)], BLOCK_SCHEMA
        )
    )
    first_keys = {
        row.object_key: row.first_key
        for row in audit.find_duplicate_objects(archive, page_bytes).collect()
    }
    assert first_keys == {key: key for key in objects} | {
        "whole": "cut",
        "empty": "also empty",
    }

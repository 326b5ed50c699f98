"""Helpers for building small inputs and for comparing results with DuckDB."""

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from filingmill.schema import RAW_COLUMNS, RAW_SCHEMA
from filingmill.sources.archive import INDEX_FOLDER, FolderArchive
from filingmill.sources.frames import local_frame
from filingmill.sources.publisher import HttpPublisher
from filingmill.sources.transfer import Retries
from filingmill.sources.warehouse import Warehouse

TABLES = (
    "index_blocks",
    "raw_filings",
    "run_requests",
    "fetch_responses",
    "roster_payloads",
    "default_roster",
)
NOW = datetime(2024, 2, 1)

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows of `df` match the DuckDB result, ignoring row order and float rounding error."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(relation.columns, relation.types)
    ]
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key)
        for rows in (df.collect(), relation.fetchall())
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def row_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.collect()))


def make_raw_row(**overrides: object) -> tuple:
    """Build a raw row from valid defaults and the given column overrides."""
    defaults = (
        "1",
        "Acme",
        "10-K",
        "20240131",
        "filings/data/1/a.txt",
        datetime(2024, 1, 31, 12),
        "20240131",
    )
    return tuple({**dict(zip(RAW_COLUMNS, defaults)), **overrides}.values())


def make_raw_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the raw schema from the given rows."""
    return local_frame(spark, rows, RAW_SCHEMA)


def make_index_file(*names: str, form_type: str = "10-K") -> bytes:
    """Build an index file with a header and one well-formed record for each document name."""
    records = [f"1|Acme|{form_type}|20240131|filings/data/{name}" for name in names]
    return "\n".join(
        ["CIK|Company Name|Form Type|Date Filed|Filename", *records]
    ).encode()


def write_archive(
    spark: SparkSession, root: Path, files: Mapping[str, bytes]
) -> FolderArchive:
    """Write index files, keyed by date, under `root` and return the archive."""
    (root / INDEX_FOLDER).mkdir(parents=True, exist_ok=True)
    for ds, content in files.items():
        (root / INDEX_FOLDER / f"{ds}.idx").write_bytes(content)
    return FolderArchive(spark, str(root))


def make_local_publisher(
    root: Path, files: Mapping[str, bytes], requests_per_second: float = 1000
) -> HttpPublisher:
    """Create a publisher that serves the given files, keyed by date, from `root` with retry backoff disabled."""
    for ds, content in files.items():
        path = root / ds[:4] / f"QTR{(int(ds[4:6]) + 2) // 3}" / f"master.{ds}.idx"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    retry_policy = Retries(really_wait=False)
    return HttpPublisher(
        root.as_uri(),
        "tests",
        requests_per_second=requests_per_second,
        retries=retry_policy,
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse location with an empty catalog to simulate a new Spark application."""
    return Warehouse(
        warehouse.spark, warehouse.location.uri, f"reopened_{uuid.uuid4().hex}"
    )


def documents(df: DataFrame) -> dict[str | None, list[str]]:
    """Return the sorted document names for each index date."""
    names_by_date = defaultdict(list)
    for row in df.orderBy("filename").collect():
        names_by_date[row.index_file_date].append(
            row.filename.removeprefix("filings/data/")
        )
    return dict(names_by_date)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit, describing each operator in the final plans executed within the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    operators = []
    with _track_execution_ids(spark) as execution_ids:
        yield operators
    for execution_id in execution_ids:
        nodes = store.planGraph(execution_id).allNodes()
        operators += [nodes.apply(index).desc() for index in range(nodes.size())]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit, with the row count of each shuffle executed within the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    with _track_execution_ids(spark) as execution_ids:
        yield counts
    for execution_id in execution_ids:
        metric_ids = re.findall(
            r"shuffle records written,(\d+)",
            store.execution(execution_id).get().metrics().mkString(),
        )
        values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)", store.executionMetrics(execution_id).mkString(";")
            )
        )
        counts += [
            int(values[metric_id].replace(",", ""))
            for metric_id in values.keys() & metric_ids
        ]


@contextmanager
def _track_execution_ids(spark: SparkSession) -> Iterator[list[int]]:
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(1).collect()
        bus.waitUntilEmpty()
        return store.executionsList().last().executionId()

    execution_ids = []
    first_id = run_marker_query() + 1
    yield execution_ids
    execution_ids += range(first_id, run_marker_query())


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected

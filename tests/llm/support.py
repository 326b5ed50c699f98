"""Small test corpora and pure-Python reference implementations for the operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.sources.frames import local_frame

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "KEY",
    "found",
    "record",
    "first",
    "rank",
    "digest",
    "node",
    "label",
    "score",
    "scan",
    "c",
    "number",
    "place",
    "spans",
    "n_words",
    "n_lines",
    "kept",
    "fingerprint",
    "redacted",
    "passenger_1",
    "a.b",
    "two words",
)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate synthetic text of ``n_words`` random words, with ``line_words`` words per line."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ne",
        "ro",
        "sil",
        "mün",
        "é",
        "qua",
        "th",
        "ing",
        "os",
        "be",
        "ku",
    ]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def edge_case_rows(long_doc_words: int = 60_000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, Unicode and very long texts, plus duplicate rows and duplicate or null IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\n\x0b\x0c "),
        (1004, "One"),
        (1005, "ÄÖ Ünï 漢字 😀 é  x y \x00 İ"),
        (1006, generate_text(1006, long_doc_words)),
        (1007, generate_text(1007, 60)),
        (1007, generate_text(1007, 60)),
        (1008, generate_text(1008, 60)),
        (1008, generate_text(1009, 60)),
        (None, generate_text(1007, 60)),
        (None, None),
        (-5, "z" * 3_000),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and a sentinel column for each of ``CONFLICTING_COLUMN_NAMES``."""
    docs_df = local_frame(spark, list(rows), "doc_id long, text string").repartition(3)
    return docs_df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def table(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()

"""A small dataset covering the edge cases the schemas allow. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from filingmill import schema
from filingmill.sources.dataset import BASE_URL
from tests.support import make_index_file

SCHEMAS = {
    "index_blocks": schema.BLOCK_SCHEMA,
    "raw_filings": schema.RAW_SCHEMA,
    "run_requests": schema.REQUEST_SCHEMA,
    "fetch_responses": schema.RESPONSE_SCHEMA,
    "roster_payloads": schema.POLL_SCHEMA,
    "default_roster": schema.ROSTER_MEMBER_SCHEMA,
}

EDGE_CASE_CIKS = [
    None,
    "",
    "7\n",
    "X1",
    "\uff17",
    " 7",
    "007",
    "0",
    "000",
    "9" * 18,
    "9" * 19,
    "0" * 25 + "7",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "\u00a0\u3000",
    "\t",
    "A|B",
    "A\nB",
    "A\u2028B",
    "\uffff",
    "\U0001f600",
    "Stra\xdfe",
    "?!",
]
EDGE_CASE_NAMES += [
    "AAA",
    "AAAA",
    "abab",
    "BABA",
    "it's",
    "long " * 300,
    "\ufeff\ufffd",
]
FORMS = ["4", "4", "8-K", "10-K", "10-Q", "NT 10-K", "NT 10-Q", "4/A", "10-K/A"]
EDGE_CASE_FORMS = [None, "", " ", "/A", "4/A/A", "4/a", "4 ", "8-k", "4/A\n"]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-06-01",
    "20230231",
    "202306",
    "20230601\n",
    "00000101",
    "00010101",
    "15821010",
    "99991231",
]
EDGE_CASE_DATES += ["+0230601", "2023-6-01", "2023--0601", "20230601 "]
EDGE_CASE_INDEX_DATES = [
    None,
    "",
    "2023-06-01",
    "20230231",
    "20230601\n",
    "undated",
    "__HIVE_DEFAULT_PARTITION__",
    "a/b=c",
]
EDGE_CASE_FILENAMES = [
    None,
    None,
    "",
    " ",
    "x",
    "X",
    "a|b",
    "/0000000007-23-000001.txt",
    "0000000007-23-000002.txt",
]
EDGE_CASE_FILENAMES += [
    "filings/data/7/0000000007-23-000003.txt\n",
    "filings/data/7/00000000007-23-000004.txt",
]
EDGE_CASE_REQUESTS = [
    None,
    None,
    "",
    " 2024013",
    "yyyy03dd",
    "../.01/.",
    "2024\u0660\u066101",
    "20240401",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 7, 1),
    datetime(2023, 7, 1, 0, 0, 0, 1),
    datetime(2024, 3, 1),
    datetime(2024, 5, 1),
    datetime(2024, 5, 1, 0, 0, 0, 1),
    datetime(2073, 1, 1),
]
EDGE_CASE_LINES = [
    b"Description: daily feed",
    b"   ",
    b"",
    b"1|A|10-K|20240131",
    b"1|A|10-K|20240131|f1|extra|",
    b"1|A|B|10-K|20240131|f1",
    b"||||",
    b" cik | COMPANY NAME |x|y|z|extra",
    b"CI\xe2\x84\xaa|Company Name|x|y|z",
    b"C\xc4\xb0K|Company Name|x|y|z",
    b"CIK|Company Name|short",
    b"CIK|Acme|10-K|20240131|f1",
    b'1|"A|10-K|20240131|f1',
    b"\t007 |A\xc2\xa0|4\x1f|20240131|\xe3\x80\x80f2",
    b"1|Caf\xe9|4|20240131|f3\r",
    b"1|A\xef\xbf\xbd\xff\xef\xbf|4|20240131|f4\xe2\x80",
    b"1|\xed\xa0\x80\xc0\xaf\xf4\x90\x80\x80\xf0\x9f\x98\x80\x00|4|20240131|x",
    b"1|A|4|20240131|f1\x0c2|B|4|20240131|f2\xe2\x80\xa83|C|4|20240131|f1\xc2\x85\x1c\r4|D|4|20240131|f5",
    b"\xff\xfe",
    b"\xef\xbb\xbfCIK|Company Name|Form Type|Date Filed|Filename",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "<html>",
    '{"number": 1}',
    '{"Number": 1, "People": []}',
    '{"number": null, "people": null}',
    ' \n{"people" : [] ,"number":-5 } ',
    '{"number": 3.0, "people": "[1]"}',
    '{"number": "3", "people": {"name": "Ann", "craft": "Ark"}}',
    '{"number": 1e2, "people": 4}',
    '{"number": true, "people": [null, 1, "Ann", [], {}]}',
    '{"number": 9223372036854775807, "people": [{"name": 5, "craft": "Ark"}, {"name": " ", "craft": null}]}',
    '{"number": 9223372036854775808, "people": [{"Name": "Ann", "craft": "Ark", "x": {"name": "Bo"}}]}',
    r'{"number": 2, "people": [{"name": "A\"n\u00e9\n\ud83d\ude00", "craft": "100%s"}, {"name": "", "craft": ""}]}',
    '{"x": {"number": 1, "people": []}}',
    '[{"number": 1, "people": []}]',
    '{"number": 1, "people": [], "note": "cut o',
    '{"number": 1, "people": []} trailing',
    '{"number": 1, "people": []}, {"number": 1, "people": []}',
    '{"number": 1, "people": []}]}',
    '{"number": 1, "people": []}], "x": [',
    '{"number": 1, "people": [], "x": 1, "x": 2}',
    '{"number": 1, "people": [{"name": "Ann", "craft": "Ark", "x": 1, "x": 2}]}',
    "{'number': 1, 'people': []}",
    '{"number": 01, "people": []}',
]


def generate_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate the rows for each table, keyed by table name."""
    rng = random.Random(seed)
    days = [
        date(2023, 1, 1) + timedelta(offset) for offset in rng.sample(range(420), 30)
    ]
    days += [
        date(2023, 6, 1) + timedelta(offset) for offset in (0, 1, 2, 5, 8, 9, 30, 31)
    ]
    raw_rows = [_generate_raw_row(rng, days) for _ in range(1500)]
    raw_rows += rng.sample(raw_rows, 100)
    dates = [f"{day:%Y%m%d}" for day in days[-12:]] + [
        "20240131",
        "20240229",
        "20230231",
        "20241399",
    ]
    requested_dates = [*dates[::2], *dates[:7], *EDGE_CASE_REQUESTS]
    responses = [
        (status, body)
        for status in (200, 200, 399, 600, 400, 599, None)
        for body in EDGE_CASE_BODIES
    ]
    polls = [
        (i, datetime(2023, 3, 10) + timedelta(minutes=50 * i), *response)
        for i, response in enumerate(responses)
    ]
    return {
        "raw_filings": raw_rows,
        "index_blocks": _generate_blocks(rng, dates, raw_rows),
        "run_requests": [
            (i, ds, rng.choice(EDGE_CASE_TIMESTAMPS[1:]))
            for i, ds in enumerate(requested_dates)
        ],
        "fetch_responses": _generate_responses(
            rng,
            [
                ds
                for ds in requested_dates
                if ds and ds[4:6].isascii() and ds[4:6].isdigit()
            ],
        ),
        "roster_payloads": polls + rng.choices(polls, k=60),
        "default_roster": [(7, "Ark", "Ann"), (-1, "Barge", "Bo"), (3, "Ark", "Ann")],
    }


def write(rows_by_table: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write a dataset as Parquet and return its path. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        rows = [
            dict(zip(table_schema.names, row)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table_schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_raw_row(rng: random.Random, days: list[date]) -> tuple:
    def maybe_inject_edge_case(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    cik = "7" if rng.random() < 0.3 else str(rng.randrange(200))
    day = rng.choice(days)
    accession = f"{rng.choice([7, 8, 90]):010d}-23-{rng.randrange(900):06d}"
    filename = (
        "filings/data/7/busy.txt"
        if rng.random() < 0.2
        else f"filings/data/{cik}/{accession}.txt"
    )
    delay = timedelta(minutes=15 * rng.randrange(40), days=rng.choice([1, 1, 40]))
    loaded_at = datetime(day.year, day.month, day.day) + delay
    name_variants = [
        f"Firm {cik} Holdings, Inc.",
        f"FIRM {cik} HOLDINGS INC",
        f"Firm {cik} Holdings",
    ]
    return (
        maybe_inject_edge_case(cik, EDGE_CASE_CIKS),
        maybe_inject_edge_case(rng.choice(name_variants), EDGE_CASE_NAMES),
        maybe_inject_edge_case(rng.choice(FORMS), EDGE_CASE_FORMS),
        maybe_inject_edge_case(
            f"{day - timedelta(rng.choice([0, 0, 1, 7, 8, -1])):%Y%m%d}",
            EDGE_CASE_DATES,
        ),
        maybe_inject_edge_case(filename, EDGE_CASE_FILENAMES),
        maybe_inject_edge_case(loaded_at, EDGE_CASE_TIMESTAMPS),
        maybe_inject_edge_case(f"{day:%Y%m%d}", EDGE_CASE_INDEX_DATES),
    )


def _generate_blocks(
    rng: random.Random, dates: list[str], raw_rows: list[tuple]
) -> list[tuple]:
    def sample_index_lines(ds: str) -> list[bytes]:
        rows = [row for row in raw_rows if row[6] == ds and rng.random() < 0.8]
        return ["|".join(field or "" for field in row[:5]).encode() for row in rows]

    files = {
        ds: b"\n".join(rng.choices(EDGE_CASE_LINES, k=12) + sample_index_lines(ds))
        for ds in dates
    }
    files |= {
        dates[0]: b"",
        dates[1]: make_index_file(),
        dates[2]: b"\n".join(EDGE_CASE_LINES[::-1]),
        dates[3]: files[dates[4]],
    }
    files |= {
        dates[5]: make_index_file("7/busy.txt", "b"),
        dates[6]: make_index_file("b", "7/busy.txt"),
        dates[7]: b"\n\n",
    }
    files |= {
        "20240131": make_index_file("a", "b", "a"),
        "yyyy03dd": b"not a date",
        "2024013": make_index_file("c"),
    }
    objects = {f"raw/master_index/{ds}.idx": content for ds, content in files.items()}
    invalid_names = [
        "20240401.idx.tmp",
        "20240401.IDX",
        "20240401.idx\n",
        "old/20240401.idx",
        "../../20240401.idx",
    ]
    invalid_names += ["", "_SUCCESS"]
    objects |= {
        f"raw/master_index/{name}": make_index_file("stray") for name in invalid_names
    }
    objects |= {"backup/raw/master_index/20240401.idx": files[dates[4]], "raw": b""}

    blocks = []
    for key, content in objects.items():
        lines = content.split(b"\n")
        boundaries = [
            0,
            *(index for index in range(1, len(lines)) if rng.random() < 0.3),
            len(lines),
        ]
        block_ids = sorted(rng.randrange(-(2**40), 2**40) for _ in boundaries)
        for block_id, start, end in zip(block_ids, boundaries, boundaries[1:]):
            blocks.append((block_id, key, b"\n".join(lines[start:end])))
    return rng.sample(blocks, len(blocks))


def _generate_responses(rng: random.Random, dates: list[str]) -> list[tuple]:
    status_sequences = [
        [200],
        [500, None, 200, 404],
        [404] * 4 + [304],
        [503] * 5 + [200],
        [400, 599],
        [],
    ]
    responses = []
    for ds in dict.fromkeys(dates):
        url = f"{BASE_URL}/{ds[:4]}/QTR{(int(ds[4:6]) + 2) // 3}/master.{ds}.idx"
        force_success = not ds.isdigit() or ds in ("20240131", "20240401")
        responses += [
            (url, status)
            for status in (
                [None, 200] if force_success else rng.choice(status_sequences)
            )
        ]
    return [(i, *response) for i, response in enumerate(responses)][::-1]

"""Tests for downloading into the archive. The publisher is simulated by a local folder read via ``file:`` URLs."""

import hashlib
import io
import time
import urllib.error
import urllib.request
from contextlib import suppress

import pytest

from filingmill.plans.fetch import fetch, manifest, check_archive_presence
from filingmill.schema import BLOCK_SCHEMA
from filingmill.sources import transfer
from filingmill.sources.archive import INDEX_FOLDER, FolderArchive, task_storage
from filingmill.sources.dataset import Dataset
from filingmill.sources.frames import date_frame, local_frame
from filingmill.sources.publisher import ReplayPublisher
from filingmill.sources.transfer import Answer, RequestFailed, Retries, Storage
from tests.support import make_local_publisher, write_archive


class FakeResponse(io.BytesIO):
    status = 200

    def __init__(self, body, announced=None):
        super().__init__(body)
        self.headers = {"Content-Length": announced or len(body)}


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(transfer.time, "sleep", sleep_durations.append)
    return sleep_durations


def download(target_path, *bodies):
    """Download from a stub publisher that returns one body per attempt. None simulates a truncated response."""
    remaining_bodies = iter(bodies)

    def iter_chunks():
        body = next(remaining_bodies)
        yield body or b"half a "
        if body is None:
            raise RequestFailed("broken_off", 200)

    return transfer.download(
        "url",
        lambda: Answer(200, iter_chunks()),
        f"file:{target_path}",
        Storage(),
        Retries(),
    )


def test_manifest_validates_only_date_length_and_month(spark):
    dates = ["20240131", "20241231", "abcd0499", "202401", "20241301", "2024ab01", None]
    rows = manifest(date_frame(spark, dates), "https://index.example/daily/").collect()
    assert [row.error for row in rows] == [
        None,
        None,
        None,
        "bad_length",
        "bad_month",
        "bad_month",
        "missing",
    ]
    assert [row.quarter for row in rows] == [1, 4, 2, None, None, None, None]
    assert rows[0].url == "https://index.example/daily/2024/QTR1/master.20240131.idx"
    assert rows[0].object_key == "raw/master_index/20240131.idx"


def test_month_parsing_matches_python_int(spark):
    chars = "012+-_ x\t\n\x1c\x85\xa0\u2003\u0661\uff19\U0001d7d0\xb2"
    months = [first + second for first in chars for second in chars]

    def get_expected_quarter(month):
        with suppress(ValueError):
            return (int(month) + 2) // 3 if 1 <= int(month) <= 12 else None

    rows = manifest(
        date_frame(spark, [f"2024{month}07" for month in months]), "base"
    ).collect()
    assert [row.quarter for row in rows] == list(map(get_expected_quarter, months))


def test_download_succeeds_on_third_attempt(tmp_path, waits):
    result = download(tmp_path / "a.idx", None, None, b"OK")
    expected = {
        "status": "fetched",
        "attempts": 3,
        "n_bytes": 2,
        "sha256": hashlib.sha256(b"OK").hexdigest(),
    }
    assert result.items() >= expected.items()
    assert (
        waits
        == [attempt["wait_seconds"] for attempt in result["attempt_log"]]
        == [0.5, 1, 0.2]
    )


def test_exhausted_retries_preserve_existing_file_and_leave_no_temp_files(
    tmp_path, waits
):
    (tmp_path / "a.idx").write_bytes(b"old")
    result = download(tmp_path / "a.idx", *[None] * 5, b"too late")
    assert (
        result.items()
        >= {
            "status": "failed",
            "attempts": 5,
            "last_error": "url: broken_off 200",
        }.items()
    )
    assert waits == [0.5, 1, 2, 4, 5]
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a.idx": b"old"
    }


def test_backoff_is_capped_at_five_seconds():
    assert [Retries().wait_after(attempt) for attempt in (4, 5, 6)] == [4, 5, 5]


def test_storage_error_is_not_retried(tmp_path, waits):
    (tmp_path / "file").write_bytes(b"")
    with pytest.raises(OSError):
        download(tmp_path / "file/a.idx", b"OK")
    assert waits == []


def test_http_get_sets_user_agent_and_timeout(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.full_url, request.get_header("User-agent"), timeout)
        )
        return FakeResponse(b"body")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert list(
        transfer.http_get(
            "https://index.example/a b.idx", "tests", timeout=30, pause=0
        ).body
    ) == [b"body"]
    assert sent_requests == [("https://index.example/a%20b.idx", "tests", 30)]


@pytest.mark.parametrize(
    ("answer", "reason"),
    [
        (urllib.error.HTTPError("url", 404, "gone", {}, None), "client_error 404"),
        (urllib.error.HTTPError("url", 503, "busy", {}, None), "server_error 503"),
        (TimeoutError(), "timeout"),
        (urllib.error.URLError(TimeoutError()), "timeout"),
        (urllib.error.URLError(ConnectionRefusedError()), "no_answer"),
        (FakeResponse(b"cut", announced=99), "broken_off 200 after 3 of 99 bytes"),
    ],
)
def test_http_get_classifies_errors_timeouts_and_truncated_responses(
    monkeypatch, answer, reason
):
    def fake_urlopen(request, timeout):
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(RequestFailed, match=reason):
        list(
            transfer.http_get(
                "https://index.example/a.idx", "tests", timeout=30, pause=0
            ).body
        )


def test_fetch_archives_exact_bytes_and_overwrites_existing_files(spark, tmp_path):
    body = bytes(range(256)) * 10_000
    publisher = make_local_publisher(
        tmp_path / "site", {"20240131": body, "20240201": b""}
    )
    archive = write_archive(spark, tmp_path / "my archive", {"20240131": b"older copy"})
    requests_df = date_frame(
        spark, ["20240131", "20240131", "20240201", "20240202", "bad"]
    )
    results_by_date = {
        row.ds: row for row in fetch(requests_df, publisher, archive).collect()
    }
    assert (
        "QTR1/master.20240202.idx: no_answer" in results_by_date["20240202"].last_error
    )
    assert {
        ds: (row.status, row.attempts, row.n_bytes, row.sha256)
        for ds, row in results_by_date.items()
    } == {
        "20240131": ("fetched", 1, len(body), hashlib.sha256(body).hexdigest()),
        "20240201": ("fetched", 1, 0, hashlib.sha256().hexdigest()),
        "20240202": ("failed", 5, None, None),
        "bad": ("invalid", 0, None, None),
    }
    archived_files = {
        path.name: path.read_bytes()
        for path in (tmp_path / "my archive" / INDEX_FOLDER).iterdir()
    }
    assert archived_files == {"20240131.idx": body, "20240201.idx": b""}
    presence_by_date = {
        row.ds: row.present
        for row in check_archive_presence(requests_df, archive).collect()
    }
    assert presence_by_date == {"20240131": True, "20240201": True, "20240202": False}


def test_rate_limit_applies_across_all_connections(spark, tmp_path):
    publisher = make_local_publisher(tmp_path / "site", {}, requests_per_second=10)
    dates_df = date_frame(spark, [f"2024010{day}" for day in range(1, 9)])
    start_time = time.monotonic()
    n_requests = sum(
        row.attempts
        for row in fetch(
            dates_df, publisher, FolderArchive(spark, str(tmp_path))
        ).collect()
    )
    assert n_requests == 40
    assert n_requests / (time.monotonic() - start_time) <= 10


def test_fetch_prevents_path_traversal_via_requested_date(spark, datasets, tmp_path):
    dataset = Dataset(spark, datasets["awkward"])
    results_df = fetch(
        dataset.run_requests, dataset.publisher, FolderArchive(spark, str(tmp_path))
    )
    assert results_df.filter("ds = '../.01/.'").first().status == "fetched"
    assert {path.parent for path in tmp_path.rglob("*") if path.is_file()} == {
        tmp_path / INDEX_FOLDER
    }


def test_dates_with_special_characters_are_archived_and_reported_present(
    spark, tmp_path
):
    dates_df = date_frame(
        spark,
        ["202402 7", "2024+107", "é:?#01*%", "20/401/7", "%2F/0177", "%25F01\\\0"],
    )
    responses_df = manifest(dates_df, "base").selectExpr(
        "1L AS response_id", "url", "200 AS status_code"
    )
    archive = FolderArchive(spark, str(tmp_path))
    fetch(
        dates_df,
        ReplayPublisher("base", responses_df, local_frame(spark, [], BLOCK_SCHEMA)),
        archive,
    )
    assert [
        row.present for row in check_archive_presence(dates_df, archive).collect()
    ] == [True] * 6
    assert (tmp_path / INDEX_FOLDER / "202402 7.idx").exists()


def test_task_storage_uses_session_s3_config(spark, tmp_path, monkeypatch):
    # These are dummy credentials.
    s3a_conf = {
        "endpoint.region": "eu-north-1",
        "access.key": "made-up-id",
        "secret.key": "made-up-secret",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    try:
        for name, value in s3a_conf.items():
            hadoop_conf.set(f"fs.s3a.{name}", value)
        storage = task_storage(FolderArchive(spark, str(tmp_path)).folder)
    finally:
        for name in s3a_conf:
            hadoop_conf.unset(f"fs.s3a.{name}")
    monkeypatch.setattr(transfer.fs, "S3FileSystem", dict)
    expected_options = {
        "region": "eu-north-1",
        "access_key": "made-up-id",
        "secret_key": "made-up-secret",
    }
    assert storage.resolve("s3a://bucket/raw/a b.idx") == (
        expected_options,
        "bucket/raw/a b.idx",
    )
    assert "made-up" not in repr(storage)

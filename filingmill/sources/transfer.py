"""Byte-exact file copies, run inside Spark tasks.

Spark's writers generate their own file names and end every row with a line feed, so files that need an exact
name and content are written here. Data is streamed, so no task holds a whole file in memory.
"""

import hashlib
import http.client
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 2**20

OUTCOME_ARROW_SCHEMA = pa.schema(
    {
        "ds": pa.string(),
        "url": pa.string(),
        "status": pa.string(),
        "attempts": pa.int32(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "last_error": pa.string(),
        "attempt_log": pa.list_(
            pa.struct(
                {
                    "status_code": pa.int32(),
                    "outcome": pa.string(),
                    "wait_seconds": pa.float64(),
                }
            )
        ),
    }
)

# Maps Hadoop S3A config keys (without the "fs.s3a." prefix) to PyArrow option names.
S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
}

Batches = Iterable[pa.RecordBatch]


class Answer(NamedTuple):
    """A successful response's status code and streamed body. Reading the body may still raise ``RequestFailed``."""

    status_code: int | None
    body: Iterable[bytes]


class RequestFailed(Exception):
    """A retryable failure of a single download attempt.

    The ``outcome`` is client_error, server_error, timeout, no_answer or broken_off.
    """

    def __init__(
        self, outcome: str, status_code: int | None = None, detail: object = None
    ):
        super().__init__(
            " ".join(str(part) for part in (outcome, status_code, detail) if part)
        )
        self.outcome = outcome
        self.status_code = status_code

    @classmethod
    def with_status(cls, status_code: int) -> "RequestFailed":
        """Create an exception from an HTTP error status code."""
        return cls(
            "server_error" if status_code >= 500 else "client_error", status_code
        )


@dataclass(frozen=True)
class Retries:
    """Attempt limit and delays in seconds: exponential backoff after failures and a short delay after success.

    If ``really_wait`` is false, delays are reported without sleeping.
    """

    attempts: int = 5
    first_wait: float = 0.5
    longest_wait: float = 5.0
    wait_after_success: float = 0.2
    really_wait: bool = True

    def wait_after(self, attempt: int) -> float:
        """Return the backoff in seconds after the given failed attempt (1-based)."""
        return min(self.longest_wait, self.first_wait * 2 ** (attempt - 1))


@dataclass(frozen=True)
class Storage:
    """File system access for Spark tasks. ``s3_options`` is keyed by the PyArrow names in ``S3_OPTIONS``."""

    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to a file system and a path within it."""
        scheme, _, path = uri.partition(":")
        if scheme in ("s3", "s3a") and self.s3_options:
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
        )

    def read_chunks(self, uri: str) -> Iterator[bytes]:
        """Yield a file's bytes in chunks."""
        filesystem, path = self.resolve(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            yield from iter(partial(stream.read, CHUNK_BYTES), b"")

    def write_whole(self, uri: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        filesystem, path = self.resolve(uri)
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent_dir)
        try:
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=CHUNK_BYTES
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise


def download(
    url: str,
    send_request: Callable[[], Answer],
    target: str,
    storage: Storage,
    retries: Retries,
) -> dict:
    """Save the first successful response and return the outcome, with the size and SHA-256 of the stored file.

    Failed requests are retried. Storage errors are not retried and fail the task.
    """
    result = {"url": url, "status": "failed"}
    attempt_log = []
    while result["status"] == "failed" and len(attempt_log) < retries.attempts:
        try:
            status_code, body = send_request()
            storage.write_whole(target, body)
        except RequestFailed as error:
            status_code, outcome, wait_seconds = (
                error.status_code,
                error.outcome,
                retries.wait_after(len(attempt_log) + 1),
            )
            result["last_error"] = f"{url}: {error}"
        else:
            outcome, wait_seconds = "ok", retries.wait_after_success
            result |= {
                "status": "fetched",
                "last_error": None,
                **_size_and_digest(storage.read_chunks(target)),
            }
        attempt_log.append(
            {
                "status_code": status_code,
                "outcome": outcome,
                "wait_seconds": wait_seconds,
            }
        )
        if retries.really_wait:
            time.sleep(wait_seconds)
    return result | {"attempts": len(attempt_log), "attempt_log": attempt_log}


def http_get(url: str, user_agent: str, timeout: float, pause: float) -> Answer:
    """Send a GET request after ``pause`` seconds. An error status or truncated body raises ``RequestFailed``."""
    time.sleep(pause)
    request = urllib.request.Request(
        quote(url, safe="/:@%"), headers={"User-Agent": user_agent}
    )
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        raise RequestFailed.with_status(error.code) from error
    except (OSError, http.client.HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        raise RequestFailed(
            "timeout" if timed_out else "no_answer", detail=error
        ) from error
    return Answer(response.status, _stream_body(response))


def download_live(
    fetch: Callable[[str], Answer], storage: Storage, retries: Retries, batches: Batches
) -> Batches:
    """Download a partition's ``(target, ds, url)`` rows sequentially."""
    for target, ds, url in _iter_rows(batches):
        yield _build_outcome_batch(
            ds, download(url, partial(fetch, url), target, storage, retries)
        )


def download_recorded(
    requests_by_key: Mapping[str, tuple[str, str, str, list[int | None]]],
    storage: Storage,
    retries: Retries,
    batches: Batches,
) -> Batches:
    """Replay downloads from a partition's sorted ``(object_key, content)`` rows.

    Each object's first row is a placeholder for its request, and the rest are the blocks of the response body.
    ``requests_by_key`` maps each object key to its target, date, URL and recorded status codes.
    """
    for key, rows in groupby(_iter_rows(batches), itemgetter(0)):
        target, ds, url, statuses = requests_by_key[key]
        send_request = partial(
            _replay_response, iter(statuses), map(itemgetter(1), islice(rows, 1, None))
        )
        yield _build_outcome_batch(
            ds, download(url, send_request, target, storage, retries)
        )


def join_blocks(storage: Storage, batches: Batches) -> Batches:
    """Write a partition's sorted ``(target, content)`` rows as one file per target, joining blocks with LF."""
    for target, rows in groupby(_iter_rows(batches), itemgetter(0)):
        storage.write_whole(target, _join_with_newlines(map(itemgetter(1), rows)))
        yield pa.record_batch({"target": [target]})


def join_parts(
    header: bytes, source: Storage, destination: Storage, batches: Batches
) -> Batches:
    """Concatenate the header and part files into each target in a partition's sorted ``(target, part)`` rows."""
    for target, rows in groupby(_iter_rows(batches), itemgetter(0)):
        chunks = chain.from_iterable(source.read_chunks(part) for _, part in rows)
        destination.write_whole(target, chain([header], chunks))
        yield pa.record_batch({"target": [target]})


def _stream_body(response: http.client.HTTPResponse) -> Iterator[bytes]:
    content_length = response.headers.get("Content-Length")
    received_bytes = 0
    try:
        with response:
            while chunk := response.read(CHUNK_BYTES):
                received_bytes += len(chunk)
                yield chunk
    except (OSError, http.client.HTTPException) as error:
        raise RequestFailed("broken_off", response.status, error) from error
    if content_length is not None and received_bytes < int(content_length):
        raise RequestFailed(
            "broken_off",
            response.status,
            f"after {received_bytes} of {content_length} bytes",
        )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


def _join_with_newlines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    for index, block in enumerate(blocks):
        yield b"\n" + block if index else block


def _replay_response(statuses: Iterator[int | None], blocks: Iterable[bytes]) -> Answer:
    for status_code in statuses:
        if status_code is None:
            raise RequestFailed("timeout")
        if 400 <= status_code <= 599:
            raise RequestFailed.with_status(status_code)
        return Answer(status_code, _join_with_newlines(blocks))
    raise RequestFailed("no_answer")


def _size_and_digest(chunks: Iterable[bytes]) -> dict:
    n_bytes, digest = 0, hashlib.sha256()
    for chunk in chunks:
        n_bytes += len(chunk)
        digest.update(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}


def _build_outcome_batch(ds: str, result: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"ds": ds, **result}], OUTCOME_ARROW_SCHEMA)

"""Publisher clients that download daily index files over HTTP or replay recorded responses."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filingmill.sources import transfer
from filingmill.sources.frames import local_frame
from filingmill.sources.transfer import Retries, Storage

OUTCOME_SCHEMA = from_arrow_schema(transfer.OUTCOME_ARROW_SCHEMA)


class Publisher(Protocol):
    """A source of index files."""

    base_url: str

    def download(self, requests_df: DataFrame, storage: Storage) -> DataFrame:
        """Plan a download for each row of ``ds``, ``url``, ``object_key`` and ``target``.

        The result has ``OUTCOME_SCHEMA``. Downloads are lazy and run when an action evaluates it.
        """


@dataclass(frozen=True)
class HttpPublisher:
    """HTTP client for a publisher that requires an identifying User-Agent and has a global rate limit.

    Downloads run in ``connections`` tasks that share the rate limit equally. Speculative execution
    would exceed the limit, so sessions with ``spark.speculation`` enabled are rejected.
    """

    base_url: str
    user_agent: str
    timeout: float = 30.0
    requests_per_second: float = 10.0
    connections: int = 5
    retries: Retries = Retries()

    def download(self, requests_df: DataFrame, storage: Storage) -> DataFrame:
        if (
            requests_df.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        ):
            raise ValueError(
                "Turn spark.speculation off to download from a live publisher"
            )
        delay_seconds = self.connections / self.requests_per_second
        fetch = partial(
            transfer.http_get,
            user_agent=self.user_agent,
            timeout=self.timeout,
            pause=delay_seconds,
        )
        partitioned_df = requests_df.select("target", "ds", "url").repartition(
            self.connections, "ds"
        )
        return partitioned_df.mapInArrow(
            partial(transfer.download_live, fetch, storage, self.retries),
            OUTCOME_SCHEMA,
        )


@dataclass(frozen=True)
class ReplayPublisher:
    """A publisher that replays recorded responses offline, so no retry delays are needed.

    The nth request for a URL returns the status of its nth row in ``responses``. The body of a successful
    response is the object with the same key in ``blocks``, or empty if there is none.
    """

    base_url: str
    responses: DataFrame
    blocks: DataFrame
    retries: Retries = Retries(really_wait=False)

    def download(self, requests_df: DataFrame, storage: Storage) -> DataFrame:
        # With one request per date this is safe to collect, and the keys let the scan skip other objects.
        request_rows = requests_df.join(self._statuses(), "url", "left").collect()
        requests_by_key = {
            row.object_key: (row.target, row.ds, row.url, row.statuses or [])
            for row in request_rows
        }
        replay_df = (
            local_frame(
                requests_df.sparkSession,
                [(key,) for key in requests_by_key],
                "object_key string",
            )
            .unionByName(
                self.blocks.where(F.col("object_key").isin(list(requests_by_key))),
                allowMissingColumns=True,
            )
            .repartition("object_key")
            .sortWithinPartitions("object_key", F.asc_nulls_first("block_id"))
            .select("object_key", "content")
        )
        return replay_df.mapInArrow(
            partial(transfer.download_recorded, requests_by_key, storage, self.retries),
            OUTCOME_SCHEMA,
        )

    def _statuses(self) -> DataFrame:
        """Return each URL's recorded status codes in attempt order, up to the attempt limit."""
        attempt = F.row_number().over(Window.partitionBy("url").orderBy("response_id"))
        attempts_df = self.responses.withColumn("attempt", attempt).where(
            F.col("attempt") <= self.retries.attempts
        )
        sorted_attempts = F.sort_array(
            F.collect_list(F.struct("attempt", "status_code"))
        )
        return attempts_df.groupBy("url").agg(
            sorted_attempts["status_code"].alias("statuses")
        )

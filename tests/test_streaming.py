"""Test that streaming jobs produce the same results after a crash and regardless of arrival order."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from filingmill.schema import REQUEST_SCHEMA
from filingmill.sources.archive import INDEX_FOLDER
from filingmill.sources.frames import local_frame
from filingmill.streaming import (
    loads,
    queries,
    replay,
    roster,
    rows,
    running,
    sinks,
    sql,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    documents,
    make_index_file,
    make_raw_df,
    make_raw_row,
    write_archive,
)

NOON = datetime(2024, 1, 31, 12)


@pytest.fixture
def crashes(monkeypatch):
    """Crash each job once after it writes its second micro-batch but before Spark commits it, then restart the job."""
    crashed_batch_ids = []

    def each_batch_with_crash(stream_df, process_batch, job_folder):
        def write_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("crash")

        return running.each_batch(stream_df, write_then_crash, job_folder)

    def run_with_restart(writer):
        try:
            running.run_until_idle(writer)
        except StreamingQueryException:
            running.run_until_idle(writer)

    for module in (loads, rows, roster):
        monkeypatch.setattr(module, "each_batch", each_batch_with_crash)
    monkeypatch.setattr(replay, "run_until_idle", run_with_restart)
    yield
    assert crashed_batch_ids


def run_micro_batch(batch_df, input_dir, job):
    batch_df.write.mode("append").parquet(str(input_dir))
    running.run_until_idle(
        job.writer(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
                str(input_dir)
            )
        )
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        pytest.param(queries.stream_index_load, sql.ARRIVED_RECORDS, id="index load"),
        pytest.param(
            queries.stream_requested_reloads, sql.DATES_AFTER_REQUESTS, id="reloads"
        ),
        pytest.param(
            queries.stream_latest_filings, sql.LATEST_FILINGS, id="latest filings"
        ),
        pytest.param(queries.stream_form_counts, sql.FORM_COUNTS, id="form counts"),
        pytest.param(queries.stream_load_runs, sql.LOAD_RUNS, id="load runs"),
        pytest.param(queries.stream_quality_routing, sql.ROUTED_ROWS, id="routing"),
        pytest.param(
            queries.stream_roster_health, sql.ROSTER_HEALTH, id="roster health"
        ),
    ],
)
def test_batch_replay_is_idempotent(spark, datasets, crashes, query, expected):
    assert_matches_sql(query(spark, datasets["awkward"]), expected, datasets["awkward"])


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001"])
def test_each_new_filing_emits_exactly_one_alert(spark, datasets, crashes, dataset):
    candidate_alerts = set(
        connect_duckdb(datasets[dataset]).sql(sql.NEW_FILING_ALERTS).fetchall()
    )
    alerts = queries.stream_new_filings(spark, datasets[dataset]).collect()
    assert sorted(row.filename for row in alerts) == sorted(
        {candidate[0] for candidate in candidate_alerts}
    )
    assert candidate_alerts.issuperset(alerts)


def test_index_load_ignores_files_in_subdirectories(spark, tmp_path, warehouse):
    root = tmp_path / "watched folder"
    archive = write_archive(spark, root, {"20240130": make_index_file("a")})
    write_archive(
        spark, root / INDEX_FOLDER / "year=2024", {"20240131": make_index_file("b")}
    )
    running.run_until_idle(loads.IndexLoad(warehouse).writer(archive))
    assert documents(warehouse.raw.read()) == {"20240130": ["a"]}


def test_late_row_merges_two_load_sessions(spark, tmp_path, warehouse):
    job = rows.LoadSessions(warehouse)
    run_micro_batch(
        make_raw_df(
            spark,
            [make_raw_row(loaded_at=NOON + timedelta(minutes=m)) for m in (0, 60)],
        ),
        tmp_path,
        job,
    )
    assert job.read().count() == 2
    run_micro_batch(
        make_raw_df(spark, [make_raw_row(loaded_at=NOON + timedelta(minutes=30))]),
        tmp_path,
        job,
    )
    assert job.read().collect() == [("20240131", NOON, NOON + timedelta(hours=1), 3)]


def test_stale_and_missing_file_requests_are_recorded_but_not_applied(
    spark, tmp_path, warehouse
):
    job = loads.RequestedReloads(
        write_archive(spark, tmp_path, {"20240131": make_index_file("first")}),
        warehouse,
    )
    run_micro_batch(
        local_frame(spark, [(1, "20240131", NOON), (2, None, NOON)], REQUEST_SCHEMA),
        tmp_path / "inbox",
        job,
    )
    write_archive(spark, tmp_path, {"20240131": make_index_file("second")})
    run_micro_batch(
        local_frame(
            spark, [(3, "20240131", NOON), (4, "20240201", NOON)], REQUEST_SCHEMA
        ),
        tmp_path / "inbox",
        job,
    )
    assert documents(warehouse.raw.read()) == {"20240131": ["first"]}
    outcomes = dict(job.outcomes.read().select("request_id", "outcome").collect())
    assert outcomes == {1: "applied", 2: "no_file", 3: "superseded", 4: "no_file"}


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    def sum_counts(counts_df):
        return counts_df.groupBy("id").agg(F.sum("n").alias("n"))

    def make_counts_df(n_keys):
        return spark.range(n_keys).withColumn("n", F.lit(1).cast("bigint"))

    table = sinks.UpsertTable(
        warehouse.location / "counts", "id bigint, n bigint", sum_counts
    )
    for batch_id, n_keys in enumerate([0, 20_000, 10, 0, 10, 20_000, 1]):
        for _ in range(2):
            table.upsert(make_counts_df(n_keys), batch_id)
    assert sorted(table.folded.batch_ids()) == [1, 6]
    assert dict(table.read().groupBy("n").count().collect()) == {5: 1, 4: 9, 2: 19_990}

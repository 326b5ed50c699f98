"""Replay stored data through a streaming job in micro-batches to simulate scheduled incremental runs.

The job stops after each batch and restarts from its checkpoint for the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filingmill.sources.archive import INDEX_FOLDER, BlockArchive, FolderArchive
from filingmill.storage.scratch import ScratchFolder
from filingmill.streaming.running import read_parquet_stream, run_until_idle

NUM_MICRO_BATCHES = 3


def replay_rows(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = NUM_MICRO_BATCHES,
) -> None:
    """Stream all of ``df`` through a job. Rows are split into batches round-robin to simulate late-arriving data."""
    with ScratchFolder(df.sparkSession) as scratch:
        staging_dir = scratch / "waiting"
        input_dir = (scratch / "inbox").create_folder()
        batched_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % n_batches
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir.uri)
        stream_df = read_parquet_stream(input_dir, df.schema)
        for batch_id in staging_dir.partition_values("delivery"):
            scratch.move(f"waiting/delivery={batch_id}", f"inbox/{batch_id}")
            run_until_idle(build_writer(stream_df))


def replay_objects(
    source: BlockArchive,
    build_writer: Callable[[FolderArchive], DataStreamWriter],
    n_batches: int = NUM_MICRO_BATCHES,
) -> None:
    """Run a job on a watched folder, moving in all objects of ``source`` as complete files in round-robin batches."""
    spark = source.spark
    with ScratchFolder(spark) as scratch:
        staging_archive, input_archive = (
            FolderArchive(spark, (scratch / name).uri)
            for name in ("waiting", "watched")
        )
        filenames = sorted(
            entry.name for entry in source.unpack_into(staging_archive).folder.entries()
        )
        input_archive.folder.create_folder()
        for batch_id in range(n_batches):
            for name in filenames[batch_id::n_batches]:
                scratch.move(
                    f"waiting/{INDEX_FOLDER}/{name}", f"watched/{INDEX_FOLDER}/{name}"
                )
            run_until_idle(build_writer(input_archive))

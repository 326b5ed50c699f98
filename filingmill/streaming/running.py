"""Helpers for reading streams, configuring writers and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from filingmill.storage.locations import Location


def read_parquet_stream(
    input_dir: Location, schema: StructType, max_bytes_per_trigger: int = 2**38
) -> DataFrame:
    """Stream the Parquet files that land in a folder. A backlog is split into size-limited micro-batches."""
    reader = input_dir.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(input_dir.uri, recursiveFileLookup=True)


def each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None], job_dir: Location
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``batch_fn`` per micro-batch. Aggregations emit only updated rows."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return writer.option("checkpointLocation", (job_dir / "checkpoint").uri)


def run_until_idle(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

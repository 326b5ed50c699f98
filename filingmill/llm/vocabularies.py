"""Locate and read tokenizer files."""

import os

from pyspark.sql import SparkSession


def resolve_tokenizer_uri(filename: str, directory: str | None = None) -> str:
    """Return the URI of a file in a local directory, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return "file://" + os.path.abspath(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
    )


def read(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any Hadoop-compatible filesystem.

    The file is read on the driver, so a local file does not need to exist on the executors.
    """
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()

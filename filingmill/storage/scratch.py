"""Checkpoint intermediate results to shared storage, so executor loss causes a task retry, not a job failure."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filingmill.storage.locations import Location


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")


class ScratchFolder(Location):
    """A new temporary directory on shared storage, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{shared_root(spark)}/filingmill-{uuid.uuid4().hex}")
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def move(self, old_name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        if not self._files.rename(
            self._path.suffix(f"/{old_name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"Cannot move {old_name} to {new_name} in {self.uri}")

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to a new subdirectory and return a DataFrame that reads it back."""
        target = f"{self.uri}/rows-{uuid.uuid4().hex}"
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)


class Rolling:
    """A rolling checkpoint for loops. Each write deletes the previous one; the last is deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: ScratchFolder | None = None

    def __enter__(self) -> "Rolling":
        return self

    def __exit__(self, *_: object) -> None:
        self._replace(None)

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous checkpoint, and return a DataFrame that reads it back."""
        folder = ScratchFolder(self._spark)
        materialized_df = folder.store(df)
        self._replace(folder)
        return materialized_df

    def _replace(self, folder: ScratchFolder | None) -> None:
        if self._folder:
            self._folder.remove()
        self._folder = folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. This also gives Spark accurate size statistics for join planning."""
    return ScratchFolder(df.sparkSession).store(df)


def materialize_and_count(
    df: DataFrame,
    condition: Column | None = None,
    into: ScratchFolder | Rolling | None = None,
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count all rows, or those matching ``condition``, in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = (into or ScratchFolder(df.sparkSession)).store(
        df.observe(observation, count_expr.alias("n"))
    )
    return materialized_df, observation.get["n"]


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit. Intended for long-running jobs."""
    with ScratchFolder(df.sparkSession) as folder:
        yield folder.store(df)

"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelake.errors import PricelakeError
from pricelake.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise PricelakeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A uniquely named temporary folder inside the checkpoint folder.

    It is deleted at the end of the ``with`` block when used as a context manager, otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_folder(spark)}/pricelake-{uuid.uuid4().hex}"
        )
        self.create()
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, truncating lineage and giving Spark size statistics."""
        path = self.child(uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``Scratch.keep``. The result stays readable until the application exits."""
    return Scratch(df.sparkSession).keep(df)


@contextmanager
def cached(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block, partitioned and sorted by ``key``.

    Joins and windows on the key then avoid reshuffling it. Lineage is preserved, so lost partitions are recomputed.
    """
    cached_df = df.repartition(key).sortWithinPartitions(key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise the URI of a new scratch folder."""
    return out_dir or Scratch(spark).uri

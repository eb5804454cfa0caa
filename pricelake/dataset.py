"""Input for the built-in queries: a directory with one Parquet table per input type."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake import schemas
from pricelake.functions.dates import utc_literal
from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.marts.staging import STAGED_COLUMNS, stage_observations
from pricelake.marts.summary import market_observations
from pricelake.marts.validation import validated_observations
from pricelake.sources.lookups import load_lookup

TABLE_SCHEMAS = {
    "bronze_prices": schemas.BRONZE_SCHEMA,
    "reissued_prices": schemas.BRONZE_SCHEMA,
    "states": schemas.STATES_SCHEMA,
    "source_manifest": schemas.MANIFEST_SCHEMA,
    "portal_files": schemas.PORTAL_SCHEMA,
    "landed_files": schemas.FILE_TABLE_SCHEMA,
    "sample_files": schemas.FILE_TABLE_SCHEMA,
    "ingest_ledger": schemas.LEDGER_SCHEMA,
    "file_arrivals": schemas.ARRIVAL_SCHEMA,
}

# Default timestamps for the built-in queries: when a load runs, and when the stored tables were built.
RUN_TIME = datetime(2025, 8, 11, 10)
LAST_BUILD_TIME = datetime(2025, 7, 14)


class Dataset:
    """Reads the ``<data_dir>/<name>.parquet`` tables (files or directories), with staging and validation helpers."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def states(self) -> DataFrame:
        return load_lookup(self.spark, self.path("states"), schemas.STATES_SCHEMA)

    def bronze(self) -> DataFrame:
        return self.table("bronze_prices")

    def bronze_around(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split bronze into rows ingested before ``cutoff`` and rows ingested at or after it."""
        bronze_df = self.bronze()
        is_before_cutoff = col("ingested_at") < utc_literal(cutoff)
        return bronze_df.filter(is_before_cutoff), bronze_df.filter(~is_before_cutoff)

    def staged(self) -> DataFrame:
        return stage_observations(self.bronze())

    def validated(self, columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
        """Return validated observations with at least the key columns, the sale price and ``columns``.

        All downstream branches of a query share one scan and one shuffle.
        """
        return validated_observations(self.staged(), columns, shared=True)

    def market_observations(self, *columns: str) -> DataFrame:
        """Return validated observations that have a location and a product, with their week and ``columns``."""
        return market_observations(self.validated([*LOCALITY_COLUMNS, *columns]))

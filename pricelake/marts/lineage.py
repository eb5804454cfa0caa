"""Source file lineage for the weekly summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pricelake.marts.summary import filter_located_observations
from pricelake.operators.aggregates import group_min_max
from pricelake.operators.joins import join_group_aggregates
from pricelake.schemas import STATE_MARKET_KEY
from pricelake.sources.ledger import get_file_modes
from pricelake.storage.scratch import keep


def build_summary_source_lineage(valid_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each source file's load mode and share of deduplicated observations per week, state and product.

    A ``file_mode`` other than ``real`` flags an aggregate that includes leftover sample data or an ``unrecorded`` file.
    """
    file_stats = keep(
        group_min_max(
            filter_located_observations(valid_df),
            [*STATE_MARKET_KEY, "source_file"],
            "sale_price",
        )
    )
    totals = file_stats.groupBy(*STATE_MARKET_KEY).agg(
        F.sum("n_observations").alias("n_in_market")
    )
    return join_group_aggregates(
        join_group_aggregates(file_stats, totals, STATE_MARKET_KEY),
        get_file_modes(ledger),
        ["source_file"],
        "left",
    ).select(
        *STATE_MARKET_KEY,
        "source_file",
        coalesce("file_mode", lit("unrecorded")).alias("file_mode"),
        "n_observations",
        (col("n_observations") / col("n_in_market")).alias("share"),
        "min_price",
        "max_price",
    )

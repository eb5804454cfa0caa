"""Detect persistent price regimes in each state's weekly series."""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    median,
    min_by,
    when,
)

from pricelake.models import segmentation
from pricelake.schemas import STATE_MARKET_KEY, STATE_SERIES_KEY

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(segmentation)

MIN_EDGE_WEEKS = 2


def detect_price_regimes(
    weekly_stats: DataFrame, min_weeks: int = 6, min_shift: float = 0.04
) -> DataFrame:
    """Return one row per price regime for each series in ``weekly_stats``.

    A regime spans at least ``min_weeks`` weeks with data; shorter deviations are only counted as spikes.
    ``level_change`` is the relative change from the previous regime's level. ``onset`` is ``step`` if the
    price jumped by at least ``min_shift`` at the boundary, and ``drift`` if it changed gradually.
    """
    non_spike_price = when(~col("is_spike"), col("price"))
    series_window = Window.partitionBy(*STATE_SERIES_KEY).orderBy("week")
    avg_price_before = avg(non_spike_price).over(
        series_window.rowsBetween(-MIN_EDGE_WEEKS, -1)
    )
    avg_price_after = avg(non_spike_price).over(
        series_window.rowsBetween(0, MIN_EDGE_WEEKS - 1)
    )
    regimes = (
        _label_weeks(weekly_stats, min_weeks, min_shift)
        .withColumn("jump", avg_price_after / avg_price_before - 1)
        .groupBy(*STATE_SERIES_KEY, "regime_no")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("n_weeks"),
            count_if("is_spike").alias("n_spike_weeks"),
            coalesce(median(non_spike_price), median("price")).alias("level_price"),
            min_by("jump", "week").alias("jump"),
        )
    )
    previous_level = lag("level_price").over(
        Window.partitionBy(*STATE_SERIES_KEY).orderBy("regime_no")
    )
    onset = when(F.abs("jump") >= min_shift, "step").when(col("regime_no") > 1, "drift")
    return regimes.withColumns(
        {"level_change": col("level_price") / previous_level - 1, "onset": onset}
    ).drop("jump")


def _label_weeks(
    weekly_stats: DataFrame, min_weeks: int, min_shift: float
) -> DataFrame:
    """Add ``regime_no`` and ``is_spike``. A series has one row per week, so group size is bounded by the date range."""

    def label_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        regime_no, is_spike = segmentation.segment_series(
            np.log(series["price"].to_numpy()),
            series["n_observations"].to_numpy(),
            min_weeks,
            min_shift,
        )
        return series.assign(regime_no=regime_no, is_spike=is_spike)

    weekly_prices = weekly_stats.select(
        *STATE_MARKET_KEY,
        "n_observations",
        col("median_price").cast("double").alias("price"),
    )
    schema = f"{weekly_prices.schema.toDDL()}, regime_no bigint, is_spike boolean"
    return weekly_prices.groupBy(*STATE_SERIES_KEY).applyInPandas(label_series, schema)

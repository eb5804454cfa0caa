"""Estimate station price effects and cost pass-through."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from pricelake.marts.validation import has_plausible_price
from pricelake.operators.joins import join_group_aggregates
from pricelake.schemas import STATE_MARKET_KEY, STATE_SERIES_KEY, STATION_SERIES_KEY
from pricelake.storage.scratch import Scratch, cached, keep

# Two-sided 5% critical value of the normal distribution.
T_STAT_THRESHOLD = 1.96
PERFECT_FIT_TOLERANCE = 1e-9


def estimate_station_price_effects(
    observations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each station's ``price_factor`` relative to its state's weekly level (1.03 is 3% above market).

    Different stations are sampled each week, so simple averages would confound market levels with station
    fixed effects. Both are instead fitted to the log price by backfitting, each on the other's residuals.
    Rows are shuffled by station once; after that, only the small market levels table is exchanged.
    """
    log_prices = observations.filter(has_plausible_price()).select(
        "tax_id", *STATE_MARKET_KEY, ln("sale_price").alias("y")
    )
    with Scratch(observations.sparkSession) as scratch, cached(
        log_prices, "tax_id"
    ) as cached_prices:
        fitted = cached_prices.withColumn("effect", lit(0.0))
        for _ in range(iterations):
            levels = scratch.keep(
                fitted.groupBy(*STATE_MARKET_KEY).agg(
                    avg(col("y") - col("effect")).alias("level")
                )
            )
            effect = avg(col("y") - col("level")).over(Window.partitionBy("tax_id"))
            fitted = cached_prices.join(
                levels, list(STATE_MARKET_KEY), "left"
            ).withColumn("effect", effect)
        by_station = fitted.groupBy("tax_id")
        return keep(
            by_station.agg(
                F.count("*").alias("n_observations"),
                exp(F.max("effect")).alias("price_factor"),
            )
        )


def estimate_cost_pass_through(
    observations: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Fit a least-squares regression of sale price on purchase price per state and product."""
    sale_price = col("sale_price").cast("double")
    purchase_price = col("purchase_price").cast("double")
    return (
        observations.filter(col("has_margin") & has_plausible_price())
        .groupBy(*STATE_SERIES_KEY)
        .agg(
            F.count("*").alias("n_observations"),
            regr_slope(sale_price, purchase_price).alias("slope"),
            regr_intercept(sale_price, purchase_price).alias("intercept"),
            least(regr_r2(sale_price, purchase_price), lit(1.0)).alias("r_squared"),
            (
                (F.min(sale_price) < F.max(sale_price))
                & (F.min(purchase_price) < F.max(purchase_price))
            ).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("n_observations") >= min_observations))
        .drop("both_vary")
    )


def estimate_asymmetric_pass_through(
    observations: DataFrame, min_steps: int = 30, max_days: int = 28
) -> DataFrame:
    """Test whether sale prices respond faster to purchase price increases than to decreases.

    A step is a pair of consecutive visits with a purchase price. The sale price change is regressed on the
    positive and negative parts of the purchase price change by least squares, and the two slopes are compared
    with a t-test. Rows with a null state hold the national results.
    """
    change_counts = keep(_count_price_change_pairs(observations, max_days))
    count = col("count")
    cost_change = col("rise") + col("fall")
    terms = ("rise", "fall", "sale")
    means = change_counts.groupBy(*STATE_SERIES_KEY).agg(
        F.sum(count).alias("n_steps"),
        *(
            (F.sum(count * col(term)) / F.sum(count)).alias(f"mean_{term}")
            for term in terms
        ),
        (
            (count_distinct(cost_change) >= 3)
            & (F.min(cost_change) < 0)
            & (F.max(cost_change) > 0)
        ).alias("is_varied"),
    )

    def demean(term: str) -> Column:
        return col(term) - col(f"mean_{term}")

    term_pairs = combinations_with_replacement(terms, 2)
    cross_products = [
        F.sum(count * demean(left) * demean(right)).alias(f"{left}_{right}")
        for left, right in term_pairs
    ]
    t_statistic = col("t_statistic")
    verdict = when(t_statistic > T_STAT_THRESHOLD, "rises_faster").when(
        t_statistic < -T_STAT_THRESHOLD, "falls_faster"
    )
    standard_error = expr(
        "sqrt(residual / (n_steps - 3) * (rise_rise + 2 * rise_fall + fall_fall) / determinant)"
    )
    return (
        join_group_aggregates(
            change_counts,
            means.filter(col("is_varied") & (col("n_steps") >= min_steps)),
            STATE_SERIES_KEY,
        )
        .groupBy(*STATE_SERIES_KEY, "n_steps")
        .agg(*cross_products)
        .withColumn(
            "determinant", expr("rise_rise * fall_fall - rise_fall * rise_fall")
        )
        .withColumn(
            "rise_slope",
            expr("(rise_sale * fall_fall - fall_sale * rise_fall) / determinant"),
        )
        .withColumn(
            "fall_slope",
            expr("(fall_sale * rise_rise - rise_sale * rise_fall) / determinant"),
        )
        .withColumn(
            "residual",
            expr("sale_sale - rise_slope * rise_sale - fall_slope * fall_sale"),
        )
        .withColumn(
            "gap",
            when(
                col("residual") >= PERFECT_FIT_TOLERANCE,
                col("rise_slope") - col("fall_slope"),
            ),
        )
        .withColumn("t_statistic", try_divide("gap", standard_error))
        .withColumn("verdict", verdict.otherwise("undecided"))
        .select(
            *STATE_SERIES_KEY,
            "n_steps",
            "rise_slope",
            "fall_slope",
            "t_statistic",
            "verdict",
        )
    )


def _count_price_change_pairs(observations: DataFrame, max_days: int) -> DataFrame:
    """Count (sale, purchase) price change pairs, emitting each for its state and for the national (null) state."""
    series_window = Window.partitionBy(*STATION_SERIES_KEY).orderBy("observed_on")

    def diff_from_previous(column: str) -> Column:
        return (col(column) - lag(column).over(series_window)).cast("double")

    return (
        observations.filter(col("has_margin") & has_plausible_price())
        .withColumn(
            "days", datediff("observed_on", lag("observed_on").over(series_window))
        )
        .withColumns(
            {
                "sale": diff_from_previous("sale_price"),
                "cost": diff_from_previous("purchase_price"),
            }
        )
        .filter(col("days") <= max_days)
        .groupBy(*STATE_SERIES_KEY, "sale", "cost")
        .count()
        .withColumn("state", explode(array("state", lit(None))))
        .withColumns(
            {"rise": greatest("cost", lit(0.0)), "fall": least("cost", lit(0.0))}
        )
    )

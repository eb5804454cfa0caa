"""Check digit validation for company tax IDs (CNPJ)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    endswith,
    lit,
    pmod,
    struct,
    substring,
)

from pricelake.marts.dimensions import LOCALITY_COLUMNS, RECENCY_ORDER

# Weights for the digits preceding the second check digit. The first check digit omits the leading weight.
CHECK_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def compute_check_digits(tax_id: Column | str) -> Column:
    """Compute the two check digits, as a string, from the first twelve digits of a tax ID."""
    digits = [
        F.ascii(substring(tax_id, position, 1)) - ord("0") for position in range(1, 13)
    ]
    for weights in (CHECK_DIGIT_WEIGHTS[1:], CHECK_DIGIT_WEIGHTS):
        weighted_sum = sum(
            digit * weight for digit, weight in zip(digits, weights, strict=True)
        )
        digits.append(pmod(-weighted_sum, lit(11)) % 10)
    return concat(*(digit.cast("string") for digit in digits[-2:]))


def find_stations_with_invalid_check_digits(valid_df: DataFrame) -> DataFrame:
    """Return each station whose tax ID has invalid check digits, with its latest name and locality."""
    latest = F.max(struct(*RECENCY_ORDER, "station_name", *LOCALITY_COLUMNS)).alias(
        "latest"
    )
    stations_df = valid_df.groupBy("tax_id").agg(
        latest, count("*").alias("n_observations")
    )
    return stations_df.select(
        "tax_id",
        compute_check_digits("tax_id").alias("expected_digits"),
        *("latest.station_name", "latest.state", "latest.city", "n_observations"),
        col("latest.observed_on").alias("last_observed_on"),
    ).filter(~endswith("tax_id", "expected_digits"))

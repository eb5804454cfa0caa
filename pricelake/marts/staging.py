"""Staging layer: clean and cast raw bronze strings, with one output row per input row."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pricelake.errors import MissingColumnsError
from pricelake.functions.parsing import parse_comma_decimal, parse_day_first
from pricelake.functions.text import (
    clean_label,
    clean_place,
    clean_text,
    clean_unit,
    digits_only,
)

# Staged columns in output order, each mapped to the rule applied to the bronze column of the same name.
CLEANING_RULES = {
    "region_code": clean_text,
    "state": clean_text,
    "city": clean_place,
    "station_name": clean_text,
    "tax_id": digits_only,
    "street": clean_text,
    "street_number": clean_text,
    "district": clean_text,
    "postcode": clean_text,
    "product": clean_label,
    "observed_on": parse_day_first,
    "sale_price": parse_comma_decimal,
    "purchase_price": parse_comma_decimal,
    "unit": clean_unit,
    "brand": clean_label,
    "source_file": col,
    "ingested_at": col,
}
STAGED_COLUMNS = tuple(CLEANING_RULES)


@cache
def staged_column(name: str) -> Column:
    """Return the expression that cleans and casts a bronze column. Cached because building it takes many JVM calls."""
    return CLEANING_RULES[name](name)


def stage_observations(
    bronze_df: DataFrame, strict: bool = False, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Clean and cast every bronze row. Unparseable values become null and no rows are dropped.

    With ``strict``, a malformed date fails the job instead. ``carry`` lists additional pass-through columns.
    """
    missing = [name for name in STAGED_COLUMNS if name not in bronze_df.columns]
    if missing:
        raise MissingColumnsError(
            f"No bronze file has these columns: {', '.join(missing)}"
        )
    staged_exprs = {name: staged_column(name) for name in STAGED_COLUMNS}
    if strict:
        staged_exprs["observed_on"] = parse_day_first("observed_on", strict=True)
    return bronze_df.select(
        *(expr.alias(name) for name, expr in staged_exprs.items()), *carry
    )

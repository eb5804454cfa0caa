"""Parsers for Brazilian date and number formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    raise_error,
    replace,
    substring_index,
    when,
)

from pricelake.functions.text import clean_text
from pricelake.schemas import PRICE_TYPE

# Spark's parsers accept signed years, year 0 and non-ASCII digits; these patterns reject them.
DAY_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
DECIMAL_NUMBER = (
    r"\A\s*[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)


def parse_day_first(text: Column | str, strict: bool = False) -> Column:
    """Parse a day/month/year date. Malformed or invalid dates become null, or fail the job if ``strict``."""
    trimmed = clean_text(text)
    # Reordering the parts and casting is cheaper than using a date formatter.
    day = substring_index(trimmed, "/", 1)
    year = substring_index(trimmed, "/", -1)
    month = substring_index(substring_index(trimmed, "/", 2), "/", -1)
    date = when(
        trimmed.rlike(DAY_FIRST_DATE), concat_ws("-", year, month, day).try_cast("date")
    )
    if not strict:
        return date
    parse_error = raise_error(format_string("Malformed date: '%s'", trimmed))
    return when(trimmed.isNotNull(), coalesce(date, parse_error))


def parse_comma_decimal(text: Column | str) -> Column:
    """Parse a price with a decimal comma or point, rounding to three decimal places.

    Non-numeric text, values that overflow and numbers with a thousands separator (``'1.234,56'``) become null.
    """
    trimmed = clean_text(text)
    number = replace(trimmed, lit(","), lit("."))
    # Decimal casts take time proportional to the exponent, so check the magnitude first to skip extreme values.
    magnitude = F.abs(number.try_cast("double"))
    price = when(magnitude < 1e-4, lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e8, number.try_cast(PRICE_TYPE)
    )
    return when(trimmed.rlike(DECIMAL_NUMBER), price)

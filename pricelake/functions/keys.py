"""Keys derived from other columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, substring

# Placeholder for a null key part. Changing it would change existing surrogate keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
COMPANY_DIGITS = 8


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the column values joined by ``-``, so any job can derive the key without a lookup."""
    parts = (coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns)
    return md5(concat_ws("-", *parts))


def company_of(tax_id: Column | str) -> Column:
    """Return the prefix of a station's tax ID that identifies the company that owns it."""
    return substring(tax_id, 1, COMPANY_DIGITS)

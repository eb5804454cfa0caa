"""Helpers for districts, the local markets in which stations compete on price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from pricelake.functions.text import is_filled

DISTRICT_KEY = ("state", "city", "district")


def filter_known_districts(observations: DataFrame) -> DataFrame:
    """Keep observations that have a district, and normalise its name to upper case."""
    return observations.filter(is_filled("district")).withColumn(
        "district", upper("district")
    )

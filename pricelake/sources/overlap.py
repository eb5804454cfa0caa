"""Reports on overlap between source files and changes between file versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)

from pricelake.marts.staging import stage_observations
from pricelake.marts.validation import filter_valid, has_valid_key, get_latest_versions
from pricelake.operators.aggregates import conditional_counts
from pricelake.operators.pairs import self_join_on_key
from pricelake.schemas import OBSERVATION_KEY
from pricelake.sources.arrivals import ARRIVAL_ORDER
from pricelake.sources.csv_reader import read_records
from pricelake.sources.files import fingerprint_files, is_loadable
from pricelake.storage.scratch import keep


def source_overlap_report(staged: DataFrame) -> DataFrame:
    """Return the shared observation count, date range and price mismatch count for each overlapping file pair.

    To avoid self-joining every observation, those with the same set of files and the same price conflicts
    (if any) are aggregated first, and only one representative per group is joined.
    """
    versions = (
        staged.groupBy(
            when(has_valid_key(), struct(*OBSERVATION_KEY)).alias("observation"),
            "source_file",
        )
        .agg(F.max("sale_price").alias("price"))
        .filter(col("observation").isNotNull())
    )
    price = struct("price")
    shared_observations = (
        versions.groupBy("observation")
        .agg(
            count("*").alias("n_files"),
            _set_digest(col("source_file")).alias("files"),
            when(
                F.min(price) != F.max(price),
                _set_digest(to_json(struct("source_file", "price"))),
            ).alias("disagreement"),
        )
        .filter("n_files > 1")
    )
    overlap_groups = shared_observations.groupBy("files", "disagreement").agg(
        F.min("observation").alias("observation"),
        count("*").alias("n_observations"),
        F.min("observation.observed_on").alias("first_on"),
        F.max("observation.observed_on").alias("last_on"),
    )
    representatives = keep(
        versions.join(overlap_groups.drop("files", "disagreement"), "observation")
    )
    price_differs = ~col("a.price").eqNullSafe(col("b.price"))
    return (
        self_join_on_key(representatives, ["observation"], "source_file")
        .groupBy(
            col("a.source_file").alias("file_a"), col("b.source_file").alias("file_b")
        )
        .agg(
            F.sum("a.n_observations").alias("n_shared"),
            F.sum(when(price_differs, col("a.n_observations")).otherwise(0)).alias(
                "n_disagree"
            ),
            F.min("a.first_on").alias("first_shared_on"),
            F.max("a.last_on").alias("last_shared_on"),
        )
    )


def replaced_file_changes(arrivals: DataFrame) -> DataFrame:
    """Count each arrival's added, dropped, repriced and unchanged valid observations against the previous version."""
    files = arrivals.filter(is_loadable())
    arrival_window = Window.partitionBy("file_name").orderBy(*ARRIVAL_ORDER)
    arrival_history = keep(
        files.select(
            "arrival_id",
            "file_name",
            octet_length("file_bytes").alias("n_bytes"),
            lag("arrival_id").over(arrival_window).alias("previous_arrival_id"),
            lead("arrival_id").over(arrival_window).alias("next_arrival_id"),
        )
    )
    source_files = files.withColumnsRenamed(
        {"file_name": "source_file", "arrived_at": "ingested_at"}
    )
    n_bytes = arrival_history.agg(F.sum("n_bytes")).first()[0] or 0
    records = read_records(
        fingerprint_files(source_files),
        n_bytes,
        carry=["arrival_id", "source_file", "ingested_at"],
    )
    staged = stage_observations(records, carry=["arrival_id"])
    valid = filter_valid(
        get_latest_versions(staged, [], per=["arrival_id"], by_station=False)
    )

    # Emit each observation twice: as the new value for its own arrival and the old value for the next one.
    comparison_sides = posexplode(array("arrival_id", "next_arrival_id")).alias(
        "is_old", "compared_in"
    )
    prices = (
        valid.join(
            arrival_history.select("arrival_id", "next_arrival_id"), "arrival_id"
        )
        .select(*OBSERVATION_KEY, "sale_price", comparison_sides)
        .filter(col("compared_in").isNotNull())
        .groupBy(col("compared_in").alias("arrival_id"), *OBSERVATION_KEY)
        .agg(
            F.max(when(col("is_old") == 0, col("sale_price"))).alias("new"),
            F.max(when(col("is_old") == 1, col("sale_price"))).alias("old"),
        )
    )
    old, new = col("old"), col("new")
    conditions = {
        "n_added": old.isNull(),
        "n_dropped": new.isNull(),
        "n_repriced": old != new,
        "n_same": old == new,
    }
    return (
        arrival_history.select("arrival_id", "file_name", "previous_arrival_id")
        .join(
            conditional_counts(prices, conditions, ["arrival_id"]), "arrival_id", "left"
        )
        .fillna(0, list(conditions))
    )


def _set_digest(column: Column) -> Column:
    """Aggregate distinct strings into an order-independent 128-bit hash without collecting them."""
    return struct(*(bit_xor(xxhash64(lit(seed), column)) for seed in (1, 2)))

"""Record linkage: identify physical stations across changes in tax id, name and address spelling.

Text is normalised, and missing address fields are imputed from other records with the same tax id.
Records are then grouped into tenancies, one per tax id and address. Tenancies that share a match key
are linked to the smallest tenancy id with that key, which avoids pairwise comparison within a block.
A site is a connected component of tenancies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    length,
    lit,
    map_from_arrays,
    md5,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from pricelake.functions.keys import surrogate_key
from pricelake.functions.text import digits_only, strip_accents
from pricelake.operators.components import connected_components
from pricelake.operators.joins import join_group_aggregates
from pricelake.storage.scratch import keep

RECORD_COLUMNS = (
    "tax_id",
    "station_name",
    "street",
    "street_number",
    "postcode",
    "city",
    "state",
)
TENANCY_KEY = ("tax_id", "town", "road", "number")

# Common abbreviations in street names, mapped to their expansions.
ABBREVIATIONS = {
    "AL": "ALAMEDA",
    "AV": "AVENIDA",
    "DR": "DOUTOR",
    "EST": "ESTRADA",
    "ESTR": "ESTRADA",
    "GOV": "GOVERNADOR",
    "PC": "PRACA",
    "PCA": "PRACA",
    "PRES": "PRESIDENTE",
    "PROF": "PROFESSOR",
    "R": "RUA",
    "ROD": "RODOVIA",
    "STA": "SANTA",
    "STO": "SANTO",
    "TRAV": "TRAVESSA",
    "TV": "TRAVESSA",
}
# Words that do not distinguish streets or stations: connectives, then legal forms and industry terms.
STOP_WORDS = ("DA", "DAS", "DE", "DO", "DOS", "E")
GENERIC_NAME_WORDS = (
    *("CIA", "EIRELI", "EPP", "LTDA", "ME", "S", "A", "SA"),
    *("AUTO", "COMBUSTIVEIS", "COMERCIO", "POSTO", "POSTOS", "REDE"),
)
# Tolerate typos only in long words; "RUA B" and "RUA C" are different streets.
LONG_WORD_LETTER_PATTERN = r"\p{L}(?=\p{L}{3})|(?<=\p{L}{3})\p{L}"


def link_station_records(valid_df: DataFrame) -> DataFrame:
    """Return each distinct station record with the ``site_id`` of its physical station.

    A site keeps its id when its owner changes, and an owner who relocates appears at two sites.
    ``n_tax_ids`` counts the site's tax ids and ``current_tax_id`` is the most recently observed one.
    """
    record_stats = valid_df.groupBy(*RECORD_COLUMNS).agg(
        count("*").alias("n_observations"),
        F.min("observed_on").alias("first_observed_on"),
        F.max("observed_on").alias("last_observed_on"),
    )
    records = keep(
        _impute_missing_address(_normalise_records(record_stats)).withColumn(
            "tenancy", surrogate_key(*TENANCY_KEY)
        )
    )
    components = connected_components(
        _build_edges(_build_tenancies(records)), "tenancy", "partner"
    ).toDF("tenancy", "component")
    linked = records.join(components, "tenancy", "left").withColumn(
        "site_id", coalesce("component", "tenancy")
    )
    sites = linked.groupBy("site_id").agg(
        count_distinct("tax_id").alias("n_tax_ids"),
        F.max(struct("last_observed_on", "tax_id"))["tax_id"].alias("current_tax_id"),
    )
    return join_group_aggregates(linked, sites, ["site_id"]).select(
        *record_stats.columns, *sites.columns
    )


def _normalise_records(records: DataFrame) -> DataFrame:
    def tokenise(column: str, stop_words: Sequence[str]) -> Column:
        return array_except(
            split(upper(strip_accents(column)), r"[^\p{L}\p{N}]+"),
            lit(["", *stop_words]),
        )

    expansions = map_from_arrays(
        lit(list(ABBREVIATIONS)), lit(list(ABBREVIATIONS.values()))
    )
    road_tokens = transform(
        tokenise("street", STOP_WORDS),
        lambda token: coalesce(try_element_at(expansions, token), token),
    )
    normalised = {
        "name": array_join(
            tokenise("station_name", STOP_WORDS + GENERIC_NAME_WORDS), ""
        ),
        "road": array_join(road_tokens, " "),
        "number": _normalise_street_number(upper("street_number")),
        "zip": digits_only("postcode"),
        "town": array_join(tokenise("city", ()), " "),
        "state_code": upper("state"),
    }
    return records.withColumns(
        {name: nullif(value, lit("")) for name, value in normalised.items()}
    )


def _normalise_street_number(raw_number: Column) -> Column:
    """Normalise a street number, e.g. ``NO 01.500`` to ``1500``.

    ``KM 1,5``, ``KM 15`` and ``15A`` remain distinct. ``S/N`` and ``0`` become null.
    """
    stripped = regexp_replace(
        raw_number,
        r"^N(?:[ºO]|[UÚ]MERO)?(?!\p{L})|(?<=[0-9])\.(?=[0-9]{3}(?![0-9]))",
        "",
    )
    delimited = regexp_replace(stripped, r"(?<=[0-9])[^\p{L}0-9]+(?=[0-9])", ",")
    normalised = regexp_replace(
        delimited, r"(?<![0-9,])0+(?=[0-9])|(?<![0-9]),|,(?![0-9])|[^\p{L}0-9,]", ""
    )
    return when(raw_number.rlike("[1-9]"), normalised)


def _impute_missing_address(records: DataFrame) -> DataFrame:
    """Impute a missing street, number or town from the most observed similar record with the same tax id."""

    def impute(column: str, *group_cols: str) -> Column:
        value = _most_observed_value(column).over(
            Window.partitionBy("tax_id", *group_cols)
        )[column]
        return when(concat("tax_id", *group_cols).isNotNull(), value)

    return (
        records.repartition("tax_id")
        .withColumn(
            "road",
            coalesce(
                "road", impute("road", "zip"), impute("road", "number"), impute("road")
            ),
        )
        .withColumn("number", coalesce("number", impute("number", "road")))
        .withColumn(
            "town",
            coalesce(
                "town", impute("town", "zip"), impute("town", "road"), impute("town")
            ),
        )
    )


def _build_tenancies(records: DataFrame) -> DataFrame:
    return keep(
        records.groupBy("tenancy", *TENANCY_KEY).agg(
            *(
                _most_observed_value(column)[column].alias(column)
                for column in ("state_code", "zip", "name")
            ),
            F.min("first_observed_on").alias("since"),
            F.max("last_observed_on").alias("until"),
        )
    )


def _most_observed_value(column: str) -> Column:
    """Aggregate to a struct holding the column's value from the most observed record where it is not null."""
    return F.max(when(col(column).isNotNull(), struct("n_observations", column)))


def _build_edges(tenancies: DataFrame) -> DataFrame:
    keys = tenancies.select("tenancy", explode(_match_keys()).alias("key"))
    representatives = keys.groupBy("key").agg(F.min("tenancy").alias("partner"))
    return (
        join_group_aggregates(keys, representatives, ["key"])
        .drop("key")
        .unionByName(_link_successive_tenants(tenancies))
    )


def _match_keys() -> Column:
    """Build the match keys that identify tenancies of the same site, omitting any key with a null part."""
    unnumbered_road = when(isnull("number"), col("road"))
    exact_keys = array(
        _match_key("same address", "state_code", "town", "road", "number"),
        _match_key("same owner", "tax_id", _postal_area(), coalesce("number", lit(""))),
    )
    fuzzy_street_keys = _fuzzy_match_keys(
        "respelled street", "road", _postal_area(), "number"
    )
    fuzzy_name_keys = _fuzzy_match_keys(
        "respelled name", "name", _postal_area(), unnumbered_road
    )
    return array_compact(concat(exact_keys, fuzzy_street_keys, fuzzy_name_keys))


def _postal_area() -> Column:
    """Concatenate the postcode and the town, if any, so that a wrong postcode cannot match across towns."""
    return concat("zip", coalesce("town", lit("")))


def _match_key(rule: str, *parts: Column | str) -> Column:
    return when(concat(*parts).isNotNull(), md5(concat_ws("|", lit(rule), *parts)))


def _fuzzy_match_keys(rule: str, text_col: str, *parts: Column | str) -> Column:
    """Build keys for the text and its single-letter deletions, so that spellings one typo apart share a key."""
    deletion_mask = concat(
        regexp_replace(text_col, LONG_WORD_LETTER_PATTERN, "#"), lit("#")
    )

    def deletion_key(position: Column) -> Column:
        variant = overlay(text_col, lit(""), position, 1)
        return when(
            substring(deletion_mask, position, 1) == "#",
            _match_key(rule, variant, *parts),
        )

    return transform(sequence(lit(1), zeroifnull(length(text_col)) + 1), deletion_key)


def _link_successive_tenants(tenancies: DataFrame) -> DataFrame:
    """Link the tenancies of a street and postcode if no date ranges overlap and no street numbers conflict."""
    block_key = ["postal_area", "road"]
    candidates = tenancies.withColumn("postal_area", _postal_area()).dropna(
        subset=block_key
    )
    duration_days = datediff("until", "since") + 1
    blocks = (
        candidates.groupBy(*block_key)
        .agg(
            F.min("tenancy").alias("partner"),
            F.min("number").eqNullSafe(F.max("number")).alias("one_number"),
            (
                F.sum(duration_days) <= datediff(F.max("until"), F.min("since")) + 1
            ).alias("fits_calendar"),
        )
        .filter("one_number AND fits_calendar")
    )
    # A remaining block has no more tenancies than days in its date range, which bounds the window partitions.
    overlaps = col("since") <= lag("until").over(
        Window.partitionBy(*block_key).orderBy("since")
    )
    return (
        join_group_aggregates(candidates, blocks, block_key)
        .withColumn("overlaps", overlaps)
        .withColumn(
            "n_overlaps", count_if("overlaps").over(Window.partitionBy(*block_key))
        )
        .filter("n_overlaps = 0")
        .select("tenancy", "partner")
    )

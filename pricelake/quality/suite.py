"""Data quality checks run on every warehouse build, and the resulting report.

Every check counts matching rows, either globally or per key, and optionally compares the result with a second
count. Global counts are computed together with the table row counts in one aggregation that shuffles no input
rows. Only per-key checks, such as uniqueness and referential integrity, shuffle their keys, and long keys are
shuffled only if a duplicate hash is found.
To inspect the failing rows, use the check of the same name in ``pricelake.quality.checks``.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from pricelake.errors import QualityError
from pricelake.marts.dimensions import GAS_CATEGORY, LIQUID_CATEGORY
from pricelake.marts.validation import has_plausible_price
from pricelake.operators.aggregates import conditional_counts
from pricelake.operators.joins import union_by_name
from pricelake.quality.checks import MAX_FLAGGED_SHARE
from pricelake.session import run_concurrently


@dataclass(frozen=True, eq=False)
class CountMetric:
    """A count of the rows in ``table`` that match ``where``, grouped by ``key`` if one is given."""

    table: str
    where: Column | None = None
    key: Column | None = None


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule on the table referenced by the ``counted`` metric.

    ``failures`` maps the ``counted`` and ``against`` counts to a failure count. It receives columns for per-key
    counts and integers for global counts.
    ``screened`` enables a hash pre-check for rules that can only fail on duplicate keys: if all key hashes are
    distinct, the check passes.
    """

    kind: str
    target: str
    counted: CountMetric
    failures: Callable
    against: CountMetric | None = None
    severity: str = "error"
    screened: bool = False


def _count_as_failures(counted: int, _: int) -> int:
    return counted


def _is_duplicate(counted: Column, _: Column) -> Column:
    return counted > 1


def _exceeds_max_share(part: int, whole: int) -> bool:
    return whole > 0 and part / whole > MAX_FLAGGED_SHARE


def not_null(table: str, column: str) -> Check:
    """Build a check that counts one failure per null value."""
    return Check(
        "not_null", column, CountMetric(table, isnull(column)), _count_as_failures
    )


def unique(table: str, column: str, screened: bool = False) -> Check:
    """Build a check that counts one failure per duplicated non-null value.

    Set ``screened`` for long keys in a large table to check their hashes first.
    """
    return Check(
        "unique",
        column,
        _value_count_metric(table, column),
        _is_duplicate,
        screened=screened,
    )


def unique_combination(table: str, *columns: str) -> Check:
    """Build a check that counts one failure per duplicated composite key. Nulls are treated as equal."""
    key_metric = CountMetric(table, key=to_json(struct(*columns)))
    return Check("unique_combination", ",".join(columns), key_metric, _is_duplicate)


def accepted_values(table: str, column: str, *accepted: str) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``accepted``."""
    invalid_metric = CountMetric(table, ~col(column).isin(*accepted), col(column))
    return Check(
        "accepted_values", column, invalid_metric, lambda counted, _: counted > 0
    )


def relationship(table: str, key: str, dimension: str) -> Check:
    """Build a check that counts one failure per row whose non-null foreign key is missing from ``dimension``."""

    def count_orphans(counted: Column, against: Column) -> Column:
        return when(against == 0, counted)

    return Check(
        "relationship",
        key,
        _value_count_metric(table, key),
        count_orphans,
        against=_value_count_metric(dimension, key),
    )


def negative_margin_share(table: str) -> Check:
    """Build a check that warns if more than ``MAX_FLAGGED_SHARE`` of the known margins are negative."""
    has_margin = col("has_margin")
    is_negative = col("has_margin") & col("is_negative_margin")
    return Check(
        "negative_margin_share",
        "*",
        CountMetric(table, is_negative),
        _exceeds_max_share,
        CountMetric(table, has_margin),
        "warn",
    )


def exclusion_rate(table: str, source: str) -> Check:
    """Build a check that warns if more than ``MAX_FLAGGED_SHARE`` of the source rows were excluded."""
    return Check(
        "exclusion_rate",
        "*",
        CountMetric(table),
        lambda n_retained, n_source: _exceeds_max_share(
            n_source - n_retained, n_source
        ),
        CountMetric(source),
        "warn",
    )


@cache
def warehouse_checks() -> tuple[Check, ...]:
    """Return the default suite: 27 checks that can block a build and two that only warn."""
    return (
        not_null("states", "state"),
        unique("states", "state"),
        not_null("stage_observations", "observed_on"),
        not_null("validated_observations", "observation_id"),
        unique("validated_observations", "observation_id", screened=True),
        not_null("validated_observations", "sale_price"),
        not_null("validated_observations", "tax_id"),
        negative_margin_share("validated_observations"),
        exclusion_rate("validated_observations", "stage_observations"),
        not_null("product_dim", "product"),
        unique("product_dim", "product"),
        accepted_values("product_dim", "category", LIQUID_CATEGORY, GAS_CATEGORY),
        not_null("locality_dim", "locality_id"),
        unique("locality_dim", "locality_id"),
        not_null("locality_dim", "region"),
        unique_combination("locality_dim", "state", "city"),
        not_null("station_dim", "tax_id"),
        unique("station_dim", "tax_id"),
        not_null("price_fact", "observation_id"),
        unique("price_fact", "observation_id", screened=True),
        not_null("price_fact", "sale_price"),
        not_null("price_fact", "locality_id"),
        relationship("price_fact", "tax_id", "station_dim"),
        relationship("price_fact", "product", "product_dim"),
        relationship("price_fact", "locality_id", "locality_dim"),
        Check(
            "range",
            "sale_price",
            CountMetric("price_fact", ~has_plausible_price()),
            _count_as_failures,
        ),
        not_null("weekly_summary", "median_price"),
        not_null("weekly_summary", "n_observations"),
        unique_combination("weekly_summary", "week", "state", "product"),
    )


def quality_report(
    tables: Mapping[str, DataFrame], suite: Sequence[Check] | None = None
) -> DataFrame:
    """Return one row per check with its failure count and status (``pass``, or its severity if it failed)."""
    return run_checks(tables, suite)[0]


def run_checks(
    tables: Mapping[str, DataFrame], suite: Sequence[Check] | None = None
) -> tuple[DataFrame, dict]:
    """Run the checks and return the quality report and the row count of each checked table."""
    spark, suite = next(iter(tables.values())).sparkSession, suite or warehouse_checks()
    jobs = {
        "totals": partial(_compute_totals, tables, suite),
        "by key": partial(_count_failures_by_key, tables, suite),
    }
    totals, keyed_failures = run_concurrently(spark, jobs).values()
    failure_counts = [
        (
            check.failures(totals[check.counted], totals[check.against])
            if check.counted.key is None
            else keyed_failures[check_no]
        )
        for check_no, check in enumerate(suite)
    ]
    report_rows = [
        {
            "table_name": check.counted.table,
            "check_kind": check.kind,
            "target": check.target,
            "severity": check.severity,
            "failures": int(n_failures),
            "status": check.severity if n_failures else "pass",
        }
        for check, n_failures in zip(suite, failure_counts)
    ]
    row_counts = {check.counted.table: totals[check.counted.table] for check in suite}
    return spark.createDataFrame(pa.Table.from_pylist(report_rows)), row_counts


def failed_checks(report_df: DataFrame) -> dict[str, list[str]]:
    """Return descriptions of the failed checks, grouped by severity (``error`` or ``warn``)."""
    failed: dict[str, list[str]] = {"error": [], "warn": []}
    for row in report_df.filter("status != 'pass'").collect():
        failed[row.status].append(
            f"{row.check_kind} on {row.table_name}({row.target}): {row.failures}"
        )
    return failed


def raise_on_errors(errors: Sequence[str]) -> None:
    """Raise ``QualityError`` if there are any error-level failures. Warnings never fail a job."""
    if errors:
        raise QualityError(f"{len(errors)} data checks failed: {'; '.join(errors)}")


def _value_count_metric(table: str, column: str) -> CountMetric:
    return CountMetric(table, col(column).isNotNull(), col(column))


def _iter_metrics(suite: Sequence[Check]) -> Iterator[tuple[int, str, CountMetric]]:
    for check_no, check in enumerate(suite):
        yield check_no, "counted", check.counted
        if check.against:
            yield check_no, "against", check.against


def _compute_totals(tables: Mapping[str, DataFrame], suite: Sequence[Check]) -> Counter:
    """Compute the global counts, keyed by metric, and the table row counts, keyed by table name."""
    global_metrics = {metric.table: [] for *_, metric in _iter_metrics(suite)}
    for *_, metric in _iter_metrics(suite):
        if metric.key is None:
            global_metrics[metric.table].append(metric)

    def select_flags(name: str) -> DataFrame:
        conditions = (
            lit(True) if metric.where is None else metric.where
            for metric in global_metrics[name]
        )
        flag_columns = (
            condition.alias(f"meets_{index}")
            for index, condition in enumerate(conditions)
        )
        return tables[name].select(
            lit(name).alias("origin"), lit(True).alias("n_rows"), *flag_columns
        )

    flags_df = union_by_name(map(select_flags, global_metrics))
    totals = Counter()
    for name, *counts in conditional_counts(
        flags_df, {column: col(column) for column in flags_df.columns[1:]}, ["origin"]
    ).collect():
        totals.update(dict(zip([name, *global_metrics[name]], counts)))
    return totals


def _may_have_duplicates(df: DataFrame, metric: CountMetric) -> bool:
    """Return whether any key hash occurs more than once among the rows that the metric counts."""
    filtered_df = df if metric.where is None else df.filter(metric.where)
    return (
        filtered_df.groupBy(xxhash64(metric.key)).count().filter("count > 1").count()
        > 0
    )


def _count_failures_by_key(
    tables: Mapping[str, DataFrame], suite: Sequence[Check]
) -> Counter:
    """Count the failures of each per-key check, by check number. Counts are pre-aggregated before the shuffle."""
    structs_by_table = defaultdict(list)
    for check_no, side, metric in _iter_metrics(suite):
        if metric.key is not None and (
            not suite[check_no].screened
            or _may_have_duplicates(tables[metric.table], metric)
        ):
            check_no_expr = (
                lit(check_no) if metric.where is None else when(metric.where, check_no)
            )
            fields = {
                "check_no": check_no_expr,
                "key": metric.key.cast("string"),
                "is_against": lit(side == "against"),
            }
            structs_by_table[metric.table].append(
                struct(*(value.alias(name) for name, value in fields.items()))
            )
    if not structs_by_table:
        return Counter()
    keys_df = union_by_name(
        tables[name].select(inline(array(*structs)))
        for name, structs in structs_by_table.items()
    )
    side_conditions = {"counted": ~col("is_against"), "against": col("is_against")}
    counts_df = conditional_counts(
        keys_df.filter(col("check_no").isNotNull()),
        side_conditions,
        ["check_no", "key"],
    )
    failure_exprs = [
        when(
            col("check_no") == check_no,
            check.failures(*map(col, side_conditions)).cast("bigint"),
        )
        for check_no, check in enumerate(suite)
        if check.counted.key is not None
    ]
    return Counter(
        dict(
            counts_df.groupBy("check_no")
            .agg(zeroifnull(F.sum(coalesce(*failure_exprs))))
            .collect()
        )
    )

"""Stable catalog names for the live build, so that any session can read ``marts.weekly_summary`` with plain SQL.

A catalog changes one name at a time. To move all names at once, each is first made to choose between the old
and the new build by a one-row view, ``apoio.live_build``, and then only that view is replaced. The optimizer
folds the choice away, so a query scans one build.
"""

from pyspark.sql import SparkSession

from pricelake.plans.warehouse import TABLE_TO_LAYER, Build, Warehouse

NAMESPACES = ("apoio", "marts")
LIVE_BUILD_POINTER = "apoio.live_build"
CATALOG_NAMES = {
    name: f"{layer}.{name}"
    for name, layer in TABLE_TO_LAYER.items()
    if layer in NAMESPACES
}


def publish_catalog_names(
    spark: SparkSession, warehouse: Warehouse, build: Build | None = None
) -> None:
    """Point the catalog views at ``build``, defaulting to the live build if there is one. Idempotent."""
    build = build or warehouse.live()
    if build is None:
        return
    build.raise_if_blocked()
    for namespace in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    current_path = (
        spark.table(LIVE_BUILD_POINTER).first().path
        if spark.catalog.tableExists(LIVE_BUILD_POINTER)
        else None
    )
    current_build = next(
        (
            candidate
            for candidate in warehouse.history()
            if candidate.path == current_path
        ),
        None,
    )
    if current_build and current_path != build.path:
        for name, view in CATALOG_NAMES.items():
            branches = (
                f"SELECT * FROM ({_scan(candidate, name)}) WHERE (SELECT path FROM {LIVE_BUILD_POINTER}) = {_quote_sql_string(candidate.path)}"
                for candidate in (current_build, build)
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(branches)}"
            )
    spark.sql(
        f"CREATE OR REPLACE VIEW {LIVE_BUILD_POINTER} AS SELECT {_quote_sql_string(build.path)} AS path"
    )
    for name, view in CATALOG_NAMES.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_scan(build, name)}")


def _scan(build: Build, name: str) -> str:
    schema = build.schema(name)
    if build.row_counts[name]:
        return f"SELECT {', '.join(schema.names)} FROM parquet.`{build.table_path(name).replace('`', '``')}`"
    # An empty table may have no Parquet files to infer the schema from.
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(columns)} WHERE false"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

import os
import shutil
from pathlib import Path

import pytest

from pricelake.dataset import TABLE_SCHEMAS
from pricelake.session import build_session
from tests.comparing import connect

# Inject synthetic data quality issues: nulls in every data column, conflicting versions that tie on
# their lineage columns, and one observation with thousands of duplicates.
DIRTY_BRONZE_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM bronze_prices)
SELECT
    if(hash(n, alias(COLUMNS(* EXCLUDE (source_file, ingested_at, n)))) % 61 = 0,
       NULL, COLUMNS(* EXCLUDE (source_file, ingested_at, n))),
    source_file,
    ingested_at
FROM numbered
UNION ALL
SELECT * EXCLUDE (n) REPLACE ('Outra Marca' AS brand, lower(district) AS district) FROM numbered WHERE n % 23 = 0
UNION ALL
SELECT * EXCLUDE (n) REPLACE ('Vila Rival' AS city) FROM numbered WHERE n % 97 = 0
UNION ALL
SELECT * EXCLUDE (n, copy) FROM (SELECT *, unnest(range(3000)) AS copy FROM numbered WHERE n = 500)
"""


def dataset_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(dataset_dir("sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A copy of the medium dataset (sf0.01) with dirty rows injected into its bronze table."""
    source = dataset_dir("sf0.01")
    target = tmp_path_factory.mktemp("odd")
    for name in TABLE_SCHEMAS.keys() - {"bronze_prices"}:
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")
    connect(source).execute(
        f"COPY ({DIRTY_BRONZE_SQL}) TO '{target}/bronze_prices.parquet' (ROW_GROUP_SIZE 8192)"
    )
    return str(target)


@pytest.fixture(scope="session")
def odd_sql(odd_dir):
    return connect(odd_dir)


@pytest.fixture(scope="session")
def states(spark):
    query = "VALUES ('SP', 'São Paulo', 'Sudeste'), ('BA', 'Bahia', 'Nordeste')"
    return spark.sql(query).toDF("state", "state_name", "region")

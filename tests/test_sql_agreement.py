"""Every query with a plain SQL equivalent returns the same rows as that SQL on the edge-case dataset."""

import pytest

from pricelake.cli import discover_queries
from pricelake.sqltext import statement_names
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
STATEMENT_BY_QUERY = {name: name for name in statement_names() if name in QUERIES} | {
    "stream_fact_upsert": "price_fact",
    "stream_city_weekly_prices": "city_weekly_prices",
    "stream_latest_prices": "latest_prices",
    "stream_price_jump_alerts": "price_jump_alerts",
    "stream_quality_monitor": "quality_counts",
    "stream_station_presence": "station_presence",
}


@pytest.mark.parametrize("query", sorted(STATEMENT_BY_QUERY))
def test_query_matches_reference_sql(spark, odd_dir, odd_sql, query):
    n_rows = assert_matches_sql(
        QUERIES[query](spark, odd_dir), odd_sql, STATEMENT_BY_QUERY[query]
    )
    assert n_rows > 0

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(small_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')"
        )
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus_sql) -> dict[int, str]:
    return dict(corpus_sql.execute("SELECT doc_id, text FROM documents").fetchall())

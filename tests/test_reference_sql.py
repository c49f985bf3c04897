"""Each query with a reference SQL file returns what the SQL states (DuckDB, sf0.01)."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from linkrank.plans import catalog
from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "linkrank" / "sql"
TABLES = ("title_lines", "link_lines", "rank_state", "title_links", "saved_rankings")


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for table in TABLES:
        path = data_dir / "sf0.01" / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_query_matches_sql(spark, duck, data_dir, name):
    expected = duck.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    actual = getattr(catalog, name)(spark, str(data_dir / "sf0.01")).toPandas()
    assert_same_rows(actual, expected)

"""Each query with reference SQL returns exactly the rows DuckDB computes."""

import duckdb
import pytest

from helpers import assert_same_rows
from conftest import data_dir
from ledgerflow.plans import audit, reconcile, reference_sql, reference_sql_names, status

QUERIES = {
    **{n: getattr(status, n) for n in dir(status) if not n.startswith("_")},
    **{n: getattr(reconcile, n) for n in dir(reconcile) if not n.startswith("_")},
    **{n: getattr(audit, n) for n in dir(audit) if not n.startswith("_")},
}
TABLES = ["status_msgs", "txn_msgs", "card_msgs", "doc_msgs"]


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, duck, name):
    expected = duck.execute(reference_sql(name)).df()
    got = QUERIES[name](spark, data_dir("sf0.01"))
    assert_same_rows(got, expected)

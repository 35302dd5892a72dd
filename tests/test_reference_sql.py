"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from compare import compare
from marketlens import jobs, oracles

TABLES = ["ticks", "bar_history", "bar_exports", "token_params", "article_responses", "news_log",
          "signal_log", "alert_outbox", "lexicon"]
NAMES = sorted(oracles.load_all())


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, duck, name):
    expected = duck.execute(oracles.load_all()[name]).df()
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    problems = compare(actual, expected)
    assert not problems, "\n".join(problems)

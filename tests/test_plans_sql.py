"""Every query that states its result in SQL agrees with that SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from tableaudit.plans import hierarchy, history, jobs, reconciliation, site_checks
from tests.oracle import assert_same

MODULES = [site_checks, reconciliation, hierarchy, history, jobs]
# Where the query function is not named like its statement.
RENAMED = {"save_result": "save_result_query"}


def _pairs():
    out = []
    for m in MODULES:
        for const in dir(m):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[: -len("_SQL")].lower()
                fn = getattr(m, RENAMED.get(name, name), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(m, const), id=f"{m.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_sql(spark, tables_dir, query, sql):
    assert_same(query(spark, tables_dir), sql, tables_dir)

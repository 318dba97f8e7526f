"""Every query with a DuckDB statement returns the same rows at sf0.01."""

import pytest

from petroledger import catalog
from petroledger.oracles import load_oracles
from tests.conftest import data_dir
from tests.oracle import compare

NAMES = sorted(set(load_oracles()) & set(catalog.QUERIES))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle(spark, name):
    d = data_dir("sf0.01")
    compare(catalog.QUERIES[name](spark, d), name, d)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle_on_odd_rows(spark, name):
    d = data_dir("odd")
    compare(catalog.QUERIES[name](spark, d), name, d)

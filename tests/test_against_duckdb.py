"""Every job with a DuckDB statement returns the statement's rows."""

import pytest

from tests.compare import assert_same_rows
from tests.statements import LOAD_STATEMENTS, QUERY_STATEMENTS, SORTED_RESULTS


@pytest.mark.parametrize("name", sorted(QUERY_STATEMENTS))
def test_query_matches_statement(spark, small_dir, name):
    job, sql = QUERY_STATEMENTS[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir, ordered=name in SORTED_RESULTS)


@pytest.mark.parametrize("name", sorted(QUERY_STATEMENTS))
def test_query_matches_statement_on_dirty_copy(spark, odd_dir, name):
    job, sql = QUERY_STATEMENTS[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, ordered=name in SORTED_RESULTS)


@pytest.mark.parametrize("name", sorted(LOAD_STATEMENTS))
def test_load_counts_match_statement(spark, tiny_dir, name):
    job, sql = LOAD_STATEMENTS[name]
    assert_same_rows(job(spark, tiny_dir), sql, tiny_dir)

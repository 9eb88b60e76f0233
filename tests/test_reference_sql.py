"""Every batch job returns exactly what its reference SQL states."""

from __future__ import annotations

import pytest

from martforge import jobs
from martforge.plans.reference_sql import BY_JOB
from tests.conftest import assert_same_rows, duckdb_rows

LIBRARY_JOBS = sorted(name for name in BY_JOB if hasattr(jobs, name))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference(spark, small_dir, name):
    result = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(result.collect(), duckdb_rows(small_dir, BY_JOB[name]), name)


ODD_SAMPLE = ["bronze_customers", "bronze_sales", "silver_customers", "silver_stock",
              "current_customers", "gold_sales", "gold_stock_totals", "gold_stock_as_written",
              "gold_unsold_products", "orphan_sales", "register_sales", "quote_sales",
              "first_match_product_price", "late_sales_backfill", "customer_identity_groups",
              "product_pairs_same_day", "top_products_per_category"]


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(result.collect(), duckdb_rows(odd_dir, BY_JOB[name]), name)

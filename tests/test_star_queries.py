"""Star-schema analytics and integrity queries against independent DuckDB SQL."""

import pytest

from ratehouse.plans import queries as Q
from ratehouse.plans import reference_sql as R
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("latest_rate_per_currency", R.LATEST_RATE_PER_CURRENCY_SQL, False),
    ("rebased_rates", R.REBASED_RATES_SQL, False),
    ("cross_rate_matrix", R.CROSS_RATE_MATRIX_SQL, False),
    ("wide_rate_table", R.WIDE_RATE_TABLE_SQL, False),
    ("monthly_cross_rates", R.MONTHLY_CROSS_RATES_SQL, False),
    ("month_end_rates", R.MONTH_END_RATES_SQL, False),
    ("monthly_rate_summary", R.MONTHLY_RATE_SUMMARY_SQL, False),
    ("yearly_rate_ranges", R.YEARLY_RATE_RANGES_SQL, False),
    ("max_loaded_date", R.MAX_LOADED_DATE_SQL, False),
    ("daily_quote_counts", R.DAILY_QUOTE_COUNTS_SQL, False),
    ("currency_coverage", R.CURRENCY_COVERAGE_SQL, False),
    ("date_coverage_gaps", R.DATE_COVERAGE_GAPS_SQL, False),
    ("rate_history_filled", R.RATE_HISTORY_FILLED_SQL, False),
    ("integrity_violations", R.INTEGRITY_VIOLATIONS_SQL, False),
    ("primary_key_violations", R.PRIMARY_KEY_VIOLATIONS_SQL, False),
    ("unique_violations", R.UNIQUE_VIOLATIONS_SQL, False),
    ("orphan_keys", R.ORPHAN_KEYS_SQL, False),
    ("fact_grain_violations", R.FACT_GRAIN_VIOLATIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    d = sf_dir(folder)
    assert_same_rows(getattr(Q, name)(spark, d), duck(d), sql, ordered=ordered)

"""Price and store jobs compared with the DuckDB SQL that states their results."""

from __future__ import annotations

import pytest

from indexflow.plans import expected_sql as E
from indexflow.plans import queries as q
from tests.frames import duckdb_result, frames_equal

CASES = [
    (q.bar_current_version, E.CURRENT_BAR_VERSIONS),
    (q.final_price, E.FINAL_PRICE_PER_ROW),
    (q.normalize_prices, E.NORMALIZED_PRICES),
    (q.price_ingest, E.NORMALIZED_PRICES),
    (q.filter_year_to_date, E.YEAR_TO_DATE_BARS_2025_06_30),
    (q.filter_run_day, E.RUN_DAY_PRICES_2025_06_30),
    (q.round_half_even, E.CLOSES_ROUNDED_HALF_EVEN),
    (q.parse_date, E.LEGACY_DATES_PARSED),
    (q.format_date, E.BAR_DATES_FORMATTED),
    (q.year_start, E.BAR_YEAR_STARTS),
    (q.day_floor, E.BATCH_LANDING_DAYS),
    (q.first_row_year, E.BATCH_REPORTING_YEARS),
    (q.late_bar_report, E.LATE_BARS),
    (q.restated_bars, E.RESTATED_BARS),
    (q.duplicate_bar_report, E.DUPLICATE_ROWS_PER_BATCH),
    (q.price_pct_change, E.DAILY_PRICE_CHANGES),
    (q.sort_symbol_date, E.PRICES_IN_SYMBOL_DATE_ORDER),
    (q.price_store_reconcile, E.STORED_PRICE_DIFFERENCES),
    (q.scan_or_empty, E.STORED_COMPANIES),
    (q.union_by_name, E.STORED_AND_RUN_DAY_PRICES),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    ok, why = frames_equal(job(spark, path).toPandas(), duckdb_result(path, sql))
    assert ok, why

"""Plan checks: the queries stay on the JVM (no Python evaluation), never
fall back to nested-loop or cartesian joins, and push filters and column
pruning into the Parquet scans."""

from __future__ import annotations

import pytest

from lakekit.plans import api_feed, apps, exercises, names, people, rental, rooms, sales
from lakekit.plans.media import queries as media

# Pure queries (no writes while the plan is built).
QUERIES = [
    *[(apps, n) for n in ["apps_clean", "apps_top_installs", "apps_category_shares", "apps_most_expensive",
                          "apps_mature_count", "apps_top_reviews", "apps_largest", "apps_top_mature",
                          "apps_reviews_by_rating", "apps_rating_spread"]],
    *[(api_feed, n) for n in ["api_page_results", "discover_crime_titles", "api_title_details", "api_lead_cast"]],
    *[(sales, n) for n in ["sales_daily_report", "sales_report_preview"]],
    *[(names, n) for n in ["names_top_per_decade", "names_counts_by_year_sex", "names_counts_by_year",
                           "names_top_per_sex", "names_first_by_year"]],
    *[(people, n) for n in ["people_born_after_2000", "people_millennials", "people_generation_counts"]],
    *[(rental, n) for n in ["rental_addresses", "rental_customers", "rental_fuels", "rental_cars", "rental_sellers",
                            "rental_info", "rental_links", "rental_key_violations", "rental_orphans",
                            "rental_dim_sellers", "rental_dim_cars", "rental_dim_customers", "rental_dim_time",
                            "rental_fact"]],
    *[(rooms, n) for n in ["rooms_clean", "rooms_summary"]],
    *[(exercises, n) for n in ["ledger_balance", "max_row_arithmetic", "above_average_prices", "top3_score_mean",
                               "top5_even_sum", "vowel_counts", "word_count", "mask_columns"]],
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", [pytest.param(m, n, id=n) for m, n in QUERIES])
def test_plan_stays_native(spark, sf0001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf0001))
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


def test_crime_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(media.media_trusted_csv_titles(spark, sf0001))
    assert "StringContains(genero,Crime)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("nomeArtista" not in line for line in scan)


def test_narrow_scans(spark, sf0001):
    plan = _plan(exercises.max_row_arithmetic(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "l_quantity" in read and "l_shipdate" not in read and "l_comment" not in read


def test_top_n_per_group_limits_before_shuffle(spark, sf0001):
    for df in [names.names_top_per_decade(spark, sf0001), sales.sales_report_preview(spark, sf0001),
               exercises.top3_score_mean(spark, sf0001)]:
        assert "WindowGroupLimit" in _plan(df) and "Partial" in _plan(df)

"""Run every registered query on sample, messy and empty tables and compare it with its reference SQL, if any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from stayvalue import Warehouse
from stayvalue.plans import (
    catalog_sql,
    collection_sql,
    loads_sql,
    prices_sql,
    quality_sql,
    rankings_sql,
    searches_sql,
    stays_sql,
    steps_sql,
    streams_sql,
    valuation_sql,
)
from stayvalue.plans.registry import QUERIES
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    "resume_search_requests": collection_sql.OPEN_REQUESTS,
    "flatten_offers": collection_sql.FLAT_OFFERS,
    "response_errors": collection_sql.RESPONSE_ERRORS,
    "build_rates_table": collection_sql.RATES_FROM_RESPONSES,
    "export_flexible_rates": collection_sql.FLEXIBLE_OFFERS,
    "parse_placemarks": catalog_sql.PLACEMARKS,
    "enrich_properties": catalog_sql.ENRICHED_PROPERTIES,
    "build_property_table": catalog_sql.PROPERTIES_FROM_KML,
    "catalog_rejects": catalog_sql.CATALOG_REJECTS,
    "upsert_property_catalog": catalog_sql.UPSERTED_CATALOG,
    "catalog_changes": catalog_sql.CATALOG_CHANGES,
    "category_history": catalog_sql.CATEGORY_HISTORY,
    "normalize_rates": valuation_sql.NORMALIZED_RATES,
    "nightly_cheapest_rate": valuation_sql.NIGHTS,
    "hotel_rate_statistics": valuation_sql.HOTEL_STATISTICS,
    "flag_price_outliers": valuation_sql.FLAGGED_NIGHTS,
    "listing_average_rates": valuation_sql.LISTING_AVERAGES,
    "listing_point_values": valuation_sql.LISTING_VALUES,
    "hotel_point_values": valuation_sql.HOTEL_VALUES,
    "duplicate_hotel_keys": valuation_sql.DUPLICATE_KEYS,
    "overall_point_value": valuation_sql.OVERALL_VALUE,
    "redemption_report": valuation_sql.REPORT,
    "publish_report_html": valuation_sql.REPORT_LINES,
    "raw_inputs_to_report": valuation_sql.REPORT_FROM_RAW_INPUTS,
    "address_layout_census": searches_sql.ADDRESS_LAYOUTS,
    "search_code_yield": searches_sql.SEARCH_YIELD,
    "search_code_overlap": searches_sql.CODE_OVERLAP,
    "nearest_search_code": searches_sql.NEAREST_CENTRES,
    "profile_input_tables": quality_sql.INPUT_PROFILE,
    "validate_rate_rows": quality_sql.RULE_VIOLATIONS,
    "rate_label_census": quality_sql.RATE_LABELS,
    "report_row_funnel": quality_sql.ROW_FUNNEL,
    "unvalued_listings": quality_sql.UNVALUED_LISTINGS,
    "unpriced_properties": quality_sql.UNPRICED_PROPERTIES,
    "phone_key_collisions": quality_sql.KEY_COLLISIONS,
    "unconverted_currency_exposure": quality_sql.CURRENCY_EXPOSURE,
    "outlier_threshold_sweep": prices_sql.THRESHOLD_SWEEP,
    "exclusion_candidates": prices_sql.INFLATED_HOTELS,
    "repeated_outlier_trimming": prices_sql.ITERATIVE_TRIMMING,
    "regional_price_index": prices_sql.PRICE_INDEX,
    "flexible_rate_premium": prices_sql.FLEXIBLE_PREMIUM,
    "tax_and_fee_share": prices_sql.EXTRAS_SHARE,
    "weekend_price_premium": prices_sql.WEEKEND_PREMIUM,
    "availability_gaps": prices_sql.COVERAGE_GAPS,
    "nightly_price_changes": prices_sql.PRICE_CHANGES,
    "frequent_hotel_keys": prices_sql.FREQUENT_KEYS,
    "top_hotels_per_region": rankings_sql.TOP_PER_REGION,
    "value_by_region_brand_category": rankings_sql.VALUE_CUBE,
    "award_tier_values": rankings_sql.TIER_VALUES,
    "points_price_frontier": rankings_sql.PARETO_FRONTIER,
    "better_value_nearby": rankings_sql.BETTER_NEARBY,
    "value_rank_shifts": rankings_sql.RANK_SHIFTS,
    "confidence_band_reliability": rankings_sql.CONFIDENCE_BAND_RELIABILITY,
    "category_change_impact": rankings_sql.CATEGORY_TRANSITIONS,
    "cash_or_points": rankings_sql.PAYMENT_ADVICE,
    "monthly_point_values": rankings_sql.MONTHLY_VALUES,
    "best_redemption_by_budget": rankings_sql.BEST_BY_BUDGET,
    "value_at_fetch_time": rankings_sql.VALUES_AS_OF_FETCH,
    "merge_new_rates": loads_sql.MERGED_RATES,
    "upsert_latest_prices": loads_sql.LATEST_PRICES,
    "refresh_redemption_report": loads_sql.REFRESHED_REPORT,
    "stream_collect_rates": collection_sql.RATES_FROM_RESPONSES,
    "stream_failure_windows": streams_sql.FAILURE_WINDOWS,
    "stream_retry_recoveries": streams_sql.RETRY_RECOVERIES,
    "stream_redemption_alerts": streams_sql.REDEMPTION_ALERTS,
    "stream_nightly_cheapest": streams_sql.CHEAPEST_NIGHTS,
    "stream_price_drops": streams_sql.PRICE_DROPS,
    "publish_current_edition": valuation_sql.EDITION_METRICS,
    "retire_past_rates": loads_sql.RETIRED_RATES,
    "resolve_award_calendar": stays_sql.TIER_PERIODS,
    "multi_night_stay_values": stays_sql.STAY_VALUES,
    "request_grid": steps_sql.REQUEST_GRID,
    "project_address": steps_sql.ADDRESSES,
    "project_room": steps_sql.ROOMS,
    "union_batches": steps_sql.ALL_OFFERS,
    "filter_rates": steps_sql.FLEXIBLE_RATES,
    "dedupe_offers": steps_sql.DISTINCT_OFFERS,
    "search_region": steps_sql.RATES_WITH_REGION,
    "filter_properties": steps_sql.COVERED_PROPERTIES,
    "drop_missing": steps_sql.PROPERTIES_WITH_PHONE,
    "award_points": steps_sql.PROPERTY_POINTS,
    "brand_chain_code": steps_sql.PROPERTY_CHAINS,
    "attach_rate_stats": steps_sql.NIGHTS_WITH_STATISTICS,
    "iqr_outlier": steps_sql.ABOVE_WHISKER,
    "sigma_outlier": steps_sql.ABOVE_THREE_SIGMA,
    "drop_outliers": steps_sql.KEPT_NIGHTS,
    "date_coverage": steps_sql.DATE_COUNTS,
    "average_rate": steps_sql.AVERAGE_PRICES,
    "exclude_names": steps_sql.NON_EXCLUDED_PROPERTIES,
    "street_number": steps_sql.STREET_NUMBERS,
    "rate_label": steps_sql.LABELS,
    "format_city": steps_sql.NORMALIZED_CITIES,
    "normalize_phone": steps_sql.PHONE_KEYS,
    "parse_category": steps_sql.CATEGORY_NUMBERS,
    "to_usd": steps_sql.USD_PRICES,
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def tables(request: pytest.FixtureRequest) -> Warehouse:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, tables: Warehouse
) -> Iterator[dict[str, Future]]:
    """Run the selected queries in a thread pool, since a single query leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](tables.spark, tables.folder).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(
    name: str, tables: Warehouse, empty: Warehouse, results: dict[str, Future]
):
    result = results[name].result()
    if name in REFERENCE_SQL:
        assert_matches_sql(result, tables.folder, REFERENCE_SQL[name])
    assert result.num_rows > 0 or tables is empty

"""Yield, coverage and redundancy analysis for the searches in a collection run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.cover import find_minimal_set_cover
from stayvalue.distributed.groups import many_to_many_join
from stayvalue.distributed.neighbours import find_nearest_neighbours
from stayvalue.functions.geo import is_valid_coordinate
from stayvalue.operators.offers import unnest_offers, is_usable_address
from stayvalue.operators.rates import matches_rate_filter, search_region
from stayvalue.operators.requests import SEARCH_RADIUS_KM
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import SITE_KEY
from stayvalue.sources.folders import materialize
from stayvalue.sources.responses import decode_responses


def count_address_layouts(responses: DataFrame) -> DataFrame:
    """Count hotel entries per address layout, defined as the address field names in document order."""
    entries = decode_responses(responses).select(
        "*", F.posexplode("entries").alias("entry_no", "entry")
    )
    entry_layouts = entries.select(
        *("response_id", "entry_no", "search_code", "fetched_at"),
        F.expr("concat_ws(',', map_keys(entry.hotel.address)) AS layout"),
        F.expr("coalesce(array_size(entry.offers), 0) AS offers"),
        is_usable_address("entry.hotel.address").alias("usable"),
    )
    return (
        entry_layouts.distinct()
        .groupBy("layout")
        .agg(
            F.count("*").alias("entries"),
            F.sum("offers").alias("offers"),
            F.count_distinct("search_code").alias("search_codes"),
            F.every("usable").alias("usable"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )


def summarize_search_yield(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Count responses, failures, answered dates and offers per search code, including codes not in ``regions``."""
    passthrough_cols = ["response_id", "check_in", "failure"]
    # Each delivery of a response repeats all its offers and has exactly one first row, so count those to deduplicate.
    delivery_count_sql = (
        "count_if(coalesce(entry_no, 0) = 0 AND coalesce(offer_no, 0) = 0)"
    )
    per_response = (
        unnest_offers(decode_responses(responses), passthrough_cols, keep_empty=True)
        .withColumn("flexible", matches_rate_filter())
        .groupBy("search_code", *passthrough_cols)
        .agg(
            F.expr(f"count(offer_no) DIV {delivery_count_sql} AS offers"),
            F.expr(f"count_if(flexible) DIV {delivery_count_sql} AS flexible"),
        )
    )
    per_code = per_response.groupBy("search_code").agg(
        F.expr("count(*) AS responses"),
        F.expr("count(failure) AS failed"),
        F.expr("count_if(failure IS NULL AND offers = 0) AS without_offers"),
        F.expr("count(DISTINCT IF(failure IS NULL, check_in, NULL)) AS dates_answered"),
        F.expr("sum(offers) AS offers"),
        F.expr("sum(flexible) AS flexible_offers"),
    )
    return (
        regions.select("search_code", "search_city")
        .join(per_code, "search_code", "full")
        .fillna(0)
    )


def get_search_site_pairs(rates: DataFrame) -> DataFrame:
    """Return the distinct (``search_code``, ``site``) pairs, materialized for reuse."""
    search_sites = (
        drop_missing(rates, SITE_KEY).select("search_code", *SITE_KEY).distinct()
    )
    return materialize(
        search_sites.select("search_code", F.struct(*SITE_KEY).alias("site")), "finds"
    )


def compute_search_code_overlap(
    search_sites: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the overlap size and Jaccard similarity for each pair of search codes that share a site.

    The self-join is keyed on site, so pairs with no overlap are never generated.
    """
    site_counts = search_region(
        search_sites.groupBy("search_code").agg(F.count("*").alias("sites")), regions
    )
    shared_sites = search_sites.groupBy("site").count().filter("count > 1")
    shared_search_sites = search_sites.join(shared_sites, "site", "left_semi")
    left, right = (
        shared_search_sites.withColumnRenamed("search_code", name)
        for name in ("code_a", "code_b")
    )
    pairs = (
        many_to_many_join(left, right, ["site"], ["code_a"])
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("shared"))
    )
    for suffix in "ab":
        code_attributes = site_counts.selectExpr(
            f"search_code AS code_{suffix}",
            f"sites AS sites_{suffix}",
            f"search_city AS city_{suffix}",
        )
        pairs = pairs.join(code_attributes, f"code_{suffix}")
    return pairs.selectExpr(
        *("code_a", "code_b", "sites_a", "sites_b", "shared"),
        "shared / (sites_a + sites_b - shared) AS jaccard",
        "coalesce(city_a = city_b, false) AS same_region",
    )


def select_covering_search_codes(
    search_sites: DataFrame, regions: DataFrame
) -> DataFrame:
    """Flag with ``keep`` a minimal set cover: search codes that cover every site, with no redundant code."""
    required_codes = (
        search_sites.groupBy("site")
        .agg(F.count("*").alias("codes"), F.min("search_code").alias("search_code"))
        .filter("codes = 1")
        .groupBy("search_code")
        .agg(F.count("*").alias("sole_sites"))
    )
    required_codes = materialize(required_codes, "sole-finders")
    # A code is required if it alone covers some site. These codes cover most sites before the set cover step runs.
    covered_sites = search_sites.join(
        required_codes, "search_code", "left_semi"
    ).select("site")
    uncovered_search_sites = materialize(
        search_sites.join(covered_sites, "site", "left_anti"), "finds"
    )
    selected_codes = find_minimal_set_cover(
        uncovered_search_sites, "search_code", "site"
    ).withColumn("chosen", F.lit(True))
    site_counts = search_region(
        search_sites.groupBy("search_code").agg(F.count("*").alias("sites")), regions
    )
    return (
        site_counts.join(required_codes, "search_code", "left")
        .join(selected_codes, "search_code", "left")
        .selectExpr(
            *("search_code", "search_city", "sites"),
            "coalesce(sole_sites, 0) AS sole_sites",
            "sole_sites IS NOT NULL OR chosen IS NOT NULL AS keep",
        )
    )


def find_nearest_search_centres(
    properties: DataFrame, regions: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Return the nearest search centre within ``radius_km`` of each property location, or nulls if there is none."""
    locations = (
        drop_missing(properties, ["hotel_id"])
        .filter(is_valid_coordinate())
        .select("hotel_id", "lon", "lat")
        .distinct()
    )
    centres = regions.filter(is_valid_coordinate()).selectExpr(
        "lon", "lat", "1 AS score", "struct(search_code, search_city) AS target"
    )
    nearest = find_nearest_neighbours(
        locations.withColumn("min_score", F.lit(0)), centres, 1, radius_km
    )
    return locations.join(nearest, ["lon", "lat"], "left").select(
        "hotel_id", "lon", "lat", "target.*", "distance_km"
    )

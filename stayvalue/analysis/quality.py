"""Data quality checks for rates and properties that the valuation pipeline drops or mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.functions.money import USD_RATES
from stayvalue.functions.parsing import finite
from stayvalue.operators.properties import with_hotel_key
from stayvalue.operators.rates import (
    FLEXIBLE_RATE,
    RATE_COUNTRIES,
    get_cheapest_nightly_rates,
    search_region,
)
from stayvalue.operators.tables import drop_missing, union_batches
from stayvalue.operators.values import exclude_names
from stayvalue.schemas import HOTEL_KEY, LISTING_KEY, NIGHT_KEY
from stayvalue.valuation import Valuation


def _is_unsupported_currency() -> Column:
    return F.isnull("currency") | ~F.col("currency").isin("USD", *USD_RATES)


def with_rule_violations(rates: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of the violations that would make the valuation drop or misprice the row."""
    total = finite("total")
    rules = {
        "unknown_search_code": F.isnull("search_city"),
        "no_listing_key": F.expr(
            "(chain_code <> '' AND phone_number <> '' AND city <> '') IS NOT TRUE"
        ),
        "no_date": F.isnull("check_in_date"),
        "no_price": total.isNull(),
        "implausible_price": (total <= 0) | (total < finite("base")),
        "unconverted_currency": _is_unsupported_currency(),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return search_region(rates, regions).select(
        *rates.columns, violations.alias("broken_rules")
    )


def count_rule_violations(validated_rates: DataFrame) -> DataFrame:
    """Compute the count and share of each search code's rows that violate each rule."""
    counts_by_violations = validated_rates.groupBy("search_code", "broken_rules").agg(
        F.count("*").alias("rate_rows")
    )
    # Pre-aggregation leaves one row per search code and rule combination, so window partitions are small.
    return (
        counts_by_violations.selectExpr(
            "*", "sum(rate_rows) OVER (PARTITION BY search_code) AS code_rows"
        )
        .withColumn("rule", F.explode("broken_rules"))
        .groupBy("search_code", "rule")
        .agg(
            F.expr("sum(rate_rows) AS bad_rows"),
            F.expr("sum(rate_rows) / max(code_rows) AS share"),
        )
    )


def _normalize_label(text: Column | str) -> Column:
    return F.lower(F.regexp_replace(text, "[^A-Za-z]+", ""))


def audit_rate_labels(rates: DataFrame, target_label: str = FLEXIBLE_RATE) -> DataFrame:
    """Count rows per rate label in the supported countries and flag near matches of ``target_label``."""
    per_code = (
        rates.filter(F.col("country").isin(*RATE_COUNTRIES))
        .groupBy(F.expr("coalesce(rate_type, '') AS rate_type"), "search_code")
        .count()
    )
    label_counts = per_code.groupBy("rate_type").agg(
        F.sum("count").alias("rate_rows"), F.count("*").alias("search_codes")
    )
    is_near_match = _normalize_label("rate_type").startswith(
        _normalize_label(F.lit(target_label))
    )
    match_status = F.when(F.col("rate_type") == target_label, "kept").when(
        is_near_match, "near_miss"
    )
    return label_counts.select(
        "rate_type",
        "rate_rows",
        (F.col("rate_rows") / per_code.agg(F.sum("count")).scalar()).alias("share"),
        "search_codes",
        match_status.otherwise("other").alias("verdict"),
    )


def _count_properties_per_key(valuation: Valuation) -> DataFrame:
    return valuation.property_values.groupBy(*HOTEL_KEY).agg(
        F.count("*").alias("properties"), F.count("value").alias("valued_properties")
    )


def count_rows_by_stage(valuation: Valuation) -> DataFrame:
    """Count the rows remaining after each stage, without materializing the listing-property join."""
    valued_properties = drop_missing(valuation.property_values, ["value"])
    key_counts = valuation.hotel_keys.join(
        _count_properties_per_key(valuation), HOTEL_KEY, "left"
    )
    stages = {
        "raw": (valuation.rates, "count(*)"),
        "flexible": (valuation.priced, "count(*)"),
        "keyed": (drop_missing(valuation.normalized, NIGHT_KEY), "count(*)"),
        "nights": (valuation.nights, "count(*)"),
        "kept_nights": (valuation.coverage, "sum(num_dates)"),
        "listings": (valuation.coverage, "count(*)"),
        "joined": (key_counts, "sum(listings * coalesce(properties, 1))"),
        "valued": (valued_properties, "sum(listings)"),
        "reported": (
            exclude_names(valued_properties, valuation.tables.excluded_hotels),
            "sum(listings)",
        ),
    }
    stage_counts = [
        df.selectExpr(
            f"{stage_no} AS stage_no",
            f"'{stage}' AS stage",
            f"coalesce({count_expr}, 0) AS row_count",
        )
        for stage_no, (stage, (df, count_expr)) in enumerate(stages.items(), start=1)
    ]
    return union_batches(*stage_counts)


def unvalued_listings(valuation: Valuation) -> DataFrame:
    """Return listings that match no valued property, with the first applicable reason."""
    return (
        valuation.listings.join(_count_properties_per_key(valuation), HOTEL_KEY, "left")
        .filter("coalesce(valued_properties, 0) = 0")
        .selectExpr(
            *(*LISTING_KEY, "num_dates", "avg_min_rate"),
            """CASE WHEN properties IS NULL THEN 'no_property'
                    WHEN avg_min_rate IS NULL THEN 'no_price'
                    ELSE 'no_points' END AS reason""",
        )
    )


def get_listed_hotel_keys(normalized_rates: DataFrame) -> DataFrame:
    """Return the hotel keys with a listing. Outlier removal is skipped as it never drops a key's cheapest night."""
    return drop_missing(normalized_rates, NIGHT_KEY).select(*HOTEL_KEY).distinct()


def unpriced_properties(
    properties: DataFrame, normalized_rates: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return properties that match no listing, with the first applicable reason."""
    chains = brands.groupBy("chain_code").agg(F.bool_or("searched").alias("searched"))
    return (
        with_hotel_key(properties)
        .join(get_listed_hotel_keys(normalized_rates), HOTEL_KEY, "left_anti")
        .join(chains, "chain_code", "left")
        .selectExpr(
            *("hotel_id", "name", "brand", "chain_code"),
            """CASE WHEN chain_code IS NULL THEN 'unknown_brand'
                    WHEN searched IS NOT TRUE THEN 'chain_not_searched'
                    WHEN phone_number IS NULL THEN 'no_phone'
                    ELSE 'no_rates' END AS reason""",
        )
    )


def find_key_collisions(normalized_rates: DataFrame) -> DataFrame:
    """Return hotel keys that map to multiple addresses, with distinct counts and the price range for each."""
    # Three distinct aggregations multiply the row count, so pre-aggregate to one row per variant.
    variants = (
        drop_missing(normalized_rates, HOTEL_KEY)
        .groupBy(*HOTEL_KEY, "zip_code", "street", "name", "search_city")
        .agg(
            F.count("*").alias("rate_rows"),
            F.min("adj_total").alias("low"),
            F.max("adj_total").alias("high"),
        )
    )
    return (
        variants.groupBy(*HOTEL_KEY)
        .agg(
            F.count_distinct("zip_code", "street").alias("addresses"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("search_city").alias("regions"),
            F.sum("rate_rows").alias("rate_rows"),
            F.min("low").alias("low_price"),
            F.max("high").alias("high_price"),
        )
        .filter("addresses > 1")
    )


def compute_currency_exposure(normalized_rates: DataFrame) -> DataFrame:
    """Return hotel keys with nights whose lowest price is in an unsupported currency and is treated as USD.

    ``unsupported_nights`` counts the subset of those nights that have no price in any supported currency.
    """
    min_supported_price = F.min(
        F.when(~_is_unsupported_currency(), F.col("adj_total"))
    ).alias("trusted_price")
    return (
        get_cheapest_nightly_rates(
            drop_missing(normalized_rates, ["adj_total"]), min_supported_price
        )
        .groupBy(*HOTEL_KEY)
        .agg(
            F.expr("count(*) AS nights"),
            F.expr(
                "count_if(adj_total IS DISTINCT FROM trusted_price) AS exposed_nights"
            ),
            F.expr("count_if(trusted_price IS NULL) AS unsupported_nights"),
            F.expr("avg(adj_total) AS mean_price"),
            F.expr("avg(trusted_price) AS trusted_mean_price"),
        )
        .filter("exposed_nights > 0")
    )

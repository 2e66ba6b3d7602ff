"""The pipeline from rates to cents per point, as named stages shared by reports and analyses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayvalue.functions.money import SAMPLED_DATES, USD_RATES
from stayvalue.functions.outliers import IQR_WIDTH, SIGMA_WIDTH
from stayvalue.operators import averages, outliers, values
from stayvalue.operators.properties import PROPERTY_COUNTRIES, enrich_properties
from stayvalue.operators.rates import (
    FLEXIBLE_RATE,
    RATE_COUNTRIES,
    cluster_by_listing,
    get_cheapest_nightly_rates,
    get_priced_rates,
    with_listing_key,
)
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import HOTEL_KEY
from stayvalue.sources.folders import materialize
from stayvalue.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Rules:
    """Configuration for a valuation."""

    rate_type: str = FLEXIBLE_RATE
    rate_countries: Sequence[str] = RATE_COUNTRIES
    property_countries: Sequence[str] = PROPERTY_COUNTRIES
    usd_rates: Mapping[str, float] = field(default_factory=USD_RATES.copy)
    iqr_width: float = IQR_WIDTH
    sigma_width: float = SIGMA_WIDTH
    confidence_cap: int | None = SAMPLED_DATES

    def priced(self, rates: DataFrame) -> DataFrame:
        """Filter ``rates`` by these rules and add the USD price and phone key."""
        return get_priced_rates(
            rates, self.rate_type, self.rate_countries, self.usd_rates
        )


class Valuation:
    """Valuation pipeline for the hotels in a warehouse. Each stage is built lazily on first access.

    ``rates``, ``nights`` and ``properties`` override the data derived from the warehouse. The two stages
    that reduce the data most, ``nights`` and ``coverage``, are materialized to scratch storage, so the
    raw rates are scanned only once regardless of how many outputs are computed.
    """

    def __init__(
        self,
        tables: Warehouse,
        *,
        rates: DataFrame | None = None,
        nights: DataFrame | None = None,
        properties: DataFrame | None = None,
        rules: Rules = Rules(),
    ):
        self.tables = tables
        self.rules = rules
        self._rates = rates
        self._nights = nights
        self._properties = properties

    @classmethod
    def of(cls, spark: SparkSession, warehouse_dir: str) -> "Valuation":
        """Create a valuation of the warehouse in ``warehouse_dir`` with the default rules."""
        return cls(Warehouse(spark, warehouse_dir))

    @cached_property
    def rates(self) -> DataFrame:
        """The flattened offers used as pipeline input."""
        return self.tables.room_rates if self._rates is None else self._rates

    @cached_property
    def properties(self) -> DataFrame:
        """Properties in the configured countries, enriched with award points and chain codes."""
        if self._properties is not None:
            return self._properties
        tables = self.tables
        return enrich_properties(
            tables.hotel_catalog,
            tables.award_chart,
            tables.brand_chains,
            self.rules.property_countries,
        )

    @cached_property
    def priced(self) -> DataFrame:
        """Flexible rates with USD price and phone key."""
        return self.rules.priced(self.rates)

    @cached_property
    def normalized(self) -> DataFrame:
        """Priced rates with search region and normalized city."""
        return with_listing_key(self.priced, self.tables.search_regions)

    @cached_property
    def nights(self) -> DataFrame:
        """The lowest price per listing and date."""
        if self._nights is not None:
            return self._nights
        return materialize(
            cluster_by_listing(get_cheapest_nightly_rates(self.normalized)), "nights"
        )

    @cached_property
    def flagged(self) -> DataFrame:
        """Nights with per-hotel statistics and outlier flags."""
        return outliers.flag_outliers(
            self.nights, self.rules.iqr_width, self.rules.sigma_width
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Nights with outliers removed. Nights without a price are retained."""
        return outliers.drop_outliers(self.flagged)

    @cached_property
    def coverage(self) -> DataFrame:
        """Date counts and price sums per listing."""
        return materialize(averages.date_coverage(self.kept), "coverage")

    @cached_property
    def hotel_keys(self) -> DataFrame:
        """The average price per hotel key."""
        return averages.average_rate(self.coverage)

    @cached_property
    def listings(self) -> DataFrame:
        """Each listing with its date count and its hotel key's average price."""
        return averages.with_hotel_average_rate(self.coverage)

    @cached_property
    def matched(self) -> DataFrame:
        """Listings left-joined to properties on the hotel key."""
        return values.match_properties(self.coverage, self.properties)

    @cached_property
    def property_values(self) -> DataFrame:
        """One row per priced property, regardless of how many listings it has."""
        return values.property_values(self.hotel_keys, self.properties)

    @cached_property
    def hotels(self) -> DataFrame:
        """One value per hotel id, with excluded hotels removed."""
        return values.compute_hotel_values(
            values.exclude_names(self.property_values, self.tables.excluded_hotels)
        )

    @cached_property
    def hotel_nights(self) -> DataFrame:
        """Price and cents per point by date for each hotel in ``hotels``."""
        return values.compute_night_values(self.hotels, self.kept)

    @cached_property
    def overall(self) -> DataFrame:
        """The average value of a point, before hotel exclusions."""
        return values.compute_overall_value(self.property_values)

    def report_from(self, matched_df: DataFrame) -> DataFrame:
        """Build report rows, including the hotel key, dropping excluded hotels and rows without a value."""
        filtered_df = values.exclude_names(
            drop_missing(matched_df, ["value"]), self.tables.excluded_hotels
        )
        return values.select_report_columns(filtered_df, self.rules.confidence_cap)

    @cached_property
    def report(self) -> DataFrame:
        """The final report, unsorted."""
        return self.report_from(self.matched).drop(*HOTEL_KEY)

"""Streaming jobs over flattened rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.distributed.groups import top_n_per_group
from stayvalue.operators.rates import (
    get_cheapest_nightly_rates,
    get_lowest_quotes,
    search_region,
    with_listing_key,
)
from stayvalue.schemas import NIGHT_KEY, SERIES_KEY
from stayvalue.sources.stored import UpsertTable
from stayvalue.streaming.runner import computed, run_stream
from stayvalue.valuation import Rules


def track_cheapest(
    rates: DataFrame,
    regions: DataFrame,
    output: str,
    every: str | None = None,
    rules: Rules = Rules(),
) -> UpsertTable:
    """Upsert the lowest price and latest fetch time per listing and date into ``cheapest_nights``."""
    table = UpsertTable(rates.sparkSession, f"{output}/cheapest_nights", NIGHT_KEY)
    nights = get_cheapest_nightly_rates(
        with_listing_key(rules.priced(rates), regions),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    run_stream(nights, table, lambda batch, _: table.upsert(batch), every)
    return table


def track_drops(
    rates: DataFrame,
    regions: DataFrame,
    output: str,
    every: str | None = None,
    rules: Rules = Rules(),
) -> UpsertTable:
    """Maintain ``price_drops``: the series whose latest quote is lower than the previous one.

    The only state is ``latest_quotes``, which holds the two most recent quotes per series. An older quote
    can never re-enter the top two, so merging each batch is correct regardless of arrival order.
    """
    state_table = UpsertTable(rates.sparkSession, f"{output}/latest_quotes", SERIES_KEY)
    table = UpsertTable(rates.sparkSession, f"{output}/price_drops", SERIES_KEY)

    def process_batch(batch: DataFrame, _: str) -> None:
        with computed(
            get_lowest_quotes(batch, ["search_code", "fetched_at"])
        ) as batch_quotes:
            quotes = (
                state_table.with_stored(batch_quotes)
                .groupBy(*SERIES_KEY, "fetched_at")
                .agg(F.min("price").alias("price"))
            )
            latest_quotes = state_table.upsert(
                top_n_per_group(
                    quotes, SERIES_KEY, [F.desc("fetched_at")], 2, "age"
                ).drop("age")
            )
        previous_price = F.lag("price").over(
            Window.partitionBy(*SERIES_KEY).orderBy("fetched_at")
        )
        drops = search_region(
            latest_quotes.withColumn("previous_price", previous_price).filter(
                "price < previous_price"
            ),
            regions,
        )
        stale_drops = (
            table.read(near=latest_quotes).join(latest_quotes, SERIES_KEY, "left_semi")
            if table.current()
            else None
        )
        table.upsert(
            drops.select(
                *SERIES_KEY, "search_city", "fetched_at", "price", "previous_price"
            ),
            clear=stale_drops,
        )

    prices = rules.priced(rates).select(*SERIES_KEY, "fetched_at", "adj_total")
    run_stream(prices, table, process_batch, every)
    return table

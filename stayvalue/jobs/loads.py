"""Apply incremental loads of rates to stored tables. Replaying a load is idempotent, even after a crash."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.analysis.sketches import (
    compute_cumulative_coverage,
    build_daily_sketches,
)
from stayvalue.distributed.groups import first_row_per_group
from stayvalue.distributed.partitions import repartition_by_input_size
from stayvalue.operators.rates import (
    get_cheapest_nightly_rates,
    search_region,
    with_listing_key,
)
from stayvalue.operators.tables import drop_missing
from stayvalue.schemas import (
    HOTEL_RESULT_KEY,
    HOTEL_KEY,
    HOTEL_NIGHT_KEY,
    NIGHT_KEY,
    RATES,
    ROOM_RATES,
)
from stayvalue.sources.folders import materialize, release
from stayvalue.sources.stored import UpsertTable, AppendTable
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules, Valuation


def merge_rates(offers: DataFrame, output: str, load_id: str) -> DataFrame:
    """Append the ``offers`` not already in ``stored_rates``, and return the table. ``offers`` must be distinct.

    Existing rows are never rewritten, and each records the ``load_id`` that inserted it. Offers stay
    clustered by hotel in every shuffle and file, which compresses far better than scattered rows.
    """
    table = AppendTable(
        offers.sparkSession,
        f"{output}/stored_rates",
        RATES.names,
        group=HOTEL_RESULT_KEY,
    )
    hotel_hash = F.xxhash64(*HOTEL_RESULT_KEY)
    new_rates = incoming = offers.select(*RATES.names)
    if table.current():
        incoming = materialize(incoming.sortWithinPartitions(hotel_hash), "load")
        existing = table.read(near=incoming).selectExpr(*RATES.names, "true AS _stored")
        combined = repartition_by_input_size(
            existing.unionByName(incoming.withColumn("_stored", F.lit(False))),
            HOTEL_RESULT_KEY,
        )
        new_rates = (
            combined.groupBy(*RATES.names)
            .agg(F.max("_stored").alias("_stored"))
            .filter("NOT _stored")
            .drop("_stored")
        )
    # The explode stops the optimizer from eliminating the sort, which reduces the size of the next shuffle.
    table.append(
        new_rates.sortWithinPartitions(hotel_hash).withColumn(
            "load_id", F.explode(F.lit([load_id]))
        )
    )
    release(incoming)
    return table.read()


def upsert_prices(
    rates: DataFrame, regions: DataFrame, output: str, rules: Rules = Rules()
) -> DataFrame:
    """Upsert the lowest price from each hotel night's latest fetch into ``current_prices``, and return the table."""
    table = UpsertTable(rates.sparkSession, f"{output}/current_prices", HOTEL_NIGHT_KEY)
    latest_first = [F.desc("fetched_at"), "price", "search_code"]
    quotes = drop_missing(
        rules.priced(rates), [*HOTEL_NIGHT_KEY, "adj_total"]
    ).selectExpr(*HOTEL_NIGHT_KEY, "fetched_at", "adj_total AS price", "search_code")
    latest_prices = search_region(
        first_row_per_group(quotes, HOTEL_NIGHT_KEY, latest_first), regions
    )
    latest_prices = latest_prices.select(*quotes.columns, "search_city")
    if table.current():
        latest_prices = first_row_per_group(
            table.with_stored(materialize(latest_prices, "load")),
            HOTEL_NIGHT_KEY,
            latest_first,
        )
    table.upsert(latest_prices)
    return table.read()


def refresh_report(
    tables: Warehouse,
    rates: DataFrame,
    output: str,
    load_id: str,
    rules: Rules = Rules(),
) -> DataFrame:
    """Merge a load into ``nights``, recompute only the affected hotel keys, and return ``live_report``.

    A single new price can change its hotel's outlier bounds and average, so the whole hotel key is
    recomputed. Each report row records the ``load_id`` that last affected its key.
    """
    nights_table = UpsertTable(tables.spark, f"{output}/nights", HOTEL_KEY)
    report_table = UpsertTable(tables.spark, f"{output}/live_report", HOTEL_KEY)

    # Rates without a location or date add no night, but their hotel keys still count as affected.
    keyed_rates = drop_missing(
        Valuation(tables, rates=rates, rules=rules).normalized, HOTEL_KEY
    )
    incoming = materialize(
        keyed_rates.groupBy(*NIGHT_KEY).agg(F.min("adj_total").alias("adj_total")),
        "load",
    )
    affected_keys = incoming.select(*HOTEL_KEY).distinct()
    nights = nights_table.upsert(
        get_cheapest_nightly_rates(nights_table.with_stored(incoming))
    )

    valuation = Valuation(tables, nights=nights, rules=rules)
    report_table.upsert(
        valuation.report_from(valuation.matched).withColumn("load_id", F.lit(load_id)),
        clear=affected_keys,
    )
    return report_table.read().drop(*HOTEL_KEY)


def track_coverage(
    rates: DataFrame, output: str, load_id: str, rules: Rules = Rules()
) -> DataFrame:
    """Append a load's daily sketches to ``coverage_sketches``, and return the cumulative coverage of all loads."""
    table = AppendTable(rates.sparkSession, f"{output}/coverage_sketches")
    table.append(build_daily_sketches(rules.priced(rates)), load_id)
    return compute_cumulative_coverage(table.read())


def _get_rates_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, ["search_code", "check_in_date"])


def append_rates(rates: DataFrame, table_path: str, load_id: str) -> None:
    """Append a load to the rates table at ``table_path`` without deduplicating it."""
    _get_rates_table(rates.sparkSession, table_path).append(
        rates.select(*ROOM_RATES.names), load_id
    )


def archive_rates(
    regions: DataFrame,
    table_path: str,
    archive_path: str,
    cutoff: date,
    rules: Rules = Rules(),
) -> DataFrame:
    """Move rates before ``cutoff`` to ``archive_path``, keeping only their nightly prices, and compact the rest.

    The archive is written first and keeps the lowest price per night, so an interrupted run is safe to retry.
    Returns the row counts before and after, and the number of archived nights, per region and date.
    """
    rates_table = _get_rates_table(regions.sparkSession, table_path)
    archive_table = UpsertTable(regions.sparkSession, archive_path, NIGHT_KEY)
    group_keys = ["search_city", "check_in_date"]
    is_before_cutoff = F.col("check_in_date") < cutoff

    def count_rows(name: str) -> DataFrame:
        counts_by_code = (
            rates_table.read().groupBy("search_code", "check_in_date").count()
        )
        return search_region(counts_by_code, regions).select(
            *group_keys, F.col("count").alias(name)
        )

    rates = rates_table.read()
    counts_before = materialize(count_rows("rows_before"), "counts")
    nights = materialize(
        get_cheapest_nightly_rates(
            with_listing_key(rules.priced(rates.filter(is_before_cutoff)), regions)
        ),
        "nights",
    )
    archive_table.upsert(get_cheapest_nightly_rates(archive_table.with_stored(nights)))
    rates_table.replace(rates.filter(~is_before_cutoff | F.isnull("check_in_date")))
    rates_table.clear_superseded()
    release(nights)

    combined = counts_before.unionByName(
        count_rows("rows_after"), allowMissingColumns=True
    ).unionByName(
        archive_table.read().selectExpr(
            *group_keys, "adj_total", "1L AS archived_nights"
        ),
        allowMissingColumns=True,
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows_before", "rows_after", "archived_nights")
    ]
    return combined.groupBy(*group_keys).agg(
        *sums, F.avg("adj_total").alias("archived_mean")
    )

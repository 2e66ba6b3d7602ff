"""Tests for shuffle, scan and memory costs with skewed keys, large inputs and long commit histories."""

import random
import string
import tracemalloc
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayvalue import Valuation
from stayvalue.distributed import groups, partitions
from stayvalue.jobs import loads
from stayvalue.models import linkage
from stayvalue.operators.rates import dedupe_offers
from stayvalue.plans import catalog_sql, rankings_sql, valuation_sql
from stayvalue.plans.registry import QUERIES
from stayvalue.schemas import RATES
from stayvalue.sources import kml, warehouse
from stayvalue.sources.stored import UpsertTable, AppendTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.messy import generate_messy_tables
from tests.rows import (
    create_df,
    make_hotel,
    make_kml_file,
    placemark,
    make_rate,
    write_warehouse,
)


def collect_stage_metrics(spark, action):
    """Run ``action`` and return Spark's task metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_records_read(spark, action):
    """Run ``action`` and return the total number of records its scans produce."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def create_stored_offers(spark, path, start, end):
    """Write distinct synthetic offers, 40 per hotel, to a single Parquet file and read them back."""
    string_columns = ("name", "street", "zip_code", "city", "phone_number")
    columns = {
        field.name: F.lit(make_rate()[field.name]).cast(field.dataType)
        for field in RATES
    }
    columns |= {
        name: F.expr(f"md5('{name}' || (id DIV 40))") for name in string_columns
    }
    columns |= {
        "check_in_date": F.expr("date_from_unix_date(int(id % 20))"),
        "total": F.expr("double(id % 40)"),
    }
    spark.range(start, end, 1, 1).withColumns(columns).drop("id").write.parquet(
        str(path)
    )
    return spark.read.parquet(str(path))


def spy_on_row_counts(monkeypatch, module, name):
    """Patch a function to record the row count of each result, and return the list of counts."""
    original, counts = getattr(module, name), []

    def wrapper(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, name, wrapper)
    return counts


def generate_random_letters(rng, count):
    return "".join(rng.choices(string.ascii_lowercase, k=count))


def test_salt_replication_is_spread_across_partitions_when_both_sides_are_skewed(spark):
    left_df, right_df = (
        spark.range(0, size, 1, 1).selectExpr(f"id DIV {size} AS key", "id")
        for size in (10_000, 2_000)
    )
    replicated_df = groups._replicate_per_salt_skewed(
        groups._with_salt(left_df, ["id"]), right_df, ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in replicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000 * groups.NUM_SALT_BUCKETS and max(
        partition_sizes
    ) < 0.2 * sum(partition_sizes)


def test_dedupe_offers_uses_no_execution_memory_in_scan_stage(spark, tmp_path):
    offers_df = create_stored_offers(spark, tmp_path / "offers", 0, 4_000)
    expected = offers_df.collect()
    stages = collect_stage_metrics(
        spark,
        lambda: assert_same_rows(dedupe_offers(offers_df.union(offers_df)), expected),
    )
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.inputRecords()
    ] == [0]


def test_dedupe_offers_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", 6_000)
    max_partition_sizes = []
    for scale in (1, 4):
        num_offers = scale * 2_000 * spark.sparkContext.defaultParallelism
        deduped_df = dedupe_offers(
            create_stored_offers(spark, tmp_path / f"{scale}00% of a+b", 0, num_offers)
        )
        partition_sizes = [
            row["count"]
            for row in deduped_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == num_offers
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_dedupe_offers_combines_duplicates_before_shuffle(spark):
    offer_df = create_df(spark, RATES, [make_rate(name=None, check_in_date=None)])
    duplicates_df = offer_df.withColumn(
        "copy", F.explode(F.expr("sequence(1, 100000)"))
    )
    expected = offer_df.collect()
    stages = collect_stage_metrics(
        spark, lambda: assert_same_rows(dedupe_offers(duplicates_df), expected)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_merge_rates_does_not_shuffle_hotel_strings_per_offer(spark, tmp_path, output):
    # Simulate large tables: no broadcast joins, and multiple files per commit.
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    first_df = create_stored_offers(spark, tmp_path / "first", 0, 20_000)
    second_df = create_stored_offers(spark, tmp_path / "second", 18_000, 38_000)
    stages = collect_stage_metrics(
        spark,
        lambda: [
            loads.merge_rates(first_df, output, "a"),
            loads.merge_rates(second_df, output, "b"),
        ],
    )
    merged_df = AppendTable(spark, f"{output}/stored_rates").read()
    assert_same_rows(
        merged_df.groupBy("load_id").count(), [("a", 20_000), ("b", 18_000)]
    )
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 150 * 40_000
    )
    hotel_files_df = merged_df.select("load_id", "name", F.input_file_name()).distinct()
    assert (
        hotel_files_df.groupBy("load_id", "name").count().filter("count > 1").isEmpty()
    )


@pytest.mark.parametrize("key", [["id"], ["id", "check_in_date"]])
def test_single_key_load_scans_small_fraction_of_table(spark, output, key):
    def create_range_df(start, end):
        return spark.range(start, end).selectExpr(
            "id", "date_from_unix_date(int(id % 25)) AS check_in_date"
        )

    table = UpsertTable(spark, output, key)
    table.upsert(create_range_df(0, 1_000_000))
    table.upsert(create_range_df(0, 100_000))
    records_read = count_records_read(
        spark,
        lambda: assert_same_rows(
            table.with_stored(create_range_df(7, 8)),
            create_range_df(7, 8).collect() * 2,
        ),
    )
    assert 0 < records_read < 30_000


def test_compaction_bounds_commit_count_without_rewriting_large_commit(spark, output):
    table = AppendTable(spark, output, ["id"], max_commits=4)
    table.append(spark.range(100, 200_000), "history")
    initial_commits = table.current()
    for i in [*range(20), 0, 19]:
        table.append(spark.range(i, i + 1), f"load-{i}")
    assert table.current()[:1] == initial_commits and len(table.current()) <= 4
    assert len(list(Path(output).glob("0*"))) <= 8
    assert_same_rows(table.read().filter("id < 100"), spark.range(20))


@pytest.mark.parametrize("per_town", [16, 17, 1_000])
def test_record_linkage_is_accurate_with_bounded_candidate_pairs_for_any_city_size(
    spark, tmp_path, monkeypatch, per_town
):
    rng, rates, hotels = random.Random(1), [], []
    for i in range(7 * per_town):
        city_id = i % 7
        street_number = i // 7 + 1
        name = f"Alder Inn {generate_random_letters(rng, 7)}"
        shared_fields = {
            "city": f"Town {city_id}",
            "lat": 40.0 + city_id,
            "phone_number": f"555{i:07}",
        }
        rates.append(
            make_rate(
                name=f"{name} Hotel",
                street=f"{street_number} N Main St",
                zip_code=f"0{city_id}",
                **shared_fields,
            )
        )
        address = {
            "address": f"{street_number} North Main Street",
            "postal_code": f"0{city_id}",
        }
        hotels.append(
            make_hotel(hotel_id=f"H{i}", name=name, **address, **shared_fields)
        )
    valuation = Valuation(
        write_warehouse(spark, tmp_path, room_rates=rates, hotel_catalog=hotels)
    )
    pair_counts = spy_on_row_counts(monkeypatch, linkage, "_candidate_pairs")
    num_labelled, agreement = linkage.link_agreement(
        linkage.link_records(valuation.priced, valuation.properties)
    ).first()
    assert num_labelled == len(rates) and agreement >= 0.99
    assert sum(pair_counts) <= 3 * len(rates)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        pytest.param(
            "raw_inputs_to_report", valuation_sql.REPORT_FROM_RAW_INPUTS, id="report"
        ),
        pytest.param(
            "category_change_impact",
            rankings_sql.CATEGORY_TRANSITIONS,
            id="category_moves",
        ),
        pytest.param(
            "catalog_changes", catalog_sql.CATALOG_CHANGES, id="catalog_changes"
        ),
    ],
)
def test_kml_udf_receives_size_limited_arrow_batches(
    spark, tmp_path, monkeypatch, name, sql
):
    batch_sizes_path = tmp_path / "batch_sizes"
    arrow_udf = F.arrow_udf

    def recording_udf(return_type):
        def decorator(func):
            def record_batch_size(documents: pa.Array) -> pa.Array:
                with batch_sizes_path.open("a") as log_file:
                    print(documents.nbytes, file=log_file)
                return func(documents)

            return arrow_udf(return_type)(record_batch_size)

        return decorator

    monkeypatch.setattr(F, "arrow_udf", recording_udf)
    monkeypatch.setattr(warehouse, "spread", lambda documents: documents.coalesce(1))
    tables = generate_messy_tables()
    large_placemark = placemark(make_hotel(description="x" * 250_000))
    tables["catalog_files"] += [
        make_kml_file(1_000 + i, large_placemark) for i in range(48)
    ]
    folder = write_warehouse(spark, tmp_path / "tables", **tables).folder
    assert_matches_sql(QUERIES[name](spark.newSession(), folder), folder, sql)
    batch_sizes = [int(size) for size in batch_sizes_path.read_text().split()]
    assert sum(batch_sizes) > 12_000_000 and max(batch_sizes) < 5_000_000


@pytest.mark.parametrize(
    ("own_limit", "largest"),
    [
        ("1g", 5_000_000),
        ("64MB", 5_000_000),
        ("8000000", 5_000_000),
        ("512k", 1_000_000),
    ],
)
def test_session_config_can_lower_but_not_raise_kml_batch_size_limit(
    spark, tmp_path, monkeypatch, own_limit, largest
):
    batch_sizes_path = tmp_path / "batch_sizes"
    parse_placemarks = kml._placemarks

    @F.arrow_udf("binary")
    def record_batch_size(documents: pa.Array) -> pa.Array:
        with batch_sizes_path.open("a") as log_file:
            print(documents.nbytes, file=log_file)
        return documents

    monkeypatch.setattr(
        kml,
        "_placemarks",
        lambda text, **kwargs: parse_placemarks(
            record_batch_size(text.cast("binary")), **kwargs
        ),
    )
    monkeypatch.setattr(warehouse, "spread", lambda documents: documents.coalesce(1))
    tables = generate_messy_tables()
    large_placemark = placemark(make_hotel(description="x" * 250_000))
    tables["catalog_files"] += [
        make_kml_file(1_000 + i, large_placemark) for i in range(48)
    ]
    folder = write_warehouse(spark, tmp_path / "tables", **tables).folder
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    assert_matches_sql(
        QUERIES["catalog_changes"](session, folder), folder, catalog_sql.CATALOG_CHANGES
    )
    batch_sizes = [int(size) for size in batch_sizes_path.read_text().split()]
    assert sum(batch_sizes) > 12_000_000 and max(batch_sizes) < largest


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        pytest.param(
            "category_change_impact",
            rankings_sql.CATEGORY_TRANSITIONS,
            id="category_moves",
        ),
        pytest.param(
            "catalog_changes", catalog_sql.CATALOG_CHANGES, id="catalog_changes"
        ),
    ],
)
def test_large_kml_file_is_not_fully_materialized_as_python_objects(
    spark, tmp_path, monkeypatch, name, sql
):
    peak_memory_path = tmp_path / "peaks"
    arrow_udf = F.arrow_udf

    def profiling_udf(return_type):
        def decorator(func):
            def record_peak_memory(documents: pa.Array) -> pa.Array:
                # Warm up first so that module imports are excluded from the measurement.
                func(documents[:0])
                tracemalloc.start()
                placemarks = func(documents)
                with peak_memory_path.open("a") as log_file:
                    print(tracemalloc.get_traced_memory()[1], file=log_file)
                tracemalloc.stop()
                return placemarks

            return arrow_udf(return_type)(record_peak_memory)

        return decorator

    monkeypatch.setattr(F, "arrow_udf", profiling_udf)
    tables = generate_messy_tables()
    kml_file = make_kml_file(
        1_000, *(placemark(make_hotel(hotel_id=f"NEW{i}")) for i in range(8_000))
    )
    tables["catalog_files"].append(kml_file)
    folder = write_warehouse(spark, tmp_path / "tables", **tables).folder
    assert_matches_sql(QUERIES[name](spark, folder), folder, sql)
    assert (
        max(map(int, peak_memory_path.read_text().split())) < len(kml_file["kml"]) / 2
    )

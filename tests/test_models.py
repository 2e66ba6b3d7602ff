"""Tests for models and sketches: agreement with exact solutions, holdout accuracy and target leakage."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayvalue import Valuation
from stayvalue.analysis import searches, sketches
from stayvalue.jobs import learn
from stayvalue.models import (
    anomalies,
    bootstrap,
    categories,
    date_effects,
    forecast,
    imputation,
    linkage,
    segments,
)
from stayvalue.operators.outliers import compute_rate_stats
from stayvalue.plans.searches_sql import SITES_BY_SEARCH_CODE
from stayvalue.schemas import LISTING_KEY, ROOM_RATES
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_date, create_df, make_rate


@pytest.fixture(scope="module")
def valuation(sample):
    return Valuation(sample)


@pytest.fixture(scope="module")
def odd(messy):
    return Valuation(messy)


def mean_absolute_log_error(estimates, prices):
    return np.abs(np.log(estimates / prices)).mean()


def test_date_adjustment_matches_exact_least_squares_solution(spark, odd):
    nights_pdf = odd.kept.where("adj_total > 0").toPandas()
    listing_ids = nights_pdf.groupby(LISTING_KEY).ngroup()
    listing_dummies = pd.get_dummies(listing_ids).to_numpy(float)
    date_dummies = pd.get_dummies(
        nights_pdf.groupby(["search_city", "check_in_date"]).ngroup()
    ).to_numpy(float)
    num_effects = date_dummies.shape[1]
    design_matrix = np.block(
        [
            [listing_dummies, date_dummies],
            [np.zeros((num_effects, listing_dummies.shape[1])), np.eye(num_effects)],
        ]
    )
    solution = np.linalg.lstsq(
        design_matrix, np.append(np.log(nights_pdf.adj_total), np.zeros(num_effects))
    )[0]
    expected = [
        (
            *key,
            len(group),
            np.exp(np.log(group.adj_total).mean()),
            np.exp(solution[index]),
        )
        for index, (key, group) in enumerate(nights_pdf.groupby(LISTING_KEY))
    ]

    # Use a tiny Arrow batch size so each region's linear system spans multiple batches.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert_same_rows(
        date_effects.compute_adjusted_prices(
            session.createDataFrame(odd.kept.toArrow())
        ),
        expected,
    )


def test_bootstrap_intervals_match_exact_distribution_percentiles(spark):
    rng = random.Random(5)
    values_by_hotel = {
        f"H{n}": [rng.randrange(1, 60) for _ in range(rng.randint(8, 25))]
        for n in range(40)
    } | {"flat": [3] * 9}
    rows = [
        (hotel_id, float(value))
        for hotel_id, values in (values_by_hotel | {"thin": [1] * 7}).items()
        for value in values
    ]
    nights_df = create_df(spark, "hotel_id string, night_value double", rows)
    intervals = bootstrap.value_intervals(nights_df).collect()

    assert {row.hotel_id for row in intervals} == set(values_by_hotel)
    for row in intervals:
        values = values_by_hotel[row.hotel_id]
        *_, sum_pmf = itertools.accumulate(
            [np.bincount(values) / len(values)] * len(values), np.convolve
        )
        p2, p9, p91, p98 = np.searchsorted(
            np.cumsum(sum_pmf), [0.02, 0.09, 0.91, 0.98]
        ) / len(values)
        assert p2 <= row.low_value <= p9 and p91 <= row.high_value <= p98
        assert (row.nights, row.mean_value) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
    assert_same_rows(bootstrap.value_intervals(nights_df.repartition(7)), intervals)


def test_forecast_beats_listing_mean_and_saved_model_scores_unseen_nights(
    spark, valuation, output
):
    holdout_pdf = learn.forecast_prices(valuation, output).toPandas()
    train_pdf = valuation.nights.where(
        "adj_total > 0 AND check_in_date < DATE '2021-11-01'"
    ).toPandas()
    train_pdf["log"] = np.log(train_pdf.adj_total)
    mean_log_prices = holdout_pdf.join(
        train_pdf.groupby(LISTING_KEY).log.mean(), on=LISTING_KEY
    ).log.fillna(train_pdf.log.mean())
    errors = [
        mean_absolute_log_error(holdout_pdf[column], holdout_pdf.adj_total)
        for column in ("predicted_price", "baseline_price")
    ]

    assert np.allclose(holdout_pdf.baseline_price, np.exp(mean_log_prices))
    assert errors[0] < 0.65 * errors[1]
    assert_same_rows(
        spark.read.parquet(f"{output}/forecast_quality"), [(len(holdout_pdf), *errors)]
    )
    unseen_df = create_df(
        spark,
        valuation.nights.schema,
        [("Nowhere", "Town", "ZZ", "1", make_date(900), None)],
    )
    assert (
        50
        < forecast.predict_prices(
            spark.read.parquet(f"{output}/price_model"), unseen_df
        ).first()[-1]
        < 1_000
    )


def test_holdout_prices_do_not_leak_into_forecast(odd, output):
    tripled_df = odd.nights.withColumn(
        "adj_total", F.expr("adj_total * IF(check_in_date < DATE '2021-11-01', 1, 3)")
    )
    variants = {"plain": odd, "tripled": Valuation(odd.tables, nights=tripled_df)}
    forecasts = [
        learn.forecast_prices(variant, f"{output}/{name}").drop("adj_total")
        for name, variant in variants.items()
    ]
    assert_same_rows(*forecasts)
    assert (
        forecasts[0]
        .where("(predicted_price BETWEEN 1e-300 AND 1e300) IS NOT TRUE")
        .isEmpty()
    )


def test_forecast_is_null_without_training_data(odd, output):
    predictions_df = learn.forecast_prices(odd, output, cutoff=make_date(-1))
    assert_same_rows(
        predictions_df.select("baseline_price", "predicted_price").distinct(),
        [(None, None)],
    )


def test_imputed_prices_cover_all_dates_and_beat_listing_mean(spark, valuation, output):
    imputed_pdf = learn.impute_missing_prices(valuation, output).toPandas()
    nights_pdf = valuation.kept.where("adj_total > 0").toPandas()
    grid_pdf = (
        nights_pdf[LISTING_KEY]
        .drop_duplicates()
        .merge(nights_pdf[["search_city", "check_in_date"]].drop_duplicates())
    )
    assert_same_rows(
        imputed_pdf.drop(columns="estimated_price").to_numpy(),
        grid_pdf.merge(nights_pdf, "left").to_numpy(),
    )
    assert np.isfinite(np.log(imputed_pdf.estimated_price)).all()

    scored_pdf = (
        imputed_pdf.dropna()
        .groupby(LISTING_KEY)
        .filter(lambda listing: len(listing) >= 8)
    )
    leave_one_out_means = scored_pdf.groupby(LISTING_KEY).observed_price.transform(
        lambda p: (p.prod() / p) ** (1 / (len(p) - 1))
    )
    errors = [
        mean_absolute_log_error(estimates, scored_pdf.observed_price)
        for estimates in (scored_pdf.estimated_price, leave_one_out_means)
    ]
    assert errors[0] < 0.8 * errors[1]
    assert_same_rows(
        spark.read.parquet(f"{output}/filled_nights_quality"),
        [(len(scored_pdf), *errors)],
    )


@pytest.mark.parametrize("changed", [("R", "A", 2), ("R", "lone", 1), ("S", "lone", 0)])
def test_observed_price_does_not_leak_into_its_own_estimate(spark, odd, changed):
    rng = random.Random(2)
    night_keys = [
        *itertools.product("R", "ABC", range(6)),
        ("R", "lone", 1),
        ("S", "lone", 0),
        ("T", "lone", 0),
    ]
    prices = {key: rng.uniform(80, 200) for key in night_keys}

    def impute_with_price(price):
        rows = [
            (region, city, "AL", "1", make_date(n), p)
            for (region, city, n), p in (prices | {changed: price}).items()
        ]
        imputed_pdf = imputation.impute_nightly_prices(
            create_df(spark, odd.nights.schema, rows)
        ).toPandas()
        return imputed_pdf.set_index(
            ["search_city", "city", "check_in_date"]
        ).estimated_price

    low_estimates = impute_with_price(10.0)
    high_estimates = impute_with_price(900.0)
    changed_key = (*changed[:2], make_date(changed[2]))
    assert low_estimates[changed_key] == pytest.approx(
        high_estimates[changed_key], rel=1e-9
    )
    assert low_estimates.sum() != pytest.approx(high_estimates.sum())


def test_suggested_categories_beat_median_baseline(spark, valuation, output):
    hotels_pdf = learn.suggest_categories(valuation, output).toPandas()
    errors = [
        hotels_pdf.gap.abs().mean(),
        (hotels_pdf.category - hotels_pdf.category.median()).abs().mean(),
    ]
    assert (
        len(hotels_pdf) == valuation.hotels.count()
        and hotels_pdf.predicted_category.between(1, 8).all()
    )
    assert errors[0] < 0.55 * errors[1]
    assert_same_rows(
        spark.read.parquet(f"{output}/suggested_categories_quality"),
        [(len(hotels_pdf), *errors)],
    )


def test_hotel_category_does_not_leak_into_its_own_prediction(odd):
    target_id = odd.hotels.agg(F.min("hotel_id")).first()[0]
    is_target = F.col("hotel_id") == target_id

    def predict_target_category(hotels_df):
        predictions_df = categories.predict_categories(
            hotels_df, odd.tables.award_chart, odd.tables.brand_chains
        )
        return predictions_df.where(is_target).first().predicted_category

    low_df, high_df = (
        odd.hotels.withColumn(
            "category", F.when(is_target, c).otherwise(F.col("category"))
        )
        for c in (-999, 999)
    )
    assert predict_target_category(low_df) == predict_target_category(high_df)
    assert 1 <= predict_target_category(odd.hotels.where(is_target)) <= 8


def test_segments_are_compact_ordered_and_deterministic(spark, valuation, output):
    assignments_df = learn.segment_hotels(valuation, output)
    hotels_pdf = assignments_df.toPandas()
    features = hotels_pdf[["level", "swing"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(hotels_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.level.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == hotels_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[hotels_pdf.index, hotels_pdf.segment - 1].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )
    segment_stats = hotels_pdf.groupby("segment").agg(
        {"chain_code": "size", "level": "mean", "swing": "mean"}
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/segment_centres"), segment_stats.itertuples()
    )
    assert_same_rows(
        segments.fit_price_segments(
            compute_rate_stats(valuation.nights).repartition(5)
        ),
        assignments_df,
    )


@pytest.mark.parametrize(
    ("medians", "expected"),
    [([100.0] * 3, [1, 1, 1]), ([300.0, 100.0, 100.0], [2, 1, 1])],
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, medians, expected):
    schema = "chain_code string, formatted_phone string, prices long, median_price double, q1 double, q3 double"
    stats_df = create_df(
        spark,
        schema,
        [("AL", str(n), 9, median, median, median) for n, median in enumerate(medians)],
    )
    assert [
        row.segment
        for row in segments.fit_price_segments(stats_df)
        .orderBy("formatted_phone")
        .collect()
    ] == expected


def test_record_linkage_agrees_with_phone_matches_even_when_phones_are_masked(
    spark, valuation, output
):
    links_pdf = learn.link_hotels(valuation, output).toPandas()
    labeled_pdf = links_pdf.dropna(subset="phone_hotel_id")
    agreement = (labeled_pdf.predicted_hotel_id == labeled_pdf.phone_hotel_id).mean()
    assert agreement > 0.95
    assert (
        links_pdf.score.isna().equals(links_pdf.predicted_hotel_id.isna())
        and links_pdf.score.dropna().between(0, 1).all()
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/links_quality"), [(len(labeled_pdf), agreement)]
    )

    masked_df = valuation.priced.withColumn(
        "formatted_phone", F.expr("IF(length(name) % 2 = 0, 'lost', formatted_phone)")
    )
    masked_links_pdf = (
        linkage.link_records(masked_df, valuation.properties)
        .where("formatted_phone = 'lost'")
        .toPandas()
    )
    joined_pdf = labeled_pdf.merge(
        masked_links_pdf, on=["chain_code", "name", "street"], suffixes=("", "_blind")
    )
    assert (
        len(joined_pdf) > 50
        and (joined_pdf.predicted_hotel_id_blind == joined_pdf.phone_hotel_id).mean()
        > 0.95
    )


def test_anomaly_scores_flag_price_errors_but_not_event_dates_or_suites(spark, empty):
    rng = random.Random(9)
    rows = [
        make_rate(
            name=f"H{n}",
            check_in_date=make_date(d),
            room=room,
            total=(60 + 40 * n) * multiplier * (2.5 if d == 3 else 1),
        )
        for n, d, (room, multiplier) in itertools.product(
            range(9), range(9), [("BASIC", 1), (None, 1.2), ("SUITE", 3)]
        )
    ]
    rows = [row | {"total": row["total"] * rng.uniform(0.95, 1.05)} for row in rows]
    price_errors = {6_000.0: "too_high", 0.6: "too_low", 0.0: "too_low"}
    rows += [
        make_rate(name="H0", total=total)
        for total in [*price_errors, *price_errors, None]
    ]
    scored_df = anomalies.compute_anomaly_scores(
        create_df(spark, ROOM_RATES, rows), empty.search_regions
    )
    assert scored_df.count() == 9 * 9 * 3 + len(price_errors)
    assert_same_rows(
        scored_df.where("verdict <> 'normal'").select("total", "verdict"),
        price_errors.items(),
    )


def test_approximate_quantiles_stay_within_rank_error(spark):
    prices_df = spark.range(0, 60_000, 1, 7).selectExpr(
        "IF(id < 3, 'BI', 'AL') AS chain_code",
        "DATE '2021-05-17' AS check_in_date",
        "double(id * 7919 % 60000) AS adj_total",
    )
    small_group, large_group = (
        sketches.compute_price_quantiles(prices_df).orderBy("offers").collect()
    )
    assert small_group[1:] == (make_date(0), 3, 0.0, 7_919.0, 15_838.0, 15_838.0)
    assert large_group.offers == 59_997 and large_group[3:] == pytest.approx(
        (15_000, 30_000, 45_000, 59_400), abs=0.002 * 60_000
    )


def test_selected_search_codes_cover_all_sites_without_redundancy(valuation):
    cover_pdf = searches.select_covering_search_codes(
        searches.get_search_site_pairs(valuation.priced),
        valuation.tables.search_regions,
    ).toPandas()
    pairs_pdf = run_sql(
        valuation.tables.folder,
        f"SELECT search_code, site::VARCHAR AS site FROM ({SITES_BY_SEARCH_CODE})",
    ).to_pandas()
    selected_pdf = pairs_pdf[
        pairs_pdf.search_code.isin(cover_pdf.search_code[cover_pdf.keep])
    ]
    assert set(selected_pdf.site) == set(pairs_pdf.site) and not cover_pdf.keep.all()
    assert set(selected_pdf.drop_duplicates("site", keep=False).search_code) == set(
        selected_pdf.search_code
    )
    site_counts = (
        (~pairs_pdf.duplicated("site", keep=False))
        .groupby(pairs_pdf.search_code)
        .agg(["size", "sum"])
    )
    assert_same_rows(
        cover_pdf[["search_code", "sites", "sole_sites"]].to_numpy(),
        site_counts.itertuples(),
    )

"""Test the skew-resistant primitives against brute-force results on data with a hot key."""

import math
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayvalue.distributed import groups, ordered, quantiles
from stayvalue.distributed.components import connected_components
from stayvalue.distributed.cover import find_minimal_set_cover
from stayvalue.distributed.neighbours import find_nearest_neighbours
from tests.compare import assert_same_rows, to_tuples
from tests.rows import create_df, make_timestamp


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled, so joins shuffle as they would on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


def get_largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_group_aggregates_spread_hot_key_across_partitions(shuffling):
    df = shuffling.range(4_000).selectExpr("id", "IF(id < 3000, 0, id) AS key")
    counts_df = groups.with_group_aggregates(
        df, ["key"], ["id"], F.count("*").alias("members")
    )
    assert_same_rows(
        counts_df.select("id", "members"),
        [(n, 3_000 if n < 3_000 else 1) for n in range(4_000)],
    )
    assert get_largest_partition_share(counts_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [groups.salted_join, groups.many_to_many_join])
def test_salted_joins_match_plain_join_and_spread_hot_key(shuffling, join, how):
    left_df = shuffling.range(4_000).selectExpr(
        "CASE WHEN id < 3000 THEN 0 WHEN id < 3900 THEN id END AS key", "id"
    )
    right_df = create_df(
        shuffling,
        "key long, tag string",
        [(0, "a"), (0, "a"), (0, "b"), (3_001, "c"), (None, "d")],
    )
    joined_df = join(left_df, right_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert get_largest_partition_share(joined_df) < 0.2


def test_high_fanout_join_on_small_input_is_not_coalesced_into_one_partition(spark):
    df = spark.range(0, 500, 1, 1).selectExpr("id DIV 500 AS key", "id")
    pairs_df = groups.many_to_many_join(
        df, df.withColumnRenamed("id", "other"), ["key"], ["id"]
    )
    assert get_largest_partition_share(pairs_df) < 0.25


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id DIV 4 AS score")
    top_df = groups.top_n_per_group(
        df, ["key"], [F.desc("score")], 1, "place", ties=True
    )
    assert_same_rows(top_df, [(0, 24, 1), (1, 24, 1)] * 2)
    top_df.explain()
    assert "1, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(("weighted", "broadcast_groups"), [(False, 100), (True, 0)])
def test_quantiles_of_oversized_groups_are_exact(
    spark, rng, monkeypatch, weighted, broadcast_groups
):
    monkeypatch.setattr(quantiles, "BROADCAST_GROUPS", broadcast_groups)
    samples = {
        "spread": [rng.lognormvariate(5, 1) for _ in range(3_000)] + [1e9, -4.0],
        "tight": [100 + rng.random() * 1e-6 for _ in range(1_001)] + [1e12],
        "ties": [rng.choice([1.0, 2.0, 2.0, 3.5]) for _ in range(500)],
        "gap": [rng.random() + 1_000 * (n % 2) for n in range(400)],
        "constant": [7.0] * 300,
        "small": [1.0, 2.0, 3.0, 10.0],
    }
    rows = [
        (key, value, rng.randint(1, 3) if weighted else 1)
        for key, values in samples.items()
        for value in values
    ]
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    df = create_df(
        spark,
        "key string, value double, times long",
        [*rows, ("spread", None, 1), ("void", None, 1)],
    )

    prepared_df, quantile_expr = quantiles.prepare_exact_quantiles(
        df, ["key"], "value", probabilities, "times" if weighted else None, 20
    )
    results_by_key = {
        key: rest
        for key, *rest in to_tuples(
            prepared_df.groupBy("key").agg(
                quantile_expr, F.count_distinct("_bracketed")
            )
        )
    }

    assert results_by_key.pop("void")[0] is None
    for key in samples:
        expanded_values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        assert results_by_key[key][0] == pytest.approx(
            np.quantile(expanded_values, probabilities), rel=1e-14
        )
        assert results_by_key[key][1] <= 20 * len(probabilities)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_is_one_plus_count_of_higher_values(spark, rng, keys):
    rows = [(rng.choice("aab"), round(rng.gauss(0, 3), 1)) for _ in range(300)] + [
        ("a", 1e300),
        ("b", -1e300),
    ]
    ranked_df = ordered.with_rank(
        create_df(spark, "key string, value double", rows), keys, "value", "place"
    )
    expected = [
        (key, value, 1 + sum(v > value and (k == key or not keys) for k, v in rows))
        for key, value in rows
    ]
    assert_same_rows(ranked_df.select("key", "value", "place"), expected)


def test_row_numbers_are_consecutive_with_many_duplicates(shuffling, rng, monkeypatch):
    monkeypatch.setattr(ordered, "COPIES_PER_RUN", 30)
    rows = [(rng.randrange(50), rng.choice("xyz")) for _ in range(400)] + [
        (25, "x")
    ] * 200
    numbered_df = ordered.with_row_numbers(
        create_df(shuffling, "size int, tag string", rows),
        [F.desc("size"), "tag"],
        "number",
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_with_previous_lags_across_block_boundaries(spark, rng):
    minutes_by_key = {
        "hot": sorted(rng.sample(range(400), 150)),
        "sparse": [3, 500, 90_000],
        None: [1],
    }
    rows = [
        (key, make_timestamp(minute), minute)
        for key, series in minutes_by_key.items()
        for minute in series
    ]
    lagged_df = ordered.with_previous(
        create_df(spark, "key string, time timestamp, minute int", rows),
        ["key"],
        "time",
        ["minute"],
    )
    expected = [
        (key, *pair)
        for key, series in minutes_by_key.items()
        for pair in zip(series, [None, *series], strict=False)
    ]
    assert_same_rows(
        lagged_df.select("key", "minute", F.col("previous.minute").alias("before")),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event_in_given_direction(spark, rng, forward):
    events = [
        (rng.choice("aab"), rng.randrange(20, 300, 4), event_id)
        for event_id in range(60)
    ]
    rows = [(rng.choice("aabc"), rng.randrange(320)) for _ in range(200)]

    def find_nearest_event(key, minute):
        candidates = [
            (t, event_id)
            for k, t, event_id in events
            if k == key and (t >= minute if forward else t <= minute)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    left_df = create_df(
        spark,
        "key string, minute int, time timestamp",
        [(key, t, make_timestamp(t)) for key, t in rows],
    )
    right_df = create_df(
        spark,
        "key string, time timestamp, number int",
        [(key, make_timestamp(t), event_id) for key, t, event_id in events],
    )
    joined_df = ordered.as_of_join(
        left_df,
        right_df.withColumn("event", F.struct("number")),
        ["key"],
        "time",
        forward,
    )
    assert_same_rows(
        joined_df.select("key", "minute", "event.number"),
        [(*row, find_nearest_event(*row)) for row in rows],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, rng):
    chain = rng.sample(range(150), 150)
    star = range(1_000, 1_300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_299, leaf) for leaf in star),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = [
        *((node, 0) for node in range(1, 150)),
        *((leaf, 1_000) for leaf in star[1:]),
        (601, 600),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_set_cover_is_complete_minimal_and_deterministic(spark, rng):
    memberships = {
        (code, site)
        for site in range(120)
        for code in rng.sample(range(25), rng.choice([2, 2, 3, 9]))
    }
    memberships |= {
        (equivalent_code, site)
        for equivalent_code in (30, 31, 32)
        for site in (200, 201)
    }
    df = create_df(spark, "code int, site int", sorted(memberships))
    selected_codes = {
        code for (code,) in to_tuples(find_minimal_set_cover(df, "code", "site"))
    }

    covering_codes_by_site = defaultdict(set)
    for code, site in memberships:
        covering_codes_by_site[site] |= {code} & selected_codes
    assert all(covering_codes_by_site.values())
    assert {
        min(codes) for codes in covering_codes_by_site.values() if len(codes) == 1
    } == selected_codes
    assert_same_rows(
        find_minimal_set_cover(df.repartition(5), "code", "site"),
        [(code,) for code in selected_codes],
    )


def great_circle_distance_km(a, b):
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*a[:2]), to_unit_vector(*b[:2])) / 2)
    )


@pytest.mark.parametrize("targets_per_cube", [4, 1_000])
def test_nearest_neighbours_are_exact_in_dense_clusters_near_pole_and_across_antimeridian(
    spark, rng, targets_per_cube
):
    coordinates = [(rng.gauss(10, 0.002), rng.gauss(50, 0.002)) for _ in range(120)]
    coordinates += [(rng.gauss(10, 0.15), rng.gauss(50, 0.1)) for _ in range(80)]
    coordinates += [(rng.uniform(-180, 180), rng.uniform(89.9, 90)) for _ in range(30)]
    coordinates += [
        (rng.choice([-1, 1]) * rng.uniform(179.9, 180), rng.uniform(-0.05, 0.05))
        for _ in range(30)
    ]
    coordinates += [(0.0, 0.0)] * 60
    points = [
        (*lon_lat, rng.randrange(20), target_id)
        for target_id, lon_lat in enumerate(coordinates)
    ]

    targets_df = create_df(
        spark, "lon double, lat double, score int, target int", points
    )
    result_df = find_nearest_neighbours(
        targets_df.withColumnRenamed("score", "min_score"),
        targets_df,
        3,
        10,
        targets_per_cube,
    )

    expected = []
    for query in {point[:3] for point in points}:
        candidates = sorted(
            (great_circle_distance_km(query, point), point[3])
            for point in points
            if point[2] > query[2]
        )
        expected += [
            (*query, rank, target_id, km)
            for rank, (km, target_id) in enumerate(candidates[:3], start=1)
            if km <= 10
        ]
    assert_same_rows(
        result_df.select("lon", "lat", "min_score", "place", "target", "distance_km"),
        expected,
    )


@cache
def edits(a, b):
    row = range(len(b) + 1)
    for char_a in a:
        previous_row, row = row, [row[0] + 1]
        for index, char_b in enumerate(b):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[index + 1] + 1,
                    previous_row[index] + (char_a != char_b),
                )
            )
    return row[-1]

"""Group hotels into peers by how dear they are and how much their prices swing."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.functions.money import MEDIUM_DATES
from stayvalue.schemas import HOTEL_KEY
from stayvalue.session import run_concurrently
from stayvalue.sources.folders import materialize

FEATURES = ["level", "swing"]
NUM_RESTARTS = 3


def fit_price_segments(
    stats: DataFrame,
    count: int = 5,
    min_prices: int = MEDIUM_DATES,
    seed: int = 42,
    partitions: int = 8,
) -> DataFrame:
    """Cluster hotels by standardised ``level`` and ``swing``. Segments are numbered by rising level.

    The fit runs in ``partitions`` tasks, each of which takes some millions of hotels. Like the seed, their
    number decides the starting centres.
    """
    hotels = stats.filter(f"prices >= {min_prices} AND median_price > 0").selectExpr(
        *HOTEL_KEY, "ln(median_price) AS level", "(q3 - q1) / median_price AS swing"
    )
    hotels = materialize(hotels, "hotels")
    moments = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in FEATURES
    ]
    total, *scales = hotels.selectExpr("count(*)", *moments).first()
    if not any(deviation for _, deviation in scales):
        return hotels.withColumn("segment", F.lit(1))

    scaled = [
        (F.col(name) - mean) / deviation
        for name, (mean, deviation) in zip(FEATURES, scales, strict=True)
        if deviation
    ]
    # The starting centres are drawn per partition, so the layout must not depend on the cluster.
    points = (
        hotels.repartition(partitions, *HOTEL_KEY)
        .sortWithinPartitions(*HOTEL_KEY)
        .withColumn("features", array_to_vector(F.array(*scaled)))
    )
    restarts = [
        KMeans(k=count, seed=seed + number, maxIter=200, tol=1e-3)
        for number in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        stats.sparkSession, *(partial(restart.fit, points) for restart in restarts)
    )
    best = min(models, key=lambda model: round(model.summary.trainingCost / total, 9))
    assigned = best.transform(points)
    numbers = assigned.groupBy("prediction").agg(
        *(F.avg(name).alias(name) for name in FEATURES)
    )
    numbers = numbers.select(
        "prediction", F.row_number().over(Window.orderBy(*FEATURES)).alias("segment")
    )
    return assigned.join(numbers, "prediction").select(*hotels.columns, "segment")


def compute_segment_centroids(segments: DataFrame) -> DataFrame:
    """Each segment's size and its mean level and swing."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("hotels"), *(F.avg(name).alias(name) for name in FEATURES)
    )

"""Predict a hotel's award category from its price, brand and location."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import with_group_aggregates
from stayvalue.functions.geo import is_valid_coordinate
from stayvalue.models.fitting import predict_out_of_fold
from stayvalue.sources.folders import materialize

# Average prices outside this dollar range come from placeholder values and would bias the regression.
PRICE_RANGE = (20, 3_000)


def _with_features(
    hotels: DataFrame, brands: DataFrame, min_price: float, max_price: float
) -> DataFrame:
    """Build each hotel's feature vector from its log price, its region's mean log price, its coordinates and its brand."""
    hotel_features = hotels.select(
        *("hotel_id", "category", "avg_min_rate", "brand", "search_city"),
        F.expr(
            f"ln(least(greatest(avg_min_rate, {min_price}), {max_price})) AS log_price"
        ),
        *(
            F.when(is_valid_coordinate(), F.col(name)).otherwise(0.0).alias(name)
            for name in ("lon", "lat")
        ),
        F.when(is_valid_coordinate(), 0.0).otherwise(1.0).alias("unplaced"),
    )
    hotel_features = with_group_aggregates(
        materialize(hotel_features, "hotels"),
        ["search_city"],
        ["hotel_id"],
        F.avg("log_price").alias("region_price"),
    )
    brand_encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCol="brand",
                outputCol="brand_no",
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCol="brand_no", outputCol="brand_flags", dropLast=False),
        ]
    ).fit(brands)
    feature_cols = [
        "log_price",
        "region_price",
        "lon",
        "lat",
        "unplaced",
        "brand_flags",
    ]
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        brand_encoder.transform(hotel_features)
    )


def predict_categories(
    hotels: DataFrame,
    award_chart: DataFrame,
    brands: DataFrame,
    seed: int = 42,
    price_range: tuple[float, float] = PRICE_RANGE,
) -> DataFrame:
    """Return each hotel's out-of-fold ``predicted_category``. A positive ``gap`` indicates a bargain.

    Average prices are clipped to ``price_range`` before they are used as features.
    """
    output_cols = ["hotel_id", "category", "avg_min_rate"]
    examples = _with_features(hotels, brands, *price_range).selectExpr(
        *output_cols, "features", "double(category) AS label"
    )
    regression = LinearRegression(solver="normal", regParam=0.01)
    estimate_expr = "coalesce(estimate, (array_min(chart) + array_max(chart)) / 2)"
    nearest_category_expr = f"array_min(transform(chart, option -> struct(abs(option - {estimate_expr}), option AS category))).category"
    return (
        predict_out_of_fold(
            regression, materialize(examples, "examples"), ["hotel_id"], seed
        )
        .withColumn("chart", award_chart.agg(F.collect_set("category")).scalar())
        .selectExpr(*output_cols, f"int({nearest_category_expr}) AS predicted_category")
        .selectExpr("*", "predicted_category - category AS gap")
    )


def category_errors(suggested: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a baseline that predicts the median category."""
    return suggested.withColumn(
        "usual", suggested.agg(F.median("category")).scalar()
    ).selectExpr(
        "count(*) AS hotels",
        "avg(abs(gap)) AS model_error",
        "avg(abs(category - usual)) AS baseline_error",
    )

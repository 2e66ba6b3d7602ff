"""Shared model utilities: log-price transforms and out-of-fold prediction."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.functions.parsing import as_column
from stayvalue.session import run_concurrently

NUM_FOLDS = 5
# Keeps exp() from overflowing to infinity or underflowing to zero.
MAX_ABS_LOG_PRICE = 700.0


def with_log_price(nights: DataFrame) -> DataFrame:
    """Filter to rows with a positive ``adj_total`` and add its natural log as ``log_price``."""
    return nights.filter("adj_total > 0").withColumn("log_price", F.log("adj_total"))


def round_for_determinism(value: Column | str) -> Column:
    """Round to 10 decimal places to remove partition-dependent floating-point noise from sums."""
    return F.rint(as_column(value) * 1e10) / 1e10


def clip(value: Column | str, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)


def log_to_price(log_price: Column | str) -> Column:
    """Convert a predicted log price to a finite, positive price."""
    return F.exp(round_for_determinism(clip(log_price, MAX_ABS_LOG_PRICE)))


def mean_abs_log_error(predicted_col: str, actual_col: str) -> Column:
    """Return the mean absolute log error aggregate used to compare price models."""
    return F.avg(F.abs(F.log(predicted_col) - F.log(actual_col)))


def predict_out_of_fold(
    estimator: Estimator, df: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``estimate``, a linear model's raw out-of-fold prediction, with folds grouped by ``group_cols``.

    ``df`` must have ``features`` and ``label`` columns. Rows with a null label are scored but not used for
    training. The estimate is null if the other folds have no labelled rows. Model coefficients are inlined
    as literals, so all folds are scored in a single pass.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), *group_cols), F.lit(NUM_FOLDS))

    def predict_fold(fold_id: int) -> Column:
        train_df = df.filter((fold != fold_id) & F.isnotnull("label"))
        if train_df.isEmpty():
            return F.lit(None).cast("double")
        model = estimator.copy().fit(train_df)
        weights = F.lit(model.coefficients.toArray().tolist())
        terms = F.zip_with(
            vector_to_array("features"),
            weights,
            lambda feature, weight: feature * weight,
        )
        return F.when(
            fold == fold_id,
            F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term),
        )

    predictions = run_concurrently(
        df.sparkSession,
        *(partial(predict_fold, fold_id) for fold_id in range(NUM_FOLDS))
    )
    return df.withColumn("estimate", F.coalesce(*predictions))

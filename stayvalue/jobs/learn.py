"""Jobs that train a model, write its predictions and report metrics on held-out data."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.models import categories, forecast, imputation, linkage, segments
from stayvalue.operators.outliers import compute_rate_stats
from stayvalue.sources.published import store
from stayvalue.valuation import Valuation

log = logging.getLogger(__name__)

# Train on the first six months of the season and predict the last two.
DEFAULT_FORECAST_CUTOFF = date(2021, 11, 1)


def _write_with_metrics(
    results: DataFrame, path: str, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the results, then write and log the single row of metrics that ``evaluate`` computes from them."""
    stored = store(results, path)
    log.info(
        "held-out quality of %s: %s",
        path,
        store(evaluate(stored), f"{path}_quality").first().asDict(),
    )
    return stored


def forecast_prices(
    valuation: Valuation, output: str, cutoff: date = DEFAULT_FORECAST_CUTOFF
) -> DataFrame:
    """Fit and save ``price_model`` on nights before ``cutoff``, and write predictions for the rest to ``forecast``."""
    is_train = F.col("check_in_date") < cutoff
    model = store(
        forecast.fit_price_model(valuation.nights.filter(is_train)),
        f"{output}/price_model",
    )
    predictions = forecast.predict_prices(
        model, valuation.nights.filter(~is_train).filter("adj_total > 0")
    )
    return _write_with_metrics(
        predictions, f"{output}/forecast", forecast.forecast_errors
    )


def impute_missing_prices(valuation: Valuation, output: str) -> DataFrame:
    """Write an estimated price for every listing and searched date to ``filled_nights``."""
    return _write_with_metrics(
        imputation.impute_nightly_prices(valuation.kept),
        f"{output}/filled_nights",
        imputation.fill_errors,
    )


def suggest_categories(valuation: Valuation, output: str, seed: int = 42) -> DataFrame:
    """Predict each hotel's category from its price, brand and location, and write it to ``suggested_categories``."""
    tables = valuation.tables
    predictions = categories.predict_categories(
        valuation.hotels, tables.award_chart, tables.brand_chains, seed
    )
    return _write_with_metrics(
        predictions, f"{output}/suggested_categories", categories.category_errors
    )


def segment_hotels(valuation: Valuation, output: str, seed: int = 42) -> DataFrame:
    """Write each hotel's cluster to ``segments``, and each cluster's centroid and size to ``segment_centres``."""
    assignments = store(
        segments.fit_price_segments(compute_rate_stats(valuation.nights), seed=seed),
        f"{output}/segments",
    )
    store(segments.compute_segment_centroids(assignments), f"{output}/segment_centres")
    return assignments


def link_hotels(valuation: Valuation, output: str, seed: int = 42) -> DataFrame:
    """Match each rate record to its most likely catalog hotel, and write the matches to ``links``."""
    links = linkage.link_records(valuation.priced, valuation.properties, seed=seed)
    return _write_with_metrics(links, f"{output}/links", linkage.link_agreement)

"""Link rate records to catalogue hotels without using phone numbers, with a model trained on phone matches.

Each rate record is compared with the hotels in its chain that share its most selective blocking keys. In a
small town, the town alone is selective enough. In a city, it is combined with the street number or a name
token, both of which are robust to spelling variations. A logistic regression scores each candidate pair on
its similarity features. Phone numbers are used only for training labels.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import (
    first_row_per_group,
    top_n_per_group,
    many_to_many_join,
)
from stayvalue.functions.geo import distance_km, is_valid_coordinate
from stayvalue.functions.parsing import non_empty
from stayvalue.functions.text import postal_key
from stayvalue.models.fitting import predict_out_of_fold
from stayvalue.operators.tables import drop_missing
from stayvalue.operators.values import get_keyed_properties
from stayvalue.schemas import HOTEL_KEY
from stayvalue.session import run_concurrently
from stayvalue.sources.folders import materialize

RECORD_KEY = [*HOTEL_KEY, "name", "street"]
# Attribute combinations used for blocking, grouped by family. ``word`` is any single token of the name.
BLOCKING_KEYS = {
    "name": [
        ["title"],
        ["title", "postal"],
        ["title", "number", "postal"],
        ["word", "postal"],
        ["word", "town"],
        ["word", "spot"],
        ["word", "number", "postal"],
        ["word", "number", "town"],
    ],
    "place": [
        ["town"],
        ["postal"],
        ["spot"],
        ["door"],
        ["number", "town"],
        ["number", "postal"],
        ["number", "spot"],
        ["door", "postal"],
        ["word", "postal", "spot"],
    ],
}
DISCRIMINATIVE_ATTRIBUTES = ["title", "door", "postal", "town", "spot"]
# ``spot`` is a grid cell of 0.01 degrees per side, roughly one kilometre.
GRID_CELLS_PER_DEGREE = 100
# Typical distance between two suppliers' coordinates for the same building.
SAME_BUILDING_KM = 0.3


def _normalize_text(text: str) -> Column:
    return non_empty(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")))


def _valid_coordinates() -> Column:
    """Return a (lon, lat) struct, or null if the coordinates are out of range or the (0, 0) placeholder."""
    return F.when(
        is_valid_coordinate() & F.expr("lon <> 0 OR lat <> 0"), F.struct("lon", "lat")
    )


def _build_match_attributes(street: str, postal_code: str) -> Column:
    """Build the struct of normalised attributes used to compare rate records with hotels."""
    cell = F.expr(
        f"floor(position.lon * {GRID_CELLS_PER_DEGREE}) || ' ' || floor(position.lat * {GRID_CELLS_PER_DEGREE})"
    )
    attributes = {
        "title": _normalize_text("name"),
        "line": _normalize_text(street),
        # Street number and first word, which are unaffected by abbreviations such as "Avenue" to "AVE".
        "door": F.substring_index(_normalize_text(street), " ", 2),
        "number": F.substring_index(_normalize_text(street), " ", 1),
        "postal": postal_key(postal_code),
        "town": _normalize_text("city"),
        "spot": cell,
    }
    return F.struct(
        *(column.alias(name) for name, column in attributes.items()), "position"
    )


def _prepare_rate_records(rates: DataFrame, properties: DataFrame) -> DataFrame:
    labels = (
        get_keyed_properties(properties)
        .groupBy(*HOTEL_KEY)
        .agg(
            F.expr(
                "IF(min(hotel_id) = max(hotel_id), min(hotel_id), NULL) AS phone_hotel_id"
            )
        )
    )
    return (
        drop_missing(rates, RECORD_KEY)
        .select(*RECORD_KEY, "zip_code", "city", "lon", "lat")
        .distinct()
        .groupBy(*RECORD_KEY)
        .agg(
            F.min("zip_code").alias("zip_code"),
            F.min("city").alias("city"),
            F.min(_valid_coordinates()).alias("position"),
        )
        .join(labels, HOTEL_KEY, "left")
        .select(
            *RECORD_KEY,
            "phone_hotel_id",
            _build_match_attributes("street", "zip_code").alias("ours"),
        )
    )


def _prepare_catalog_hotels(properties: DataFrame) -> DataFrame:
    """Deduplicate hotels with identical blocking keys, keeping the smallest id and their count as ``lookalikes``."""
    return (
        drop_missing(properties, ["hotel_id", "chain_code"])
        .withColumn("position", _valid_coordinates())
        .select(
            "chain_code",
            "hotel_id",
            _build_match_attributes("address", "postal_code").alias("theirs"),
        )
        .groupBy(
            "chain_code", *(f"theirs.{name}" for name in DISCRIMINATIVE_ATTRIBUTES)
        )
        .agg(
            F.min(F.struct("hotel_id", "theirs")).alias("first"),
            F.count_distinct("hotel_id").alias("lookalikes"),
        )
        .select("chain_code", "first.*", "lookalikes")
    )


def _with_blocking_keys(df: DataFrame, side: str, carry: list[str]) -> DataFrame:
    """Explode to one row per hashed blocking key (``clue``) and its ``family``, skipping keys with a null field."""
    key_arrays = []
    for family, blocking_keys in BLOCKING_KEYS.items():
        for index, fields in enumerate(blocking_keys):
            values = [
                "word" if field == "word" else f"{side}.{field}" for field in fields
            ]
            key_sql = " || '|' || ".join([f"'{family}{index}'", "chain_code", *values])
            tokens = (
                f"array_distinct(split(coalesce({side}.title, ''), ' '))"
                if "word" in fields
                else "array('any')"
            )
            key_arrays.append(
                f"transform(array_remove({tokens}, ''), word -> struct('{family}' AS family, {key_sql} AS text))"
            )
    exploded = df.selectExpr(*carry, f"inline(concat({', '.join(key_arrays)}))").filter(
        "text IS NOT NULL"
    )
    return exploded.selectExpr(*carry, "family", "xxhash64(text) AS clue")


def _candidate_pairs(records: DataFrame, hotels: DataFrame) -> DataFrame:
    """Pair each record with every hotel in its smallest blocks of each family, with no cap on block size.

    The first and last hotel (by hash) of each of its other blocks are added as hard negative examples.
    """
    hotels = hotels.withColumn("entry", F.xxhash64("chain_code", "hotel_id", "theirs"))
    hotel_blocks = _with_blocking_keys(hotels, "theirs", ["entry"]).drop("family")
    entry_bounds = F.array(F.min("entry"), F.max("entry")).alias("ends")
    block_stats = materialize(
        hotel_blocks.groupBy("clue").agg(F.count("*").alias("crowd"), entry_bounds),
        "clues",
    )
    record_blocks = materialize(
        _with_blocking_keys(records, "ours", RECORD_KEY).join(block_stats, "clue"),
        "clues",
    )
    smallest_blocks = top_n_per_group(
        record_blocks, [*RECORD_KEY, "family"], ["crowd"], 1, "place", ties=True
    ).select(*RECORD_KEY, "clue")
    candidates = many_to_many_join(
        smallest_blocks, hotel_blocks, ["clue"], RECORD_KEY
    ).select(*RECORD_KEY, "entry")
    pairs = candidates.union(
        record_blocks.select(*RECORD_KEY, F.explode("ends"))
    ).distinct()
    return pairs.join(records, RECORD_KEY).join(hotels, ["chain_code", "entry"])


def _similarity_features() -> Column:
    """Build a pair's array of similarity features, each in [0, 1]. A null on either side scores 0."""
    tokens = "split(ours.title, ' '), split(theirs.title, ' ')"
    edit_similarity = "1 - levenshtein(ours.{0}, theirs.{0}) / greatest(length(ours.{0}), length(theirs.{0}))"
    distance = distance_km(
        "ours.position.lon",
        "ours.position.lat",
        "theirs.position.lon",
        "theirs.position.lat",
    )
    features = [
        F.expr(
            f"array_size(array_intersect({tokens})) / array_size(array_union({tokens}))"
        ),
        *(F.expr(edit_similarity.format(name)) for name in ("title", "line")),
        *(
            F.expr(f"double(ours.{name} = theirs.{name})")
            for name in ("title", "door", "number", "postal", "town")
        ),
        F.exp(-distance / SAME_BUILDING_KM),
    ]
    return F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))


def link_records(
    rates: DataFrame,
    properties: DataFrame,
    min_probability: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Return one row per rate record with its phone-matched hotel and the best match predicted without the phone.

    Records are scored out of fold and stay unmatched below ``min_probability``. The probability is split
    evenly among indistinguishable hotels, which lowers the ``score``.
    """
    records, hotels = run_concurrently(
        rates.sparkSession,
        lambda: materialize(_prepare_rate_records(rates, properties), "records"),
        lambda: materialize(_prepare_catalog_hotels(properties), "hotels"),
    )
    label = F.expr(
        "IF(lookalikes = 1, double(hotel_id = phone_hotel_id), NULL) AS label"
    )
    pairs = _candidate_pairs(records, hotels).select(
        *RECORD_KEY,
        "hotel_id",
        "lookalikes",
        _similarity_features().alias("agreement"),
        label,
    )
    examples = materialize(pairs, "pairs").withColumn(
        "features", array_to_vector("agreement")
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    matches = (
        predict_out_of_fold(
            classifier, examples, ["chain_code", "name", "street"], seed
        )
        .withColumn("likelihood", F.expr("1 / (1 + exp(-estimate))"))
        .filter(F.col("likelihood") >= min_probability)
        .selectExpr(
            "*",
            "round(likelihood / lookalikes, 6) AS score",
            "hotel_id AS predicted_hotel_id",
        )
    )
    best = first_row_per_group(
        matches,
        RECORD_KEY,
        [F.round("likelihood", 6).desc(), F.desc("agreement"), "hotel_id"],
    )
    return records.join(best, RECORD_KEY, "left").select(
        *RECORD_KEY, "phone_hotel_id", "predicted_hotel_id", "score"
    )


def link_agreement(links: DataFrame) -> DataFrame:
    """Return a single row with the count of phone-matched records and the fraction linked to the same hotel."""
    return drop_missing(links, ["phone_hotel_id"]).selectExpr(
        "count(*) AS labelled",
        "avg(int(predicted_hotel_id <=> phone_hotel_id)) AS agreement",
    )

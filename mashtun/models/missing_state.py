"""Predict a record's state from its city, postal code and coordinates using a decision list.

Each feature, such as a postal prefix or grid cell, yields a rule that predicts its most frequent state, and each
record uses its most reliable matching rule. The rules are applied with a join instead of being shipped to the
executors as a model, so they scale to any number of states and cities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    left,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from mashtun.fields import RUN_ORDER
from mashtun.functions.text import is_filled, parse_decimal_lenient
from mashtun.operators.coordinates import is_valid_coordinate
from mashtun.operators.dedup import keep_latest
from mashtun.operators.joins import join_null_safe

_INPUT_COLUMNS = ("country", "city", "postal_code", "longitude", "latitude")
_POSTAL_PREFIXES = (2, 3, 5)
_CELL_DEGREES = (1, 4)


def latest_with_split(records: DataFrame) -> DataFrame:
    """Return the latest record per id, valid or not, with a `split` that holds out 20% of those with a state."""
    latest = keep_latest(
        records.filter(is_filled("id")).select(
            "id", *RUN_ORDER, "state", *_INPUT_COLUMNS
        )
    )
    split = (
        when(~is_filled("state"), "missing")
        .when(col("seq") % 5 == 0, "test")
        .otherwise("train")
    )
    return latest.withColumn("split", split)


def predict_states(listings: DataFrame) -> DataFrame:
    """Return `id`, `split`, `state` and `predicted_state` for every listing. Reads the input several times."""
    features = _explode_features(listings)
    is_train = col("split") == "train"
    rules = _fit_rules(features.filter(is_train))
    best_predictions = (
        join_null_safe(features.select("id", "clue"), rules, ["clue"])
        .groupBy("id")
        .agg(F.max(struct("reliability", "guess"))["guess"].alias("guess"))
    )
    most_frequent_state = (
        _fit_rules(listings.filter(is_train).withColumn("clue", lit(0)))
        .select("guess")
        .scalar()
    )
    return listings.join(best_predictions, "id", "left").select(
        "id",
        "split",
        "state",
        coalesce("guess", most_frequent_state).alias("predicted_state"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the `test_rows` count and the test `accuracy`, ignoring case and surrounding spaces."""
    is_correct = _normalize("state") == _normalize("predicted_state")
    return predictions.filter(col("split") == "test").agg(
        count("*").alias("test_rows"),
        try_divide(count_if(is_correct), count("*")).alias("accuracy"),
    )


def _fit_rules(examples: DataFrame) -> DataFrame:
    """Return each feature's most frequent state (`guess`) and its share (`reliability`), discounted for low support."""
    counts = examples.groupBy("clue", "state").count()
    return counts.groupBy("clue").agg(
        F.max(struct("count", "state"))["state"].alias("guess"),
        (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
    )


def _explode_features(listings: DataFrame) -> DataFrame:
    """Return one row per listing and hashed feature (`clue`). A hash collision would only merge two rules."""
    country, city, postal_code, lon, lat = map(col, _INPUT_COLUMNS)
    normalized = listings.withColumns(
        {
            "country": coalesce(_normalize("country"), lit("")),
            "city": _normalize("city"),
            "postal_code": regexp_replace("postal_code", "[^0-9]", ""),
            "longitude": parse_decimal_lenient("longitude"),
            "latitude": parse_decimal_lenient("latitude"),
        }
    )
    has_coordinates = is_valid_coordinate(lon, lat)

    def hash_feature(kind: str, is_present: Column, *parts: Column) -> Column:
        return when(is_present, xxhash64(lit(kind), *parts))

    features = array(
        hash_feature("country", country != "", country),
        hash_feature("city", city != "", country, city),
        *(
            hash_feature(
                f"postal {size}",
                postal_code != "",
                country,
                left(postal_code, lit(size)),
            )
            for size in _POSTAL_PREFIXES
        ),
        *(
            hash_feature(
                f"cell {size}", has_coordinates, floor(lon / size), floor(lat / size)
            )
            for size in _CELL_DEGREES
        ),
    )
    return normalized.select(
        "id", "split", "state", explode(features).alias("clue")
    ).filter(col("clue").isNotNull())


def _normalize(col_name: str) -> Column:
    return lower(trim(col_name))

"""Predict whether two listings are the same venue, using logistic regression trained on manually labeled pairs.

Each pair is represented by a few comparisons, each with a few discrete levels. Regardless of the number of pairs,
training uses a bounded table of comparison patterns and their counts, which also makes it deterministic.
"""

from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    count_if,
    exp,
    get,
    hypot,
    levenshtein,
    lit,
    lower,
    pmod,
    regexp_replace,
    size,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from mashtun.fields import RUN_ORDER, SOURCE_FIELDS
from mashtun.functions.evaluation import evaluate_once
from mashtun.functions.text import (
    parse_decimal_lenient,
    null_if_empty,
    phone_key,
    site_key,
    words,
)
from mashtun.operators.dedup import keep_latest
from mashtun.operators.joins import join_null_safe

_EXACT_MATCH_FIELDS = ("street", "phone", "site", "city", "postal_code", "brewery_type")

# Upper bounds for the levels of each fuzzy comparison. Two more levels cover larger values and nulls.
_LEVEL_THRESHOLDS = {
    "name_edits": (0, 2, 5),
    "name_difference": (0.25, 0.5, 0.75),
    "degrees": (0.001, 0.005, 0.5),
}

_LEVEL_COUNTS = {
    **dict.fromkeys(_EXACT_MATCH_FIELDS, 3),
    **{name: len(thresholds) + 2 for name, thresholds in _LEVEL_THRESHOLDS.items()},
}
_REGULARISATION = 0.01


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each pair with its `split` and comparison levels, computed from the latest record for each id."""
    latest = keep_latest(
        records.filter(col("id").isNotNull()).select(*SOURCE_FIELDS, *RUN_ORDER)
    )
    # Look up both sides in a single join so the listings are shuffled only once.
    sides = pairs.unpivot(
        ["pair_id", "same_venue"], ["left_id", "right_id"], "side", "id"
    )
    profiles = join_null_safe(sides, latest, ["id"], "left").select(
        "pair_id",
        "same_venue",
        "side",
        when(col("seq").isNotNull(), _normalized_fields()).alias("profile"),
    )
    pairs = profiles.groupBy("pair_id", "same_venue").agg(
        *(
            F.max(when(col("side") == f"{side}_id", col("profile"))).alias(side)
            for side in ("left", "right")
        )
    )
    split = (
        when(col("left").isNull() | col("right").isNull(), "unknown_id")
        .when(col("same_venue").isNull(), "undecided")
        .when(col("pair_id") % 5 == 0, "test")
        .otherwise("train")
    )
    levels = _comparison_levels(col("left"), col("right"))
    return pairs.withColumns({"split": split, **levels}).select(
        "pair_id", "split", "same_venue", *_LEVEL_COUNTS
    )


def score_pairs(comparisons: DataFrame) -> DataFrame:
    """Return `pair_id`, `split`, `same_venue` and a match `score` from 0 to 1, or null if either id is unknown."""
    intercept, weights = _fit(comparisons.filter(col("split") == "train"))
    log_odds = sum(
        (get(lit(weights[name]), col(name)) for name in _LEVEL_COUNTS), lit(intercept)
    )
    score = when(col("split") != "unknown_id", 1 / (1 + exp(-log_odds)))
    return comparisons.select("pair_id", "split", "same_venue", score.alias("score"))


def area_under_curve(scored_pairs: DataFrame) -> DataFrame:
    """Return one row with the `test_pairs` count and the ROC `auc`, counting tied scores as half."""
    by_score = (
        scored_pairs.filter(col("split") == "test")
        .groupBy("score")
        .agg(
            count_if("same_venue").cast("double").alias("true"),
            count_if(~col("same_venue")).alias("false"),
        )
    )
    # The unpartitioned window is safe because it holds at most one row per comparison pattern.
    negatives_below = F.sum("false").over(Window.orderBy("score")) - col("false") / 2
    return by_score.withColumn("outscored", negatives_below).agg(
        F.sum(col("true") + col("false")).cast("long").alias("test_pairs"),
        try_divide(
            F.sum(col("true") * col("outscored")), F.sum("true") * F.sum("false")
        ).alias("auc"),
    )


def _fit(train: DataFrame) -> tuple[float, dict[str, list[float]]]:
    """Fit the model and return its intercept and the per-level weights for each comparison."""
    if train.select("same_venue").distinct().count() < 2:
        return 0.0, {
            name: [0.0] * num_levels for name, num_levels in _LEVEL_COUNTS.items()
        }
    one_hot = [
        (col(name) == level).cast("double")
        for name in _LEVEL_COUNTS
        for level in range(_LEVEL_COUNTS[name])
    ]
    # There are under 200,000 possible patterns. Sorting them in one partition makes the summation order deterministic.
    patterns = (
        train.groupBy("same_venue", *_LEVEL_COUNTS)
        .count()
        .repartition(1)
        .sortWithinPartitions("same_venue", *_LEVEL_COUNTS)
        .withColumns(
            {
                "label": col("same_venue").cast("double"),
                "features": array_to_vector(array(*one_hot)),
            }
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, tol=1e-4
    ).fit(patterns)
    coefficients = iter(model.coefficients.toArray().tolist())
    return model.intercept, {
        name: list(islice(coefficients, num_levels))
        for name, num_levels in _LEVEL_COUNTS.items()
    }


def _normalized_fields() -> Column:
    """Return a struct of listing fields normalized for comparison."""
    lon = parse_decimal_lenient("longitude")
    lat = parse_decimal_lenient("latitude")
    has_coordinates = (lon != 0) | (lat != 0)
    # Drop the last word of the address so that suffix variants such as "Road" and "Rd" match.
    street = regexp_replace(lower(trim("street")), r" +\S+\z", "")
    return struct(
        null_if_empty(lower(trim("name"))).alias("name"),
        array_distinct(words("name")).alias("words"),
        null_if_empty(street).alias("street"),
        when(phone_key().rlike("[1-9]"), phone_key()).alias("phone"),
        regexp_replace(site_key(), r"\A(?:https?://)?(?:www\.)?|/\z", "").alias("site"),
        null_if_empty(lower(trim("city"))).alias("city"),
        null_if_empty(substring_index(trim("postal_code"), "-", 1)).alias(
            "postal_code"
        ),
        null_if_empty(lower(trim("brewery_type"))).alias("brewery_type"),
        when(has_coordinates, lon).alias("lon"),
        when(has_coordinates, lat).alias("lat"),
    )


def _comparison_levels(left: Column, right: Column) -> dict[str, Column]:
    """Return the level index for each comparison. All comparisons are symmetric."""
    max_edits = _LEVEL_THRESHOLDS["name_edits"][-1]
    # With a threshold, levenshtein runs in linear time and returns -1 when the distance exceeds it.
    edit_distance = levenshtein(left["name"], right["name"], max_edits)
    intersection_size, union_size = (
        size(set_op(left["words"], right["words"]))
        for set_op in (array_intersect, array_union)
    )
    distances = {
        "name_edits": pmod(edit_distance, lit(max_edits + 2)),
        "name_difference": 1 - try_divide(intersection_size, union_size),
        "degrees": hypot(left["lon"] - right["lon"], left["lat"] - right["lat"]),
    }

    def bucketize(distance: Column, thresholds: tuple) -> Column:
        level = evaluate_once(
            distance,
            lambda value: sum(
                (value > threshold).cast("int") for threshold in thresholds
            ),
        )
        return coalesce(level, lit(len(thresholds) + 1))

    exact_levels = {
        name: coalesce((left[name] != right[name]).cast("int"), lit(2))
        for name in _EXACT_MATCH_FIELDS
    }
    return exact_levels | {
        name: bucketize(distances[name], thresholds)
        for name, thresholds in _LEVEL_THRESHOLDS.items()
    }

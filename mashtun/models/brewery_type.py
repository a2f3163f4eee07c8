"""Predict a brewery's type with naive Bayes, based on its name and which optional fields are populated.

The model is a table of counts per feature and type, applied with a join, so it scales to any number of words and types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    min_by,
    sha2,
    sort_array,
    struct,
    trim,
    try_divide,
    try_element_at,
    when,
)

from mashtun.functions.text import is_filled, null_if_empty, words
from mashtun.operators.joins import join_null_safe

# Minimum document frequency. Rarer words identify individual breweries rather than types.
MIN_NAMES_PER_WORD = 3

SMOOTHING = 0.5

# Every listing has this feature, so its counts are the class sizes. It cannot collide with a word.
_PRIOR_FEATURE = "listing="
_OPTIONAL_FIELDS = ("street", "phone", "website_url", "longitude")


def extract_features(silver: DataFrame) -> DataFrame:
    """Return each `id` with its features (`clues`), normalized type (`label`) and a `split` holding out 3/16 of ids."""
    label = null_if_empty(lower(trim("brewery_type")))
    is_test = sha2("id", 256).rlike("^[012]")
    split = when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    return silver.select(
        "id",
        split.alias("split"),
        label.alias("label"),
        _feature_array().alias("clues"),
    )


def predict_types(listings: DataFrame) -> DataFrame:
    """Replace each listing's features with a `predicted_type` and `confidence`. Reads the input three times."""
    features = listings.select("id", explode("clues").alias("clue"))
    weights = _fit_weights(listings.filter(col("split") == "train"))
    matched = join_null_safe(
        features,
        weights.groupBy("clue").agg(collect_list("weight").alias("weights")),
        ["clue"],
    )
    # Each in-vocabulary feature adds the type's `unseen` log probability, plus `lift` if it occurred with that type.
    by_listing = matched.groupBy("id").agg(
        count("*").alias("known_clues"), collect_list("weights").alias("weights")
    )
    by_type = (
        by_listing.select("id", "known_clues", inline(flatten("weights")))
        .groupBy("id", "known_clues", "type")
        .agg(F.sum("lift").alias("lift"), F.max("unseen").alias("unseen"))
    )
    score = F.round(col("lift") + (col("known_clues") - 1) * col("unseen"), 9)
    scores = sort_array(collect_list(struct(score.alias("score"), "type")), asc=False)
    ranked = by_type.groupBy("id").agg(scores.alias("scores"))
    best = get("scores", 0)
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + exp(x["score"] - best["score"])
    )
    return listings.join(ranked, "id", "left").select(
        "id",
        "split",
        "label",
        best["type"].alias("predicted_type"),
        (1 / softmax_denominator).alias("confidence"),
    )


def _fit_weights(train: DataFrame) -> DataFrame:
    """Fit a `weight` struct of `type` and log probabilities per feature and type. `_PRIOR_FEATURE` holds the prior."""
    examples = train.select(explode("clues").alias("clue"), col("label").alias("type"))
    counts = examples.groupBy("clue", "type").count()
    is_prior = col("clue") == _PRIOR_FEATURE
    vocab = (
        counts.groupBy("clue")
        .agg(F.sum("count").alias("names"))
        .filter(col("names") >= MIN_NAMES_PER_WORD)
    )
    vocab_counts = join_null_safe(counts, vocab, ["clue"], "left").filter(
        is_prior | col("names").isNotNull()
    )
    vocab_size = vocab.agg(greatest(count("*"), lit(1))).scalar()
    totals = vocab_counts.groupBy("type").agg(F.sum("count").alias("total"))
    lift = when(is_prior, log("count")).otherwise(log1p(col("count") / SMOOTHING))
    unseen_log_prob = log(SMOOTHING / (col("total") + SMOOTHING * vocab_size))
    weight = struct("type", lift.alias("lift"), unseen_log_prob.alias("unseen"))
    return join_null_safe(vocab_counts, totals, ["type"]).select(
        "clue", weight.alias("weight")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the `test_rows` count, the test `accuracy` and the majority-class `baseline`."""
    is_test = col("split") == "test"
    by_label = predictions.groupBy("label").agg(
        count_if(col("split") == "train").alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        count_if(is_test & (col("predicted_type") == col("label"))).alias("right"),
    )
    majority_test_rows = min_by("test_rows", struct(-col("train_rows"), "label"))
    return by_label.agg(
        F.sum("test_rows").alias("test_rows"),
        try_divide(F.sum("right"), F.sum("test_rows")).alias("accuracy"),
        try_divide(majority_test_rows, F.sum("test_rows")).alias("baseline"),
    )


def _feature_array() -> Column:
    """Build features from the name's distinct words, its tagged last word and which optional fields are populated."""
    name_words = words("name")
    presence_flags = concat(
        lit("details="),
        *(is_filled(field).cast("string") for field in _OPTIONAL_FIELDS)
    )
    last_word = concat(lit("last="), try_element_at(name_words, lit(-1)))
    return array_compact(
        array_union(name_words, array(last_word, lit(_PRIOR_FEATURE), presence_flags))
    )

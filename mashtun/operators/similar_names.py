"""Similarity self-join of listings in the same city by name edit distance, without an all-pairs comparison.

If a name is split into `max_edits` + 1 segments, any name within that edit distance contains one of the segments
unchanged, at nearly the same offset (Li et al., Pass-Join, VLDB 2011). Names are therefore bucketed by segment.
Common segments such as " brewing company" produce skewed buckets. In those, the shared text is removed and the
remainder is split again, repeatedly, until one side of every bucket is small. There are no false negatives.

Each name appears on both sides of the join: as the `shorter` name of a pair, which is segmented, and as the longer
name, which is probed for those segments. `surplus` is the length difference and is part of the bucket key.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from mashtun.fields import LOCATION_FIELDS
from mashtun.functions.numbers import ceil_div
from mashtun.functions.text import common_prefix_length, normalize_text
from mashtun.operators.joins import join_null_safe, union_by_name
from mashtun.sources.scratch import Scratch

MAX_EDITS = 2

# A bucket is split further while both of its sides have more names than this.
BUCKET_SPLIT_THRESHOLD = 32

# The final joins are salted into tiles of at most roughly this many rows per side.
TILE_SIZE = 1000

_CITY_KEY = (*LOCATION_FIELDS, "city")


def similar_name_pairs(
    silver: DataFrame,
    max_edits: int = MAX_EDITS,
    crowded: int = BUCKET_SPLIT_THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each matching pair as `left_id` < `right_id`, with the edit `distance` between the normalized names."""
    spark = silver.sparkSession
    with Scratch(spark, "names") as scratch:
        listings = scratch.stage(
            silver.select(
                "id",
                struct(*_CITY_KEY).alias("city"),
                normalize_text("name").alias("name"),
            )
        )
        # Deduplicate names per city so each is matched only once. The minimum listing id identifies the name.
        names = scratch.stage(
            listings.groupBy("city", "name").agg(
                F.min("id").alias("name_id"), F.count("*").alias("listings")
            )
        )
        name_pairs = _similar_name_pairs(
            _build_candidate_buckets(names, max_edits, crowded, scratch),
            max_edits,
            tile,
        )
        return Scratch(spark, "pairs").stage(
            _listing_pairs(name_pairs, names, listings, tile)
        )


def _build_candidate_buckets(
    names: DataFrame, max_edits: int, crowded: int, scratch: Scratch
) -> DataFrame:
    """Bucket names so that every similar pair shares a bucket, and attach each bucket's size per side."""
    roles = array(
        *(
            struct(lit(is_shorter).alias("shorter"), lit(length_diff).alias("surplus"))
            for is_shorter, length_diff in product((True, False), range(max_edits + 1))
        )
    )
    entries = names.select("name_id", struct(*names.columns).alias("entry"))
    members = entries.select("entry", col("entry.name").alias("rest"), inline(roles))
    members = _split_by_segment(
        members.withColumn(
            "bucket", xxhash64("entry.city", "surplus", _shorter_length())
        ),
        max_edits,
    )
    # Most initial buckets contain a single name, so prune those before joining the name text back in.
    segments = members.select(
        "entry.name_id", "shorter", "surplus", "bucket", "start", "end"
    )
    candidates = join_null_safe(
        join_null_safe(segments, _bucket_sizes(members), ["bucket"]),
        entries,
        ["name_id"],
    ).drop("name_id")
    with_sizes = _remove_segment(candidates.withColumn("rest", col("entry.name")))

    final_buckets = []
    while True:
        needs_split = (least("shorter_names", "longer_names") > crowded) & (
            _shorter_length() > max_edits
        )
        flagged = with_sizes.withColumn("crowded", needs_split)
        flagged, metrics = scratch.stage_and_measure(
            flagged, count_if("crowded").alias("crowded")
        )
        final_buckets.append(flagged.filter(~col("crowded")))
        if metrics["crowded"] == 0:
            return union_by_name(*final_buckets)
        members = _remove_segment(
            _split_by_segment(
                _strip_common_affixes(flagged.filter("crowded")), max_edits
            )
        ).distinct()
        with_sizes = join_null_safe(members, _bucket_sizes(members), ["bucket"])


def _shorter_length() -> Column:
    """Return the length of `rest` on the shorter side of a member's bucket."""
    return F.length("rest") - when(col("shorter"), 0).otherwise(col("surplus"))


def _bucket_sizes(members: DataFrame) -> DataFrame:
    """Count the names on each side of the buckets that can yield a pair of distinct names."""
    name_hash = xxhash64("entry.name_id")
    return (
        members.groupBy("bucket")
        .agg(
            count_if("shorter").alias("shorter_names"),
            count_if(~col("shorter")).alias("longer_names"),
            (F.min(name_hash) != F.max(name_hash)).alias("several"),
        )
        .filter(col("several") & (least("shorter_names", "longer_names") > 0))
        .drop("several")
    )


def _split_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Explode each member into one bucket per candidate segment, which spans `start` to `end` of `rest`."""
    num_segments = max_edits + 1
    shifts = range(-max_edits, max_edits + 1)
    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    segment_shifts = array(
        *(
            struct(lit(segment).alias("piece"), lit(shift).alias("shift"))
            for segment, shift in product(range(num_segments), shifts)
            if abs(shift) <= segment
        )
    )
    segment = col("piece")
    shift = col("shift")
    length = _shorter_length()
    is_valid_shift = when(col("shorter"), shift == 0).otherwise(
        F.abs(col("surplus") - shift) <= max_edits - segment
    )
    start, end = (
        (length * boundary / num_segments).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    return (
        members.select(
            "entry", "shorter", "surplus", "bucket", "rest", inline(segment_shifts)
        )
        .filter(
            is_valid_shift & (length >= 0) & (start >= 0) & (end <= F.length("rest"))
        )
        .select(
            "entry",
            "shorter",
            "surplus",
            xxhash64("bucket", segment, substr("rest", start + 1, end - start)).alias(
                "bucket"
            ),
            "rest",
            start.alias("start"),
            end.alias("end"),
        )
    )


def _remove_segment(members: DataFrame) -> DataFrame:
    remainder = concat(F.left("rest", "start"), substr("rest", col("end") + 1))
    return members.withColumn("rest", remainder).drop("start", "end")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`. They do not affect distances and waste segments."""
    remainder = col("rest")
    reversed_remainder = reverse("rest")
    affix_lengths = members.groupBy("bucket").agg(
        common_prefix_length(F.min(remainder), F.max(remainder)).alias("prefix"),
        common_prefix_length(
            F.min(reversed_remainder), F.max(reversed_remainder)
        ).alias("suffix"),
    )
    suffix_length = least("suffix", _shorter_length() - col("prefix"))
    stripped = substr(
        remainder,
        col("prefix") + 1,
        F.length(remainder) - col("prefix") - suffix_length,
    )
    return join_null_safe(members, affix_lengths, ["bucket"]).withColumn(
        "rest", stripped
    )


def _similar_name_pairs(members: DataFrame, max_edits: int, tile: int) -> DataFrame:
    """Return the distinct pairs of different names that share a bucket and are within `max_edits` edits."""
    tile_rows = ceil_div(col("shorter_names"), tile)
    tile_columns = ceil_div(col("longer_names"), tile)
    salt = xxhash64("entry.name_id")
    shorter = members.filter("shorter").select(
        "bucket",
        col("entry").alias("one"),
        pmod(salt, tile_rows).alias("row"),
        _explode_range(tile_columns).alias("column"),
    )
    longer = members.filter(~col("shorter")).select(
        "bucket",
        col("entry").alias("other"),
        _explode_range(tile_rows).alias("row"),
        pmod(salt, tile_columns).alias("column"),
    )
    left, right = col("one"), col("other")
    # Names of equal length match in both directions, so keep only one.
    is_ordered = (F.length(left["name"]) < F.length(right["name"])) | (
        left["name_id"] < right["name_id"]
    )
    distance = when(
        is_ordered & (left["city"] == right["city"]),
        levenshtein(left["name"], right["name"], max_edits),
    )
    return (
        shorter.join(longer, ["bucket", "row", "column"])
        .filter(distance > 0)
        .select(
            _name_listings_struct("one").alias("one"),
            _name_listings_struct("other").alias("other"),
            distance.alias("distance"),
        )
        .distinct()
    )


def _listing_pairs(
    name_pairs: DataFrame, names: DataFrame, listings: DataFrame, tile: int
) -> DataFrame:
    """Expand similar name pairs, and names shared by multiple listings, into listing pairs."""
    duplicate_names = names.filter(col("listings") > 1).select(
        struct("name_id", "listings").alias("one")
    )
    pairs = name_pairs.unionByName(
        duplicate_names.withColumns({"other": col("one"), "distance": lit(0)})
    )
    # Salt each name's listings into blocks to spread the pairs of a very common name across many tasks.
    salted_listings = join_null_safe(listings, names, ["city", "name"]).select(
        "id",
        "name_id",
        pmod(xxhash64("id"), ceil_div(col("listings"), tile)).alias("block"),
    )
    for side in ("one", "other"):
        salted_pairs = pairs.select(
            "*",
            f"{side}.name_id",
            _explode_range(ceil_div(col(f"{side}.listings"), tile)).alias("block"),
        )
        pairs = salted_pairs.join(
            salted_listings.withColumnRenamed("id", f"{side}_id"), ["name_id", "block"]
        ).drop("name_id", "block")
    return pairs.filter(
        (col("distance") > 0) | (col("one_id") < col("other_id"))
    ).select(
        least("one_id", "other_id").alias("left_id"),
        greatest("one_id", "other_id").alias("right_id"),
        "distance",
    )


def _name_listings_struct(side: str) -> Column:
    return struct(f"{side}.name_id", f"{side}.listings")


def _explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    return explode(sequence(lit(0).cast("long"), count - 1))

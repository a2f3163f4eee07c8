"""Tests comparing fuzzy name matching and connected components with brute-force results."""

import random
import unicodedata
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from mashtun.operators.components import connected_components
from mashtun.operators.similar_names import similar_name_pairs
from mashtun.queries import inputs, matching
from tests.support import to_multiset, collect_dicts, listing, table


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def brute_force_pairs(listings: list[dict], max_edits: int = 2) -> list[tuple]:
    listings_by_city = defaultdict(list)
    for row in listings:
        name = unicodedata.normalize("NFC", row["name"].strip(" ").lower())
        listings_by_city[row["country"], row["state"], row["city"]].append(
            (row["id"], name)
        )
    pairs = (
        pair
        for city_listings in listings_by_city.values()
        for pair in combinations(sorted(city_listings), 2)
    )
    candidate_pairs = (
        (left, right)
        for left, right in pairs
        if abs(len(left[1]) - len(right[1])) <= max_edits
    )
    scored_pairs = (
        (left[0], right[0], edit_distance(left[1], right[1]))
        for left, right in candidate_pairs
    )
    return [pair for pair in scored_pairs if pair[2] <= max_edits]


def mutate_name(rng: random.Random, name: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randrange(2) :]
        )
    return name


def test_name_pairs_match_brute_force_on_input_tables(spark, data_dir):
    expected = brute_force_pairs(collect_dicts(inputs.silver_stored(spark, data_dir)))
    assert to_multiset(matching.similar_name_pairs(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_name_pairs_match_brute_force_when_buckets_are_split_and_tiled(
    spark, max_edits
):
    rng = random.Random(max_edits)
    base_names = [
        "",
        "ab",
        "aaaaaaaa",
        "abababababab",
        "Old 🍺 Brewing Co",
        "U\u0308ber Brewing Co",
        "the brewery at ",
    ]
    names = [mutate_name(rng, rng.choice(base_names), "abÜ 🍺") for _ in range(350)]
    listings = [
        listing(f"{i}", name=name, city=rng.choice(["A", "A", "a"]))
        for i, name in enumerate(names)
    ]
    pairs_df = similar_name_pairs(
        table(spark, "silver_stored", listings), max_edits, crowded=2, tile=5
    )
    assert to_multiset(pairs_df) == to_multiset(brute_force_pairs(listings, max_edits))


def test_long_names_are_compared_without_truncation(spark):
    prefix = "brewery " * 400
    suffix = " and tap" * 400
    infixes = {
        f"{first}{second}": f"{first * 3}{second * 3}"
        for first in "abcdefg"
        for second in "abcdefg"
    }
    listings = [
        listing(key, name=prefix + infix + suffix) for key, infix in infixes.items()
    ]
    listings += [
        listing("x", name=f"{prefix}aaabbb{suffix}s"),
        listing("y", name=f"{prefix}aaabbb{suffix}sss"),
    ]
    pairs_df = similar_name_pairs(table(spark, "silver_stored", listings), crowded=4)
    assert to_multiset(pairs_df) == to_multiset([("ab", "x", 1), ("x", "y", 2)])


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1500), 500)
    edges = [
        *pairwise(range(501)),
        *pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2000, 2300)),
    ]
    edges += [rng.sample(range(3000, 3400), 2) for _ in range(250)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(connected_components(edges_df, scratch)) == to_multiset(expected)

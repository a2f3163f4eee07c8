"""Build a trie of conversation prefixes and compute the tokens saved by caching each shared prefix.

Subtree sums use the Euler tour technique (Tarjan and Vishkin, 1985). Each node has an entry arc and an exit arc,
and the arcs form a singly linked list. After list ranking, a subtree is the range between a node's two arcs, and
its sums are differences of prefix sums. No step depends on the depth of the trie.

Texts are read once and never shuffled. A prefix is keyed by its depth and a 128-bit hash: the XOR of the SHA-256
digests of its turns, each hashed together with its position.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    get,
    inline,
    lead,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from mashtun.llm.list_ranking import CHUNK_ROWS, exclusive_prefix_sums
from mashtun.operators.joins import join_null_safe, union_by_name
from mashtun.sources.scratch import Scratch

# To limit skew, turns are sorted in blocks of this many turn numbers, and a node's children in this many groups.
BLOCK_TURNS = 1 << 12
SIBLING_GROUPS = 1 << 10

_HASH_HALVES = ("high", "low")
_NODE_KEY = ["conv_id", "depth"]


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by `depth` and `conv_id`, the smallest conversation ID with that prefix.

    `nodes` also has `parent_conv_id`, `n_convs`, `n_children` and the Euler tour positions `entered_at` and `left_at`,
    which enclose the node's descendants. Two columns aggregate over the subtree, including the node itself: `n_leaves`
    counts the leaves, and `saved_tokens` sums the size of each node's last turn multiplied by `n_convs - 1`.

    `endings` maps each conversation (`member`) to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size_fn: Callable[[Column], Column] = length,
    chunk_rows: int = CHUNK_ROWS,
) -> PrefixTrie:
    """Build the prefix trie of `turns` (conv_id, turn, role, text), comparing turns by role and text.

    `size_fn` returns a text's token count and defaults to its length in code points. Each `conv_id` in `conversations`
    is included even if it has no turns, in which case it ends at the root. A null role or text is treated as empty,
    and texts may have any length. Turns are ordered by the integer `turn`, nulls first, with ties broken by content
    hash. Duplicate rows count as separate turns. Rows with a null `conv_id` and all other columns are ignored. With no
    conversations, the trie is empty and has no root.
    """
    output_dir = Scratch(turns.sparkSession, "prefix-trie")
    with Scratch(turns.sparkSession, "euler-tour") as scratch:
        prefix_rows = scratch.stage(
            _build_prefix_rows(
                scratch.stage(_hash_turns(turns, size_fn)), conversations, scratch
            )
        )
        nodes = scratch.stage(
            _with_children(
                scratch.stage(_with_next_sibling(_distinct_prefixes(prefix_rows)))
            )
        )
        tour = exclusive_prefix_sums(
            _build_euler_tour(nodes),
            ["position", "leaves", "saved"],
            col("conv_id"),
            scratch,
            chunk_rows,
        )
        node_stats = _with_parent(nodes).join(_aggregate_subtrees(tour), _NODE_KEY)
        return PrefixTrie(
            output_dir.stage(node_stats),
            output_dir.stage(_find_terminal_nodes(prefix_rows, nodes)),
        )


def number_turns(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add `depth`, each turn's 1-based position in its conversation by `turn` (nulls first), then `tiebreakers`."""
    numbered = _with_running_aggregates(
        turns, ["turn", *tiebreakers], {"depth": count("*")}, F.sum
    )
    return numbered.withColumn("depth", col("depth") + col("earlier_depth")).drop(
        "earlier_depth"
    )


def _with_running_aggregates(
    turns: DataFrame,
    order_by: Sequence[str],
    aggregates: dict[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add each running aggregate within a turn's block, and `earlier_<name>` over preceding blocks (0 if none).

    This spreads the sort of a very long conversation across tasks. The cross-block window reads one row per block.
    """
    block = coalesce(floor(col("turn") / BLOCK_TURNS), lit(-(1 << 63)))
    with_block = turns.withColumn("block", block)
    block_key = ["conv_id", "block"]
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        f"earlier_{name}": combine(name).over(preceding_window) for name in aggregates
    }
    block_totals = with_block.groupBy(*block_key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    offsets = (
        block_totals.withColumns(offset_cols).select(*block_key, *offset_cols).dropna()
    )
    running_totals = with_block.withColumns(
        {name: expr.over(running_window) for name, expr in aggregates.items()}
    )
    return (
        running_totals.join(offsets, block_key, "left")
        .fillna(0, list(offset_cols))
        .drop("block")
    )


def _hash_turns(turns: DataFrame, size_fn: Callable[[Column], Column]) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    content_hash = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    valid_turns = turns.filter(col("conv_id").isNotNull())
    return valid_turns.select(
        "conv_id",
        "turn",
        content_hash.alias("content"),
        size_fn(text).cast("long").alias("size"),
    )


def _build_prefix_rows(
    turns: DataFrame, conversations: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Return one row per conversation and depth (from 0) with the `prefix`, its `parent` and the last turn's `size`."""
    digest = sha2(concat("content", col("depth").cast("string").cast("binary")), 256)
    halves = {
        half: conv(substring(digest, 16 * i + 1, 16), 16, -10).cast("long")
        for i, half in enumerate(_HASH_HALVES)
    }
    turn_hash = struct(*(value.alias(half) for half, value in halves.items()))
    numbered = scratch.stage(
        number_turns(turns, ["content"]).withColumn("own", turn_hash).drop("content")
    )
    running_hashes = _with_running_aggregates(
        numbered,
        ["depth"],
        {half: bit_xor(col("own")[half]) for half in _HASH_HALVES},
        bit_xor,
    )
    prefix_hash = {
        half: col(half).bitwiseXOR(col(f"earlier_{half}")) for half in _HASH_HALVES
    }
    parent_hash = {
        half: value.bitwiseXOR(col("own")[half]) for half, value in prefix_hash.items()
    }
    conv_ids = union_by_name(
        *(df.select("conv_id") for df in (turns, conversations) if df is not None)
    )
    zero = lit(0).cast("long")
    return union_by_name(
        running_hashes.select(
            "conv_id",
            _prefix_key(col("depth"), prefix_hash).alias("prefix"),
            _prefix_key(col("depth") - 1, parent_hash).alias("parent"),
            "size",
        ),
        conv_ids.dropna()
        .distinct()
        .withColumns(
            {
                "prefix": _prefix_key(zero, dict.fromkeys(_HASH_HALVES, zero)),
                "size": zero,
            }
        ),
    )


def _prefix_key(depth: Column, halves: dict[str, Column]) -> Column:
    return struct(
        depth.alias("depth"), *(value.alias(half) for half, value in halves.items())
    )


def _distinct_prefixes(prefix_rows: DataFrame) -> DataFrame:
    aggregates = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    return (
        prefix_rows.groupBy("prefix", "parent", "size")
        .agg(*aggregates)
        .withColumn("depth", col("prefix.depth"))
    )


def _with_next_sibling(nodes: DataFrame) -> DataFrame:
    """Link siblings within a hash bucket (`group`) to limit skew, as the root may have one child per conversation."""
    bucketed = nodes.withColumn("group", pmod(xxhash64("conv_id"), lit(SIBLING_GROUPS)))
    sibling_window = Window.partitionBy("parent", "group").orderBy("conv_id")
    return bucketed.withColumn("sibling", lead("conv_id").over(sibling_window))


def _with_children(nodes: DataFrame) -> DataFrame:
    """Add `n_children` and `groups`, a sorted array with the `first` and `last` child of each sibling group."""
    bounds = F.min("conv_id").alias("first"), F.max("conv_id").alias("last")
    groups = (
        nodes.filter(col("depth") > 0)
        .groupBy("parent", "group")
        .agg(*bounds, count("*").alias("children"))
    )
    children_by_parent = groups.groupBy(col("parent").alias("prefix")).agg(
        F.sum("children").alias("n_children"),
        sort_array(collect_list(struct("group", "first", "last"))).alias("groups"),
    )
    return nodes.join(children_by_parent, "prefix", "left").fillna(0, ["n_children"])


def _with_parent(nodes: DataFrame) -> DataFrame:
    child_group = explode("groups.group").alias("group")
    parents = nodes.select(
        col("prefix").alias("parent"),
        child_group,
        col("conv_id").alias("parent_conv_id"),
    )
    return nodes.join(parents, ["parent", "group"], "left").select(
        *_NODE_KEY, "parent_conv_id", "n_convs", "n_children"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list of arcs. A node's weights are stored on its entry arc."""
    node_conv_id = col("conv_id")
    depth = col("depth")
    groups = col("groups")
    is_leaf = col("n_children") == 0

    def arc_id(conv_id: Column, level: Column, is_entry: bool) -> Column:
        return concat(
            level.cast("string"), lit(">" if is_entry else "<"), conv_id.cast("string")
        )

    def build_arc(
        conv_id: Column, level: Column, is_entry: bool, successor: Column
    ) -> Column:
        saved_tokens = (col("n_convs") - 1) * col("size")
        return struct(
            arc_id(conv_id, level, is_entry).alias("id"),
            successor.alias("next"),
            conv_id.alias("conv_id"),
            level.alias("depth"),
            lit(is_entry).alias("enters"),
            lit(1).cast("long").alias("position"),
            (is_leaf if is_entry else lit(0)).cast("long").alias("leaves"),
            (saved_tokens if is_entry else lit(0)).cast("long").alias("saved"),
        )

    def group_entry_or_node_exit(i: Column | int) -> Column:
        return coalesce(
            arc_id(get(groups, i)["first"], depth + 1, True),
            arc_id(node_conv_id, depth, False),
        )

    entry_arc = build_arc(node_conv_id, depth, True, group_entry_or_node_exit(0))
    emits_exit_arc = col("sibling").isNotNull() | (depth == 0)
    exit_arc = when(
        emits_exit_arc,
        build_arc(node_conv_id, depth, False, arc_id(col("sibling"), depth, True)),
    )
    # The successor of a group's last child is only available on the parent row, so it emits that child's exit arc.
    group_exit_arcs = transform(
        groups,
        lambda group, i: build_arc(
            group["last"], depth + 1, False, group_entry_or_node_exit(i + 1)
        ),
    )
    arcs = concat(
        array_compact(array(entry_arc, exit_arc)), coalesce(group_exit_arcs, array())
    )
    return nodes.select(inline(arcs))


def _aggregate_subtrees(tour: DataFrame) -> DataFrame:
    def sum_subtree(weight_col: str) -> Column:
        return F.sum(when(col("enters"), -col(weight_col)).otherwise(col(weight_col)))

    return tour.groupBy(*_NODE_KEY).agg(
        sum_subtree("leaves").alias("n_leaves"),
        sum_subtree("saved").alias("saved_tokens"),
        F.min("position").alias("entered_at"),
        F.max("position").alias("left_at"),
    )


def _find_terminal_nodes(prefix_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    longest_prefixes = prefix_rows.groupBy(col("conv_id").alias("member")).agg(
        F.max("prefix").alias("prefix")
    )
    return join_null_safe(
        longest_prefixes, nodes.select("prefix", *_NODE_KEY), ["prefix"]
    ).select("member", *_NODE_KEY)

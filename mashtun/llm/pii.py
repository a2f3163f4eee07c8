"""Personal data by rule and by context, with built-in functions only.

Rules find what has a fixed form, and their matches are the seeds of a bootstrap in the manner of Snowball
(Agichtein and Gravano, 2000). Every string that could be an identifier is an instance, and the words around it are
its patterns. Patterns are scored by the instances that they stand next to, instances by their patterns, and so
on in turn. So "call me on +1 555 010 4477" teaches the job to find "call me on 555-0199", anywhere in the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    right,
    struct,
    transform,
    upper,
    when,
)

from mashtun.llm.columns import quoted_col, replace_spans, sanitize_text
from mashtun.llm.pii_rules import (
    SPANS_SCHEMA,
    sort_spans,
    find_matches,
    rule_kind,
    rule_spans,
)
from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch

# Digits in groups, or a word with a digit or an at sign in it.
_GROUPED_DIGITS = r"(?<![\w.@%+/(-])\+?\(?[0-9](?:[\x20().-]{0,2}+[0-9])++(?![\w@])"
_CODED_WORD = r"(?<![\w.@%+/-])(?=[A-Za-z_.%+/-]*+[0-9@])\w++(?:[.@%+/-]++\w++)*+"
_INSTANCE = f"{_GROUPED_DIGITS}|{_CODED_WORD}"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapSettings:
    """When to believe a pattern.

    Its confidence in a kind is the summed confidence of its distinct instances of that kind, divided by the number
    of all that have a kind, plus `unknown_weight` for each that has none, plus `doubt`. An instance takes the kind
    of its best pattern at or above `min_confidence`, and counts as evidence in the next of `iterations`.

    By default a pattern is thus believed only while its known instances outnumber the unknown ones by twelve; beyond
    that it finds none of them. Lower `unknown_weight` where the seeds are a small part of what is to be found.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    doubt: float = 3.0
    iterations: int = 3
    min_chars: int = 6


def find_pii(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    text: str = "text",
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """For every row its `columns`, its `rule_spans`, and as `spans` those and the ones that the bootstrap adds.

    A span has `kind`, `start` and exclusive `end` in code points, and spans are sorted by start and kind. `seeds`
    may list further known identifiers, of any `kind`, by `value`. To `redact`, name the text among the `columns`.

    Null counts as the empty text, and a text of any length is searched whole. Repeated rows each get a result, and
    copies lend a pattern no more weight. Equally confident kinds are decided by name. Other columns are ignored, and
    an empty table gives no rows.
    """
    content = col("content")
    span = struct("kind", "start", "end")
    kept = struct(
        *(quoted_col(name).alias(f"column_{i}") for i, name in enumerate(columns)),
        lit(0).alias("none"),
    )
    # The identifiers and their contexts are removed with this folder. Only places and kinds outlast it.
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        scanned = scratch.stage(
            docs.select(
                kept.alias("kept"), sanitize_text(text).alias("content")
            ).select(
                monotonically_increasing_id().alias("row"),
                "kept",
                rule_spans(content).alias("rule_spans"),
                _extract_mentions(content, settings.min_chars).alias("mentions"),
            )
        )
        mentions = scanned.select("row", inline("mentions"))
        learnt = _bootstrap_identifiers(mentions, seeds, settings, scratch)
        added = join_null_safe(
            mentions.select("row", "value", "start", "end"), learnt, ["value"]
        ).groupBy("row")
        found = scanned.join(
            added.agg(collect_list(span).alias("added")), "row", "left"
        )
        spans = sort_spans(
            concat("rule_spans", coalesce("added", array().cast(SPANS_SCHEMA)))
        )
        result = Scratch(docs.sparkSession, "spans").stage(
            found.select("kept", "rule_spans", spans.alias("spans"))
        )
    carried = (col("kept")[f"column_{i}"].alias(name) for i, name in enumerate(columns))
    return result.select(*carried, "rule_spans", "spans")


def redact(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind, as in `<EMAIL>`. Null stays null."""
    return replace_spans(
        text, spans, lambda span: concat(lit("<"), upper(span["kind"]), lit(">"))
    )


def pattern_confidence(
    edges: DataFrame, known: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """The likeliest `kind` of each `pattern` and its `confidence`, from its edges to instances, some `known`."""
    evidence = join_null_safe(
        edges, known.select("value", "kind", "confidence"), ["value"], "left"
    )
    by_kind = evidence.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), count("*").alias("n")
    )
    weight = col("n") * when(col("kind").isNull(), settings.unknown_weight).otherwise(1)
    best = F.max(struct("support", "kind"))
    confidence = F.round(best["support"] / (F.sum(weight) + settings.doubt), 6)
    return by_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"), confidence.alias("confidence")
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapSettings,
    scratch: Scratch,
) -> DataFrame:
    """The `value` and `kind` of the identifiers that no rule finds."""
    edges = scratch.stage(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    origins = (
        mentions.select("value")
        .distinct()
        .select("value", rule_kind(col("value")).alias("kind"))
    )
    origins = origins.withColumn("by_rule", lit(True))
    if seeds is not None:
        origins = origins.union(seeds.select("value", "kind", lit(False)))
    first = F.max(struct("by_rule", "kind"))
    known = scratch.stage(
        origins.dropna()
        .groupBy("value")
        .agg(
            first["kind"].alias("kind"),
            lit(1.0).alias("confidence"),
            first["by_rule"].alias("by_rule"),
        )
    )
    for _ in range(settings.iterations):
        trusted = pattern_confidence(edges, known, settings).filter(
            col("confidence") >= settings.min_confidence
        )
        best = F.max(struct("confidence", "kind"))
        proposed = join_null_safe(edges, trusted, ["pattern"]).groupBy("value")
        instances = proposed.agg(
            best["kind"].alias("kind"), best["confidence"].alias("confidence")
        )
        unseen = instances.join(known, "value", "left_anti").withColumn(
            "by_rule", lit(False)
        )
        discovered, figures = scratch.stage_and_measure(
            unseen, count("*").alias("rows")
        )
        if figures["rows"] == 0:
            break
        known = known.unionByName(discovered)
    return known.filter(~col("by_rule")).select("value", "kind")


def _extract_mentions(text: Column, min_chars: int) -> Column:
    """The instances in a text, each with its place and its patterns: one or two words before it, or two after."""

    def mention(match: Column) -> Column:
        before = regexp_replace(
            lower(right(match["before"], lit(_CONTEXT_CHARS))), r"\s+", " "
        )
        after = regexp_replace(
            lower(left(match["after"], lit(_CONTEXT_CHARS))), r"\s+", " "
        )
        leading = [
            regexp_extract(
                before, rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}++){{{words}}}$", 0
            )
            for words in (1, 2)
        ]
        trailing = regexp_extract(after, r"^(?:\P{L}++\p{L}++){2}", 0)
        patterns = array(
            *(concat(words, lit("_")) for words in leading), concat(lit("_"), trailing)
        )
        place = (match[name].alias(name) for name in ("value", "start", "end"))
        return struct(*place, array_remove(patterns, "_").alias("patterns"))

    instances = F.filter(
        find_matches(text, _INSTANCE), lambda match: length(match["value"]) >= min_chars
    )
    return when(text.rlike("[0-9@]"), transform(instances, mention))

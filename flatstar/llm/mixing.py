"""Mix sources to target weights using hierarchical token budgeting and only DataFrame operations.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down, with each node splitting its quota among its children by weight. A child's quota is capped at
its capacity and the shortfall is redistributed to its siblings, or to the parent's siblings once all of them are
exhausted. Each leaf then samples its documents in a per-epoch seeded order, up to and including the document
that fills its quota.

The cutoff document is found without sorting the leaf. The sampling keys are split into about sqrt(n) range
buckets, cumulative token counts locate the cutoff bucket, and only that bucket is sorted. Text is only filtered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.logic import all_of
from flatstar.llm.common.frames import SkewSafeLookup
from flatstar.operators.relational import sum_or_zero
from flatstar.sources.scratch import materialize

ANY = "*"
ADDED_COLUMNS = ("epoch", "n_tokens", "leaf_quota")


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    `weights` maps a node's path to its weight relative to its siblings, e.g. `{("web",): 3, (ANY, "en"): 2}`.
    The matching path with the fewest `ANY` wildcards takes precedence, unmatched nodes default to 1, and a weight
    of 0 excludes the subtree. The budget is `tokens` if set, otherwise `share` times the corpus token count.
    No leaf is read more than `max_epochs` times.
    `keep_balanced` raises the budget to at least the number of tokens that fit within their leaves' target shares
    of the corpus, so a corpus that already matches its weights is kept in full.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    keep_balanced: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.tokens or 0, self.share, self.max_epochs, *self.weights.values())
            < 0
        ):
            raise ValueError("a recipe's weights, budget and epochs can't be negative")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words to approximate the token count without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[Column | str],
    config: MixConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and zero-based `epoch`, with `n_tokens` and `leaf_quota` added.

    `levels` defines the hierarchy from the top down. `token_count` gives a document's size and defaults to the word
    count of `text`. Documents are never split, so a leaf may exceed its quota by less than its last document's size.
    If the corpus can't fill the budget, every leaf contributes its full capacity.

    Null is a distinct value at any level. Documents with a null size (e.g. from null text) or a non-positive size
    are never sampled. Within a leaf, rows with the same `doc_id`, including null, are sampled or dropped together.
    Input columns are preserved unless they collide with the three added columns. Empty input gives an empty result.
    """
    path = F.array(
        *(
            (F.col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        )
    )
    size = (word_count("text") if token_count is None else token_count).cast("bigint")
    rows = documents.select(
        path.alias("path"),
        "doc_id",
        size.alias("n_tokens"),
        F.struct("*").alias("document"),
    )
    doc_sizes = materialize(rows.drop("document")).where(F.col("n_tokens") > 0)
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
    )
    plan = SkewSafeLookup(
        _plan_epochs(leaf_quotas(materialize(leaves), len(levels), config)), "path"
    )

    cutoffs = _partial_epoch_cutoffs(
        plan.onto(doc_sizes, "doc_id").withColumn("draw", _sampling_key(config.seed))
    )
    rows_with_plan = SkewSafeLookup(
        plan.table.join(cutoffs, "path", "left"), "path"
    ).onto(rows, "doc_id")
    repeats = F.col("whole_epochs") + F.coalesce(
        _sampling_key(config.seed) <= F.col("stop"), F.lit(False)
    ).cast("int")
    epochs = F.when(
        (F.col("reads") > 0) & (F.col("n_tokens") > 0),
        F.sequence(F.lit(0), F.col("reads") - 1),
    )
    sampled = rows_with_plan.withColumn("reads", repeats).withColumn(
        "epoch", F.explode(epochs)
    )
    passthrough_cols = (
        name for name in documents.columns if name.lower() not in ADDED_COLUMNS
    )
    return sampled.select(
        *(F.col("document")[name].alias(name) for name in passthrough_cols),
        *ADDED_COLUMNS,
    )


def leaf_quotas(leaves: DataFrame, depth: int, config: MixConfig) -> DataFrame:
    """Add `leaf_quota` to leaves with a `path` and a token `supply`, dropping those in zero-weight subtrees."""
    is_eligible = all_of(_weight(config, level) > 0 for level in range(1, depth + 1))
    eligible = leaves.where(is_eligible).withColumn(
        "capacity", F.floor(F.col("supply") * float(config.max_epochs))
    )
    budget = (
        config.share * leaves.agg(sum_or_zero("supply")).first()[0]
        if config.tokens is None
        else config.tokens
    )
    if config.keep_balanced:
        budget = max(budget, _tokens_within_targets(eligible, depth, config))

    def aggregate_level(level: int) -> DataFrame:
        nodes = eligible.groupBy(F.slice("path", 1, level).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        return nodes.withColumns(
            {"weight": _weight(config, level), "parent": F.slice("path", 1, level - 1)}
        )

    quotas = _allocate_sibling_quotas(
        aggregate_level(1).withColumn("budget", F.lit(float(budget)))
    )
    for level in range(2, depth + 1):
        quotas = _allocate_sibling_quotas(
            aggregate_level(level).join(quotas.toDF("parent", "budget"), "parent")
        )
    return leaves.join(
        quotas.select("path", F.round("quota").cast("bigint").alias("leaf_quota")),
        "path",
    )


def _tokens_within_targets(leaves: DataFrame, depth: int, config: MixConfig) -> float:
    """Sum the token supply, capping each leaf at the target share implied by the weights along its path."""
    targets = leaves.agg(F.sum("supply").alias("target")).withColumn(
        "path", F.array().cast("array<string>")
    )
    for level in range(1, depth + 1):
        nodes = leaves.select(
            F.slice("path", 1, level).alias("path"),
            F.slice("path", 1, level - 1).alias("parent"),
        )
        children = nodes.distinct().join(
            targets.withColumnRenamed("path", "parent"), "parent"
        )
        weight = _weight(config, level)
        target = (
            F.col("target") * weight / F.sum(weight).over(Window.partitionBy("parent"))
        )
        targets = children.select("path", target.alias("target"))
    return (
        leaves.join(targets, "path").agg(F.sum(F.least("supply", "target"))).first()[0]
        or 0
    )


def _weight(config: MixConfig, level: int) -> Column:
    weight = F.lit(1.0)
    level_paths = (path for path in config.weights if len(path) == level)
    for path in sorted(level_paths, key=lambda path: -path.count(ANY)):
        matches = (
            F.lit(segment == ANY) | F.col("path")[i].eqNullSafe(segment)
            for i, segment in enumerate(path)
        )
        weight = F.when(all_of(matches), float(config.weights[path])).otherwise(weight)
    return weight


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Allocate quotas by water-filling: siblings get equal tokens per unit of weight, capped at their capacity.

    Siblings are ordered by capacity / weight. Each one's candidate rate is the rate that would use up the budget
    if all earlier siblings were at capacity, and the highest candidate is the actual rate. The windows only
    contain nodes, never documents.
    """
    siblings = Window.partitionBy("parent")
    by_saturation = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(by_saturation) - F.col("capacity")
    remaining_weight = (
        F.sum("weight").over(siblings)
        - F.sum("weight").over(by_saturation)
        + F.col("weight")
    )
    rates = nodes.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    return rates.select(
        "path",
        F.least("capacity", F.max("rate").over(siblings) * F.col("weight")).alias(
            "quota"
        ),
    )


def _plan_epochs(quotas: DataFrame) -> DataFrame:
    return quotas.select(
        "path",
        "leaf_quota",
        F.expr("leaf_quota div supply").cast("int").alias("whole_epochs"),
        (F.col("leaf_quota") % F.col("supply")).alias("missing"),
        F.ceil(F.sqrt("documents")).alias("ranges"),
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key for its leaf's final, partial epoch. Full epochs include every document."""
    return F.md5(F.concat_ws(":", F.lit(seed), "whole_epochs", "doc_id"))


def _partial_epoch_cutoffs(keyed_docs: DataFrame) -> DataFrame:
    """Return the sampling key of the document that fills the quota, for each leaf with a partial epoch."""
    fraction = F.conv(F.substring("draw", 1, 8), 16, 10).cast("double") / 2.0**32
    bucketed = keyed_docs.withColumn("range", F.floor(fraction * F.col("ranges")))
    cutoff_buckets = SkewSafeLookup(
        _find_quota_boundary(bucketed, "range"), "path", "range"
    )
    cutoff_docs = _find_quota_boundary(
        cutoff_buckets.onto(bucketed.drop("missing"), "doc_id"), "draw"
    )
    return cutoff_docs.select("path", F.col("draw").alias("stop"))


def _find_quota_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the first `order_col` value in each leaf at which the cumulative token count reaches `missing`.

    The returned `missing` is the number of tokens still needed just before that value.
    """
    token_sums = df.groupBy("path", "missing", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("n_tokens")
    remaining = token_sums.withColumn("missing", F.col("missing") - preceding_tokens)
    return remaining.where(F.col("missing").between(1, F.col("n_tokens"))).select(
        "path", order_col, "missing"
    )

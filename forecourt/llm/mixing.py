"""Mix sources to target weights by allocating a token budget top-down over a domain, language and source tree.

A leaf's capacity is its token count times `max_epochs`, and an inner node's capacity is the sum over its leaves.
Each node splits its quota among its children by weight, and any quota above a child's capacity is redistributed
to its siblings. A shortfall therefore propagates to the parent only when all siblings are at capacity.

A leaf's token stream is its documents in a seeded order, reshuffled for each epoch, and its quota selects a
prefix of that stream. Only the cutoff of the prefix is computed, which avoids sorting or shuffling the texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.lookup import broadcast_if_small, lookup
from forecourt.storage.scratch import materialize

LEVELS = ("domain", "lang", "source")
LEAF_KEYS = list(LEVELS)

# The cutoff search uses buckets of about this many documents, with at most 2^BUCKET_BITS buckets per leaf.
BUCKET_ROWS = 256
BUCKET_BITS = 16


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    `weights` maps a path, such as ("web",), ("web", "en") or ("web", "en", "forums"), to that node's weight
    relative to its siblings. "*" is a wildcard, and the matching entry with the fewest wildcards takes precedence.
    The default weight is 1, and a weight of 0 excludes the node. `domains` maps each source to its domain.
    The budget is `tokens` if set, otherwise `corpus_share` times the corpus token count.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        values = [*self.weights.values(), self.tokens or 0, self.corpus_share]
        if self.max_epochs < 1 or not all(
            0 <= value < float("inf") for value in values
        ):
            raise ValueError(
                "Weights and budget must be finite and not negative, with at least one epoch."
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(
                f"A weight's path is a tuple of the first one to three of {LEVELS}."
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node identified by a row's first `depth` levels."""
        weight = F.lit(1.0)
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: -path.count("*"),
        ):
            matches = F.lit(True)
            for level, name in zip(LEVELS, path):
                matches &= F.lit(name == "*") | F.col(level).eqNullSafe(name)
            weight = F.when(matches, float(self.weights[path])).otherwise(weight)
        return weight

    def domain(self) -> Column:
        """Map a row's source to its domain, falling back to `default_domain`."""
        keys_and_values = [
            F.lit(list(names)).cast("array<string>")
            for names in (self.domains, self.domains.values())
        ]
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(*keys_and_values), F.col("source")),
            F.lit(self.default_domain),
        )

    def draw(self, epoch_col: str) -> Column:
        """Return the seeded hash that serves as a document's sort key within an epoch."""
        return F.xxhash64(F.lit(self.seed), F.col(epoch_col).cast("int"), "doc_id")


def word_count() -> Column:
    """Count the whitespace-separated words in `text`. This is the default token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def _allocate_child_quotas(
    children: DataFrame, parents: DataFrame, parent_keys: list[str]
) -> DataFrame:
    """Split each parent's `quota` by water-filling, so that each child gets min(capacity, weight * level).

    Children saturate in order of their capacity-to-weight ratio. Those with equal ratios are aggregated first,
    which limits the window to distinct capacities: fewer than sqrt(2 * parent tokens) rows per distinct weight.
    """
    saturation_level = (F.col("capacity") / F.col("weight")).alias("dry_at")
    breakpoints = children.groupBy(*parent_keys, saturation_level).agg(
        F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
    )
    window = Window.partitionBy(*parent_keys).orderBy("dry_at")
    saturated_capacity = F.sum("capacity").over(window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        Window.partitionBy(*parent_keys).orderBy(F.desc("dry_at"))
    )
    breakpoints = lookup(
        breakpoints,
        parents.select(*parent_keys, "quota"),
        parent_keys,
        "inner",
        nulls_match=True,
    )
    fill_levels = breakpoints.select(
        *parent_keys,
        ((F.col("quota") - saturated_capacity) / remaining_weight).alias("level"),
    )
    fill_levels = materialize(
        fill_levels.groupBy(*parent_keys).agg(F.max("level").alias("level"))
    )
    children_with_level = lookup(
        children,
        broadcast_if_small(fill_levels),
        parent_keys,
        "inner",
        nulls_match=True,
    )
    return children_with_level.withColumn(
        "quota", F.least("capacity", F.col("weight") * F.col("level"))
    ).drop("level")


def allocate_leaf_quotas(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add an integer token `quota` to `leaves` (LEVELS and `supply`), dropping any with zero tokens or weight."""
    budget = mixture.tokens
    if budget is None:
        budget = mixture.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    has_positive_weight = (
        F.least(*(mixture.weight(depth + 1) for depth in range(len(LEVELS)))) > 0
    )
    eligible_leaves = leaves.filter(has_positive_weight & (F.col("supply") > 0))
    eligible_leaves = eligible_leaves.withColumns(
        {"root": F.lit(0), "capacity": F.col("supply") * mixture.max_epochs}
    )
    quotas = leaves.sparkSession.range(1).select(
        F.lit(0).alias("root"), F.lit(float(budget)).alias("quota")
    )
    for depth, level in enumerate(LEVELS):
        parent_keys = ["root", *LEVELS[:depth]]
        children = (
            eligible_leaves
            if level == LEVELS[-1]
            else eligible_leaves.groupBy(*parent_keys, level).agg(
                F.sum("capacity").alias("capacity")
            )
        )
        quotas = _allocate_child_quotas(
            children.withColumn("weight", mixture.weight(depth + 1)),
            quotas,
            parent_keys,
        )
    return quotas.select(*leaves.columns, F.round("quota").cast("long").alias("quota"))


def _find_quota_boundary(token_counts: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's row where the running token total reaches `rest`, deducting preceding tokens from `rest`."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEAF_KEYS).orderBy(order_col)
    ) - F.col("tokens")
    return (
        token_counts.withColumn("rest", F.col("rest") - preceding_tokens)
        .filter("rest > 0 AND rest <= tokens")
        .drop("tokens")
    )


def _compute_sampling_cutoffs(
    document_sizes: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Return each leaf's `whole_epochs` and the inclusive cutoff `last_draw` of its final partial epoch, if any."""
    leaves = materialize(
        document_sizes.groupBy(*LEAF_KEYS).agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("documents")
        )
    )
    sampling_plans = allocate_leaf_quotas(leaves, mixture).selectExpr(
        *LEAF_KEYS,
        "int(quota div supply) AS whole_epochs",
        "quota % supply AS rest",
        f"int(64 - least(greatest(ceil(log2(documents / {BUCKET_ROWS})), 1), {BUCKET_BITS})) AS shift",
    )
    sampling_plans = materialize(sampling_plans)
    bucketed = lookup(
        document_sizes,
        broadcast_if_small(sampling_plans),
        LEAF_KEYS,
        "inner",
        nulls_match=True,
    )
    bucketed = bucketed.withColumn("draw", mixture.draw("whole_epochs")).withColumn(
        "slice", F.expr("draw >> shift")
    )
    token_sum = F.sum("tokens").alias("tokens")
    boundary_buckets = materialize(
        _find_quota_boundary(
            bucketed.groupBy(*LEAF_KEYS, "rest", "slice").agg(token_sum), "slice"
        )
    )
    boundary_rows = lookup(
        bucketed.drop("rest"),
        broadcast_if_small(boundary_buckets),
        [*LEAF_KEYS, "slice"],
        "inner",
        nulls_match=True,
    )
    cutoffs = _find_quota_boundary(
        boundary_rows.groupBy(*LEAF_KEYS, "rest", "draw").agg(token_sum), "draw"
    ).selectExpr(*LEAF_KEYS, "draw AS last_draw")
    return materialize(
        lookup(
            sampling_plans.select(*LEAF_KEYS, "whole_epochs"),
            cutoffs,
            LEAF_KEYS,
            nulls_match=True,
        )
    )


def mix_sources(
    documents: DataFrame, mixture: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `domain`, `epoch`, `draw` and `n_tokens`.

    Reads `doc_id`, `lang`, `source` and the inputs of `token_count`, which defaults to the word count of `text`.
    Input columns pass through, except that the four added columns overwrite any of the same name. A leaf's stream
    is ordered by `epoch` and `draw`. Documents are never truncated: the one that reaches the quota is the last
    one sampled. If the budget exceeds the total capacity, every document is sampled `max_epochs` times.

    A null language or source is treated as a regular node. A null or empty text has zero tokens and is sampled
    if it falls within the prefix; a leaf with no tokens is excluded. Rows in a leaf with the same id, including
    null, share a sort key and are sampled together. Empty input produces empty output.
    """
    size = F.greatest(
        (word_count() if token_count is None else token_count).cast("long"), F.lit(0)
    ).alias("tokens")
    original_row = (
        F.struct("*").dropFields("domain", "epoch", "draw", "n_tokens").alias("whole")
    )
    rows = documents.select(
        mixture.domain().alias("domain"), "lang", "source", "doc_id", size, original_row
    )
    cutoffs = _compute_sampling_cutoffs(materialize(rows.drop("whole")), mixture)
    rows_with_cutoffs = lookup(
        rows, broadcast_if_small(cutoffs), LEAF_KEYS, "inner", nulls_match=True
    )
    candidates = rows_with_cutoffs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "whole_epochs"))
    )
    sampled = candidates.withColumn("draw", mixture.draw("epoch")).filter(
        "epoch < whole_epochs OR draw <= last_draw"
    )
    return sampled.selectExpr(
        "whole.*", "domain", "epoch", "draw", "tokens AS n_tokens"
    )

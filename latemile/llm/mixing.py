"""Sample a corpus to match hierarchical mixture weights, such as by domain, language and source.

The token budget is allocated top-down. A node's shortfall is redistributed to its siblings, and moves to its parent's
siblings only once they are all exhausted. Each leaf then fills its budget by sampling documents in seeded epochs. Only
built-in Spark functions are used, and document text is not shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from latemile.sources.scratch import ScratchTable, as_lookup


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to their siblings.

    Each key in `weights` is a name or a path from the root, such as ("books", "en"). Paths take precedence. Unlisted
    and null names get the `default` weight. A weight of 0 excludes the node and its descendants.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """The mixture's `levels`, from the root down, and its budget: `tokens` if set, otherwise a `share` of the corpus.

    No document is used more than `max_epochs` times, even if that leaves the budget unmet.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    @property
    def columns(self) -> list[str]:
        return [level.column for level in self.levels]

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at zero-based `depth` in `path`, an array of names."""
        level = self.levels[depth]
        weight = lit(float(level.default))
        for key, value in sorted(
            level.weights.items(), key=lambda entry: isinstance(entry[0], tuple)
        ):
            matches = (
                F.slice(path, 1, depth + 1) == lit(list(key))
                if isinstance(key, tuple)
                else path[depth] == key
            )
            weight = when(matches, float(value)).otherwise(weight)
        return weight


def sample_mixture(
    documents: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Sample whole documents, returning one row per document and zero-based `epoch` in which it is used.

    `token_count` gives each document's size. Every epoch reorders a leaf's documents by a hash of the seed, the epoch
    and doc_id. The leaf takes the shortest prefix of its epochs that meets its budget, so it overshoots by less than
    one document.

    A null name forms its own node. Null or negative sizes count as 0, so null and empty texts are sampled without using
    any budget, except that a leaf with no tokens yields no rows. Long texts are never truncated. Duplicate rows, and
    any rows of a leaf with the same doc_id (including null), are kept or dropped together. An existing epoch column is
    overwritten and all other columns are preserved. Empty input produces empty output.
    """
    path = array(*(col(name).cast("string") for name in config.columns)).alias("path")
    with ScratchTable(
        documents.select(path, "doc_id", greatest(token_count, lit(0)).alias("tokens"))
    ) as sizes:
        leaves = sizes.frame.groupBy("path").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("documents")
        )
        plan = allocate_leaf_budgets(leaves, config).withColumns(
            {
                "epochs": expr("budget div supply"),
                "wanted": col("budget") % col("supply"),
            }
        )
        plan = ScratchTable(plan)
        cutoffs = as_lookup(
            plan.frame.join(
                _find_sampling_cutoffs(sizes.frame, plan, config.seed), "path", "left"
            )
        )

    df = documents.select(path, "doc_id", struct("*").alias("row")).join(
        cutoffs, "path"
    )
    count = col("epochs") + when(
        _sampling_key(config.seed) <= col("last_draw"), 1
    ).otherwise(0)
    sampled = df.select(
        "row",
        explode(when(count > 0, sequence(lit(0), count.cast("int") - 1))).alias(
            "epoch"
        ),
    )
    return sampled.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token `budget` to each leaf, given its `path` of names and its available tokens (`supply`).

    Leaves with no tokens, or with a zero weight anywhere on their path, are dropped.
    """
    table = ScratchTable(leaves, zeroifnull(F.sum("supply")).alias("supply"))
    total_budget = (
        config.share * table.measured["supply"]
        if config.tokens is None
        else config.tokens
    )
    depths = range(len(config.levels))
    eligible = table.frame.where(
        least("supply", *(config.weight(col("path"), depth) for depth in depths)) > 0
    )
    budgets = None
    for depth in depths:
        nodes = eligible.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "capacity": col("supply") * config.max_epochs,
                "weight": config.weight(col("path"), depth),
            }
        )
        if budgets is None:
            budgets = _allocate_to_children(
                nodes.withColumn("offered", lit(float(total_budget)))
            )
        else:
            budgets = _allocate_to_children(
                nodes.join(budgets.toDF("parent", "offered"), "parent")
            )
    return eligible.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _allocate_to_children(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (`offered`) among its children by `weight`, capping each at its `capacity`.

    This is weighted water-filling: children saturate in order of capacity / weight. For each child, assuming that all
    earlier ones are saturated gives a rate of tokens per unit weight for the rest. The true rate is the largest one.
    """
    siblings = Window.partitionBy("parent")
    saturation_level = col("capacity") / col("weight")
    preceding = siblings.orderBy(saturation_level, "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = siblings.orderBy(saturation_level.desc(), desc("path")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    unallocated = col("offered") - zeroifnull(F.sum("capacity").over(preceding))
    rates = nodes.withColumn("rate", unallocated / F.sum("weight").over(remaining))
    return rates.select(
        "path",
        least("capacity", col("weight") * F.max("rate").over(siblings)).alias("budget"),
    )


def _find_sampling_cutoffs(
    sizes: DataFrame, plan: ScratchTable, seed: int
) -> DataFrame:
    """Find the largest sampling key to include (`last_draw`) for each leaf whose final epoch is partial.

    The keys of a leaf with n documents are split into sqrt(n) range buckets. The bucket totals show which one contains
    the cutoff, and only that bucket is sorted, so no task handles more than about sqrt(n) rows of a leaf.
    """
    keyed = (
        sizes.join(plan.for_join(), "path")
        .where("wanted > 0")
        .withColumn("draw", _sampling_key(seed))
    )
    bucketed = keyed.withColumn(
        "slice", floor(col("draw") / 2.0**64 * sqrt("documents"))
    )
    last_bucket = bucketed.drop("wanted").join(
        as_lookup(_find_cumulative_cutoff(bucketed, "slice")), ["path", "slice"]
    )
    return _find_cumulative_cutoff(last_bucket, "draw").select(
        "path", col("draw").alias("last_draw")
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """For each path, find the `order_col` value where cumulative tokens reach `wanted`, and the tokens it must add."""
    totals = df.groupBy("path", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    tokens_before = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    remaining = totals.withColumn("wanted", col("wanted") - tokens_before)
    return remaining.where("wanted > 0 AND wanted <= tokens").select(
        "path", order_col, "wanted"
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's pseudorandom sort key for the partial epoch that follows its leaf's full epochs."""
    return xxhash64(lit(seed), "epochs", "doc_id")

"""Incremental streaming updates to the delivery mart and its KPIs.

Both require retractions: a review ID can move to another order, and a correction can change an order from
late to on time. Spark's stream joins and chained aggregations do not support retractions, so each micro-batch
is compared with the stored rows for its keys. The stored tables are bucketed by those keys, so a batch
reads at most one bucket per key, and shuffles and writes only the affected rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from latemile.functions.delivery import late_flag
from latemile.functions.measures import percent, total
from latemile.ingest.merges import get_newer_updates, review_changes
from latemile.marts.deliveries import build_mart_rows
from latemile.marts.marketplace import Marketplace
from latemile.marts.reviews import first_review_per_order, first_reviews, drop_comments
from latemile.operators.combine import union_all
from latemile.operators.dedupe import first_per_key
from latemile.schema import ORDERS, REVIEWS
from latemile.sources.scratch import ScratchTable
from latemile.sources.warehouse import TableStore, Warehouse
from latemile.streaming.runner import INITIAL_VERSION, process_batches

LIVE_MART_TABLE = "live_orders_transformed"
LIVE_MART_REVIEWS_TABLE = "live_orders_transformed_reviews"
LIVE_MART_REVIEWS_BY_ORDER_TABLE = "live_orders_transformed_reviews_by_order"
LIVE_KPIS_TABLE = "live_delivery_kpis"
LIVE_OUTCOMES_TABLE = "live_delivery_kpis_orders"


def maintain_mart(
    orders: DataFrame, reviews: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the mart from streams of new orders and reviews. A review may arrive before or after its order."""
    mart, unique_reviews, reviews_by_order = (
        target.table(name, indexed=True)
        for name in (
            LIVE_MART_TABLE,
            LIVE_MART_REVIEWS_TABLE,
            LIVE_MART_REVIEWS_BY_ORDER_TABLE,
        )
    )

    def update_mart(batch_df: DataFrame, version: int) -> None:
        new_reviews = batch_df.where(~col("is_order")).select(REVIEWS.columns)
        existing_reviews = unique_reviews.read_or_empty(
            new_reviews, version, new_reviews.select("review_id").distinct()
        )
        unique_reviews.merge(
            review_changes(existing_reviews, new_reviews), REVIEWS.key, version
        )

        assignments = _review_assignments(unique_reviews.changes(version))
        reviews_by_order.merge(assignments, ["order_id", "review_id"], version)
        new_orders = first_per_key(
            batch_df.where("is_order").select(ORDERS.columns), ORDERS.key, order_by=[]
        )
        with ScratchTable(
            new_orders.select("order_id")
            .union(assignments.select("order_id"))
            .distinct()
        ) as affected_ids:
            existing_orders = mart.read_or_empty(
                new_orders, version, affected_ids.for_join()
            )
            affected_orders = new_orders.unionByName(
                existing_orders.join(new_orders, "order_id", "left_anti")
            )
            # A shuffle semi join would send all of an order's reviews to one partition before they are deduplicated.
            candidate_reviews = reviews_by_order.read(
                among=affected_ids.for_join(), roughly=not affected_ids.is_small()
            ).where("held")
            mart_rows = build_mart_rows(
                affected_orders,
                first_review_per_order(candidate_reviews.select(REVIEWS.columns)),
            )
            mart.merge(mart_rows, ORDERS.key, version)

    events_df = union_all(
        [
            orders.withColumn("is_order", lit(True)),
            reviews.withColumn("is_order", lit(False)),
        ]
    )
    return process_batches(events_df, update_mart, target, LIVE_MART_TABLE, every)


def maintain_headline_figures(
    updates: DataFrame, source: TableStore, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the order counts, late rate and review score gap as the orders in `source` are updated.

    The single KPI row stores its underlying integer `totals`. Each batch adds its orders' new contributions
    and retracts their previous ones, which avoids both full recomputation and floating-point drift.
    """
    outcomes = target.table(LIVE_OUTCOMES_TABLE, indexed=True)
    kpis = target.table(LIVE_KPIS_TABLE)
    if not kpis.exists():
        outcomes.replace(
            _initial_outcomes(Marketplace(source)), INITIAL_VERSION, ORDERS.key
        )
        kpis.replace(
            _compute_kpis(outcomes.read().select(_kpi_deltas("placed", "is_late", +1))),
            INITIAL_VERSION,
        )

    def update_kpis(batch_df: DataFrame, version: int) -> None:
        existing_outcomes = outcomes.read(
            before=version, among=batch_df.select("order_id").distinct()
        )
        updated_outcomes = get_newer_updates(existing_outcomes, batch_df).select(
            "order_id",
            "last_update_id",
            lit(True).alias("placed"),
            late_flag().alias("is_late"),
            "stored.review_score",
            col("stored.placed").alias("was_placed"),
            col("stored.is_late").alias("was_late"),
        )
        outcomes.merge(updated_outcomes, ORDERS.key, version)
        committed_changes = outcomes.changes(version)
        additions = committed_changes.select(_kpi_deltas("placed", "is_late", +1))
        retractions = committed_changes.select(
            _kpi_deltas("was_placed", "was_late", -1)
        )
        previous_totals = kpis.read(before=version).select("totals.*")
        kpis.replace(
            _compute_kpis(union_all([previous_totals, additions, retractions])), version
        )

    return process_batches(updates, update_kpis, target, LIVE_KPIS_TABLE, every)


def _review_assignments(changed_reviews: DataFrame) -> DataFrame:
    """Return review-to-order assignments, with `held` true for the current order and false for any previous one."""
    reassigned_reviews = changed_reviews.where(
        col("displaced_order_id") != col("order_id")
    )
    tombstones = reassigned_reviews.select(
        col("displaced_order_id").alias("order_id"),
        "review_id",
        lit(False).alias("held"),
    )
    return union_all(
        [changed_reviews.select(*REVIEWS.columns, lit(True).alias("held")), tombstones]
    )


def _initial_outcomes(marketplace: Marketplace) -> DataFrame:
    """Return each order's late flag and review score, including orders that have a review but are not yet `placed`."""
    orders = marketplace.orders.select(
        "order_id", lit(True).alias("placed"), late_flag().alias("is_late")
    )
    scores = first_reviews(drop_comments(marketplace.reviews)).select(
        "order_id", "review_score"
    )
    return orders.join(scores, "order_id", "full")


def _kpi_deltas(placed_col: str, late_col: str, sign: int) -> list[Column]:
    """Return expressions for an order's contribution to each total. A `sign` of -1 retracts it."""
    is_late = col(late_col)
    score = col("review_score")
    contributions = {
        "total_orders": col(placed_col),
        "delivered_orders": is_late.isNotNull(),
        "late_orders": is_late,
        "late_scores": is_late & score.isNotNull(),
        "late_stars": when(is_late, score),
        "on_time_scores": ~is_late & score.isNotNull(),
        "on_time_stars": when(~is_late, score),
    }
    return [
        (expr.cast("bigint") * sign).alias(name) for name, expr in contributions.items()
    ]


def _compute_kpis(counts: DataFrame) -> DataFrame:
    totals = counts.agg(*(total(name).alias(name) for name in counts.columns))
    score_gap = try_divide("on_time_stars", "on_time_scores") - try_divide(
        "late_stars", "late_scores"
    )
    return totals.select(
        "total_orders",
        "delivered_orders",
        "late_orders",
        percent("late_orders", "total_orders").alias("late_pct"),
        score_gap.alias("score_gap"),
        struct(*counts.columns).alias("totals"),
    )

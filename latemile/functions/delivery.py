"""Column expressions that define an order's delivery status and lateness."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_format, lit, month, weekday, when

from latemile.functions.timing import month_start, whole_days_between

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

DELIVERED_STATUS = "delivered"
UNSHIPPED_STATUSES = ("created", "approved")
OPEN_STATUSES = (*UNSHIPPED_STATUSES, "shipped")

UNKNOWN_PERIOD = "unknown"


def is_delivered() -> Column:
    return col("order_status") == DELIVERED_STATUS


def is_unshipped() -> Column:
    return col("order_status").isin(*UNSHIPPED_STATUSES)


def is_open() -> Column:
    return col("order_status").isin(*OPEN_STATUSES)


def arrived_late() -> Column:
    """Return whether delivery was strictly after the estimate. False, not null, if either timestamp is null."""
    return coalesce(col(DELIVERED_AT) > col(ESTIMATED_DELIVERY_AT), lit(False))


def late_flag() -> Column:
    """Return `arrived_late` for delivered orders, and null for other orders so they never count as on time."""
    return when(is_delivered(), arrived_late())


def late_label() -> Column:
    """Return `arrived_late` as a 0/1 classification label."""
    return arrived_late().cast("int")


def delay_days() -> Column:
    """Return whole days past the estimate, for any status. An order nine hours late is late with a delay of 0."""
    return whole_days_between(col(ESTIMATED_DELIVERY_AT), col(DELIVERED_AT))


def timing_features() -> dict[str, Column]:
    """Return the timing features known at purchase: estimated delivery days, weekday (Monday is 0) and month."""
    return {
        "estimated_delivery_days": whole_days_between(
            col(PURCHASED_AT), col(ESTIMATED_DELIVERY_AT)
        ),
        "purchase_dayofweek": weekday(PURCHASED_AT),
        "purchase_month": month(PURCHASED_AT),
    }


def same_state() -> Column:
    """Return 1 if the customer and seller states are equal and non-null, else 0."""
    return when(col("customer_state") == col("seller_state"), 1).otherwise(0)


def purchase_period() -> Column:
    """Return the purchase month as `YYYY-MM`, or `unknown` if the timestamp is null."""
    return coalesce(
        date_format(month_start(col(PURCHASED_AT)), "yyyy-MM"), lit(UNKNOWN_PERIOD)
    )

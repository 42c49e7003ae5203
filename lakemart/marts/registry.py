"""Registry of the Gold marts and their required inputs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemart.marts import delivery, orders, revenue, states


@dataclass(frozen=True)
class Mart:
    """The definition of a published table.

    Attributes:
        build: Function that computes the mart from typed tables passed by source name. Its name
            is used as the mart name.
        control_column: The column whose sum is reported as a control total.
        needs: Required columns per source. The mart is skipped if any are missing.
        part_of: Another mart with the same rows in the same order and a superset of the columns.
    """

    build: Callable[..., DataFrame]
    control_column: str
    needs: Mapping[str, Sequence[str]]
    part_of: str | None = None

    @property
    def name(self) -> str:
        return self.build.__name__

    def missing_columns(self, tables: Mapping[str, DataFrame]) -> list[str]:
        return [
            f"{source}.{column}"
            for source, required_columns in self.needs.items()
            for column in required_columns
            if column not in tables[source].columns
        ]

    def compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.build(**{source: tables[source] for source in self.needs})


_PURCHASE_COLUMN = "order_purchase_timestamp"
_DELIVERY_COLUMNS = [
    _PURCHASE_COLUMN,
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
_DATED_ORDER_INPUTS = {"orders": ["order_id", _PURCHASE_COLUMN]}
_SALES_INPUTS = {"items": ["order_id"], **_DATED_ORDER_INPUTS}
_CUSTOMER_STATE_INPUTS = {"customers": ["customer_id", "customer_state"]}

MARTS = (
    Mart(orders.dim_date, "weekday", {"orders": [_PURCHASE_COLUMN]}),
    Mart(
        orders.orders_by_day,
        "orders_count",
        {"orders": [_PURCHASE_COLUMN, "order_status"]},
    ),
    Mart(orders.order_status_share, "orders_count", {"orders": ["order_status"]}),
    Mart(delivery.delivery_kpis, "median_delivery_days", {"orders": _DELIVERY_COLUMNS}),
    Mart(revenue.revenue_by_day, "revenue", _SALES_INPUTS, part_of="aov_by_day"),
    Mart(revenue.aov_by_day, "aov", _SALES_INPUTS),
    Mart(
        revenue.payment_mix_by_day,
        "payment_value_sum",
        {
            "payments": ["order_id", "payment_type", "payment_value"],
            **_DATED_ORDER_INPUTS,
        },
    ),
    Mart(
        orders.review_score_by_day,
        "avg_review_score",
        {"reviews": ["order_id", "review_score"], **_DATED_ORDER_INPUTS},
    ),
    Mart(
        states.customers_by_state,
        "customers_count",
        {"customers": ["customer_unique_id", "customer_state"]},
    ),
    Mart(
        states.orders_by_state,
        "orders_count",
        {"orders": ["order_id", "customer_id"], **_CUSTOMER_STATE_INPUTS},
    ),
    Mart(
        states.delivery_kpis_by_state,
        "late_rate",
        {
            "orders": ["order_id", "customer_id", *_DELIVERY_COLUMNS],
            **_CUSTOMER_STATE_INPUTS,
        },
    ),
)

MARTS_BY_NAME = {mart.name: mart for mart in MARTS}

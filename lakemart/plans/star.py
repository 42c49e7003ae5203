"""Star schema for BI tools: order-item facts and three dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import (
    ARRIVAL_ORDER_COLUMNS,
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from lakemart.marts.measures import with_purchase_day
from lakemart.operators.combine import join_dimension, union_by_name
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.plans.gold import write_table
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.snapshots import WriteResult
from lakemart.sources.tables import BronzeTables

DIMENSIONS = {"customer": CUSTOMERS, "product": PRODUCTS, "seller": SELLERS}
FACT_TABLE = "fact_sales"


def publish_star(lake: Lake, tables: BronzeTables) -> dict[str, int]:
    """Write each ``dim_<name>`` table, then the fact table, and return the row count per table.

    Surrogate keys are assigned from 1 in arrival order, so later loads do not change existing keys.
    Key 0 is the unknown member, used for null or unmatched references.

    Raises:
        ValueError: If a foreign key in the written facts does not match exactly one dimension row.
    """

    def write_dimension(name: str) -> tuple[str, WriteResult]:
        return f"dim_{name}", write_table(
            lake, f"dim_{name}", _build_dimension(tables, name), False
        )

    results = dict(run_concurrently(lake.spark, write_dimension, DIMENSIONS))
    orders_df = with_purchase_day(tables.keyed(ORDERS))
    sales_df = join_dimension(
        tables.keyed(ITEMS),
        orders_df.select(
            "order_id", "customer_id", "order_purchase_date", "order_status"
        ),
        "order_id",
        "left",
    )
    for name in DIMENSIONS:
        key_lookup_df = results[f"dim_{name}"].rows.select(f"{name}_id", f"{name}_key")
        sales_df = sales_df.join(key_lookup_df, f"{name}_id", "left")
    fact_df = sales_df.selectExpr(
        "order_id",
        "order_item_id",
        "order_purchase_date",
        "order_status",
        *(f"coalesce({name}_key, 0) AS {name}_key" for name in DIMENSIONS),
        "price",
        "freight_value",
    )
    results[FACT_TABLE] = write_table(lake, FACT_TABLE, fact_df, csv_twin=False)
    if violation := find_invalid_foreign_keys(lake).first():
        raise ValueError(
            f"Key {violation.key} of {violation.dimension} has {violation.rows} rows, not one"
        )
    return {name: result.row_count for name, result in results.items()}


def find_invalid_foreign_keys(lake: Lake) -> DataFrame:
    """Return foreign keys in the stored fact table that match zero or multiple dimension rows."""
    stack_args = ", ".join(f"'dim_{name}', {name}_key" for name in DIMENSIONS)
    fact_df = lake.gold(FACT_TABLE).read()
    foreign_keys_df = fact_df.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, key)", "true AS used"
    )
    dimension_key_dfs = (
        lake.gold(f"dim_{name}")
        .read()
        .selectExpr(f"'dim_{name}' dimension", f"{name}_key AS key")
        for name in DIMENSIONS
    )
    return (
        union_by_name([foreign_keys_df, *dimension_key_dfs])
        .groupBy("dimension", "key")
        .agg(expr("any(used) AS used"), expr("count_if(used IS NULL) AS rows"))
        .filter("used AND rows <> 1")
    )


def denormalize_sales(lake: Lake) -> DataFrame:
    """Return the stored facts enriched with customer state, seller state and product category."""
    attributes = {
        "customer": "customer_state",
        "seller": "seller_state",
        "product": "category",
    }
    joined_df = fact_df = lake.gold(FACT_TABLE).read()
    for name, attribute in attributes.items():
        dimension_df = lake.gold(f"dim_{name}").read()
        joined_df = joined_df.join(
            dimension_df.select(f"{name}_key", attribute), f"{name}_key"
        )
    return joined_df.select(*fact_df.columns, *attributes.values())


def _build_dimension(tables: BronzeTables, name: str) -> DataFrame:
    source = DIMENSIONS[name]
    surrogate_key = f"{name}_key"
    ordered_rows = RangePartitionedRows.of(
        tables.keyed(source), [], [*ARRIVAL_ORDER_COLUMNS, *source.business_key]
    )
    df = (
        ordered_rows.with_running_totals({surrogate_key: "1L"})
        .rows()
        .select(surrogate_key, *source.columns)
    )
    if source is PRODUCTS:
        translations_df = tables.keyed(CATEGORIES).select(*CATEGORIES.columns)
        df = join_dimension(
            df, translations_df, "product_category_name", "left"
        ).selectExpr(
            *df.columns,
            "coalesce(product_category_name_english, product_category_name) category",
        )
    return union_by_name([df, df.sparkSession.sql(f"SELECT 0L AS {surrogate_key}")])

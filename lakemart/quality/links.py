"""Referential integrity checks on the foreign keys between tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.operators.combine import union_by_name


class ParentRelation(NamedTuple):
    """A parent table's key column and the foreign key column of each child table."""

    key: str
    children: Mapping[str, str]


PARENT_RELATIONS = {
    "orders": ParentRelation(
        "order_id", dict.fromkeys(["items", "payments", "reviews"], "order_id")
    ),
    "customers": ParentRelation("customer_id", {"orders": "customer_id"}),
    "products": ParentRelation("product_id", {"items": "product_id"}),
    "sellers": ParentRelation("seller_id", {"items": "seller_id"}),
    "categories": ParentRelation(
        "product_category_name", {"products": "product_category_name"}
    ),
    "geolocation": ParentRelation(
        "geolocation_zip_code_prefix",
        {"customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix"},
    ),
}


def orphan_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the child rows that a join would drop or fan out, for each foreign key.

    Keys from both sides are counted in one aggregation instead of a join, avoiding hot-key skew.
    """
    return union_by_name(
        _check_foreign_keys(tables, name, relation)
        for name, relation in PARENT_RELATIONS.items()
    )


def _check_foreign_keys(
    tables: Mapping[str, DataFrame], parent: str, relation: ParentRelation
) -> DataFrame:
    key_columns = {parent: relation.key, **relation.children}
    keys_df = union_by_name(
        tables[table_name].selectExpr(f"{column} AS key", f"'{table_name}' AS side")
        for table_name, column in key_columns.items()
    )
    key_counts_df = keys_df.groupBy("key").agg(
        *(
            expr(f"count_if(side = '{table_name}') AS {table_name}")
            for table_name in key_columns
        )
    )

    def build_metrics_sql(child: str) -> str:
        def build_count_sql(condition: str) -> str:
            return f"coalesce(sum({child}) FILTER (WHERE {condition}), 0)"

        orphan_condition = f"key IS NOT NULL AND {parent} = 0 AND {child} > 0"
        return f"""struct(
            '{child}' AS child,
            '{parent}' AS parent,
            {build_count_sql("true")} AS child_rows,
            {build_count_sql("key IS NULL")} AS null_rows,
            {build_count_sql(orphan_condition)} AS orphan_rows,
            count_if({orphan_condition}) AS orphan_keys,
            {build_count_sql(f"key IS NOT NULL AND {parent} > 1")} AS fanout_rows
        )"""

    checks_df = key_counts_df.selectExpr(
        f"array({', '.join(map(build_metrics_sql, relation.children))}) AS checks"
    )
    return checks_df.selectExpr("inline(checks)")

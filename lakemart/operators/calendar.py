"""Operators for daily time series, whose size is bounded by date range rather than data volume."""

from pyspark.sql import DataFrame


def fill_date_gaps(df: DataFrame, date_col: str) -> DataFrame:
    """Add rows for missing dates between the first and last date, with all measures set to 0."""
    measure_cols = [name for name in df.columns if name != date_col]
    days_to_next = f"coalesce(datediff(lead({date_col}) OVER (ORDER BY {date_col}), {date_col}), 1) AS _span"
    return (
        df.selectExpr("*", days_to_next)
        .selectExpr("*", "explode(sequence(0, _span - 1)) AS _step")
        .selectExpr(
            f"date_add({date_col}, _step) AS {date_col}",
            *(f"if(_step = 0, {name}, 0) AS {name}" for name in measure_cols),
        )
    )

"""Streaming review volume and score over sliding windows of whole days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import REVIEWS
from lakemart.functions.money import exact
from lakemart.marts.measures import LOW_SCORE_THRESHOLD
from lakemart.operators.conform import key_not_null_condition, typed
from lakemart.sources.lake import Lake
from lakemart.sources.versions import VersionedTable
from lakemart.streaming.first_arrivals import new_first_arrivals, record_signed_changes
from lakemart.streaming.flows import MicroBatch, Flow, bronze_stream
from lakemart.streaming.sinks import accumulate_batch

WINDOW_DAYS = 7


def live_review_windows(lake: Lake) -> DataFrame:
    """Return the answered review count, average score and low-score count for each window."""
    windows_df = _review_windows_table(lake).read()
    return windows_df.selectExpr(
        "window_start",
        "reviews",
        "double(points) / reviews AS avg_review_score",
        "low_reviews",
    )


def review_window_flows(lake: Lake) -> list[Flow]:
    """Build a flow that counts each review once per window containing its answer date. Windows never close."""
    flow_name = "review_windows"
    dedup_table = VersionedTable(
        lake.stream_state(flow_name) / "counted", REVIEWS.business_key
    )

    def process_batch(arrivals_df: DataFrame, batch: MicroBatch) -> None:
        daily_df = (
            record_signed_changes(dedup_table, arrivals_df, batch)
            .filter("review_score IS NOT NULL AND answered IS NOT NULL")
            .withColumn("points", exact("sign * review_score"))
            .groupBy("answered")
            .agg(
                expr("sum(sign) AS reviews"),
                expr("sum(points) AS points"),
                expr(
                    f"sum(if(review_score <= {LOW_SCORE_THRESHOLD}, sign, 0)) AS low_reviews"
                ),
            )
        )
        window_start_expr = (
            f"explode(sequence(date_sub(answered, {WINDOW_DAYS - 1}), answered))"
        )
        changes_df = daily_df.selectExpr(
            f"{window_start_expr} AS window_start", "reviews", "points", "low_reviews"
        )
        accumulate_batch(
            _review_windows_table(lake), changes_df, batch, keep="reviews > 0"
        )

    reviews_df = (
        typed(bronze_stream(lake, REVIEWS), REVIEWS)
        .filter(key_not_null_condition(REVIEWS))
        .selectExpr("*", "date(review_answer_timestamp) AS answered")
    )
    arrivals_df = new_first_arrivals(
        reviews_df, dedup_table.key, ["answered", "review_score"]
    )
    return [Flow(flow_name, arrivals_df, process_batch, "update")]


def _review_windows_table(lake: Lake) -> VersionedTable:
    return lake.live("review_windows", ("window_start",))

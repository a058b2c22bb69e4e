"""Jobs over the landed order messages: parsing, totals, audits, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import approx, audits, replay, totals
from salesflow.operators.deliveries import (
    accepted, parsed_deliveries, record_orders, rejected)
from salesflow.schemas import DELIVERY_KEY
from salesflow.session import new_run_dir
from salesflow.sources import history, topic
from salesflow.sources.tables import read_table


def order_msgs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_msgs")


def orders_parse(spark: SparkSession, root: str) -> DataFrame:
    """Accepted deliveries with typed fields; see ``order_rejects`` for the rest."""
    return accepted(parsed_deliveries(order_msgs(spark, root)), DELIVERY_KEY)


def order_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose line fails parsing, with the raw line and the reason."""
    return rejected(parsed_deliveries(order_msgs(spark, root)), DELIVERY_KEY)


def orders_parse_double(spark: SparkSession, root: str) -> DataFrame:
    """As ``orders_parse`` with the amount read as a binary double."""
    return accepted(parsed_deliveries(order_msgs(spark, root), amount="double"),
                    DELIVERY_KEY)


def record_totals(spark: SparkSession, root: str) -> DataFrame:
    """Amount and count per day and province, each record counted once."""
    return totals.totals_by(record_orders(order_msgs(spark, root)))


def sales_by_day_province(spark: SparkSession, root: str) -> DataFrame:
    return record_totals(spark, root).select("create_date", "province_id", "sum_amt")


def orders_by_day_province(spark: SparkSession, root: str) -> DataFrame:
    return record_totals(spark, root).select("create_date", "province_id", "order_num")


def grand_total(spark: SparkSession, root: str) -> DataFrame:
    return totals.grand_total(record_orders(order_msgs(spark, root)))


def daily_sales_total(spark: SparkSession, root: str) -> DataFrame:
    return totals.daily_totals(record_orders(order_msgs(spark, root)))


def batch_deltas(spark: SparkSession, root: str) -> DataFrame:
    return totals.batch_deltas(parsed_deliveries(order_msgs(spark, root)))


def replay_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals under the skip-replay rule: the ingest job's batch equivalent."""
    return replay.load_skip_replays(batch_deltas(spark, root))


def _loaded(spark: SparkSession, root: str, rule: str) -> DataFrame:
    """Totals after all batches were loaded into a new history table."""
    path = new_run_dir(spark, f"history-{rule}")
    history.load(batch_deltas(spark, root), path, rule)
    return history.totals(spark, path, rule)


def load_skip_replays(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "skip")


def load_restate_batch(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "restate")


def load_additive(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "additive")


def replay_fold_transactional(spark: SparkSession, root: str) -> DataFrame:
    return replay.fold_transactional(batch_deltas(spark, root))


def replay_fold_opaque(spark: SparkSession, root: str) -> DataFrame:
    return replay.fold_opaque(batch_deltas(spark, root))


def load_mode_divergence(spark: SparkSession, root: str) -> DataFrame:
    return replay.load_mode_divergence(batch_deltas(spark, root))


def replay_audit(spark: SparkSession, root: str) -> DataFrame:
    return replay.replay_audit(order_msgs(spark, root))


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return replay.offset_gaps(order_msgs(spark, root))


def late_orders_by_lag(spark: SparkSession, root: str) -> DataFrame:
    return audits.lag_distribution(record_orders(order_msgs(spark, root), with_arrival=True))


def late_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_share(record_orders(order_msgs(spark, root), with_arrival=True))


def sales_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sales per hour of arrival (earliest delivery) and province.

    Shows how the feed fills up during the day, whatever day the orders
    belong to; each record counts once.
    """
    return audits.arrival_hour_totals(record_orders(order_msgs(spark, root), with_arrival=True))


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_order_ids(record_orders(order_msgs(spark, root)))


def province_code_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.province_code_variants(record_orders(order_msgs(spark, root)))


def latest_amount_by_province(spark: SparkSession, root: str) -> DataFrame:
    return audits.latest_per_province(record_orders(order_msgs(spark, root), with_arrival=True))


def token_groups(spark: SparkSession, root: str) -> DataFrame:
    return audits.word_counts(order_msgs(spark, root))


def approx_distinct_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_ids(record_orders(order_msgs(spark, root)))


def approx_amount_quantiles_by_province(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles(record_orders(order_msgs(spark, root)))


def order_message_export(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders re-encoded as TAB-joined messages keyed by order id.

    The amount is written as plain two-decimal text, so parsing the message
    gives back the same four fields.  The messages are written to a new folder,
    from which they are returned.
    """
    orders = record_orders(order_msgs(spark, root))
    value = F.concat_ws("\t", "order_id", F.col("order_amt").cast("string"),
                        "create_date", "province_id")
    path = new_run_dir(spark, "order-messages")
    topic.write_messages(orders.select(F.col("order_id").alias("msg_key"), value.alias("value")), path)
    return spark.read.schema("msg_key string, value string").parquet(path)



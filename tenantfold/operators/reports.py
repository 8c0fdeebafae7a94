"""Business reports over recharge orders (exact and approximate)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAID = 1  # recharge_order.status of a paid order


def one_row_per_order(orders: DataFrame) -> DataFrame:
    """Rows equal in (tenant, id) are copies of one order; keep one (a partial aggregation)."""
    return orders.dropDuplicates(["tenant", "id"])


def daily_recharge_summary(orders: DataFrame) -> DataFrame:
    """Per (tenant, day, channel): orders, paid orders, paid amount and distinct payers."""
    paid = F.col("status") == PAID
    return (
        one_row_per_order(orders.select("tenant", "id", "creation_time", "pay_channel", "status", "amount", "user_id"))
        .groupBy("tenant", F.to_date("creation_time").alias("day"), "pay_channel")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(paid).alias("paid_orders"),
            F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("paid_amount"),
            F.count_distinct(F.when(paid, F.col("user_id"))).alias("payers"),
        )
    )


def approx_daily_distinct_payers(orders: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per (tenant, day) with a paid order: an estimate of distinct paying members.

    The sketch keeps small sets as they are, so a day with few payers is not a member off;
    with 2**14 buckets, large counts have a standard error below 1 %.
    """
    return (
        orders.filter(F.col("status") == PAID)
        .groupBy("tenant", F.to_date("creation_time").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).cast("long").alias("payers"))
    )


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (tenant, channel): approximate p50, p90 and p99 of paid amounts (one order counted once)."""
    paid = one_row_per_order(
        orders.filter((F.col("status") == PAID) & F.col("amount").isNotNull()).select("tenant", "id", "pay_channel", "amount")
    )
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        paid.groupBy("tenant", "pay_channel")
        .agg(q.alias("_q"))
        .select("tenant", "pay_channel", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )

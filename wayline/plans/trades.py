"""Trades enriched with customer record versions.

Both joins are as-of joins per customer: trades and versions are unioned
into one ordered log per customer and each trade picks up the last version
before it. The scan is bucketed by time so a customer with a large share of
trades is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.operators.scan import KEYED_BUCKET_SECONDS, running_last, running_sum, time_bucket
from wayline.session import scratch_path
from wayline.sources.tables import read_table

#: Side, quantity, ticker and price in dollars and cents.
TRADE_TEXT = r"^(BUY|SELL) ([0-9]+) ([^ ]+) @ ([0-9]+)\.([0-9]{2})$"
ENRICHED_COLUMNS = ["ts", "customer_id", "trade_info", "customer_ts", "customer_info"]


def load_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades; rows equal in every column are copies and count once."""
    return read_table(spark, folder, "trades").dropDuplicates()


def load_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_versions")


def _asof(
    trades: DataFrame, versions: DataFrame, time_col: str, version_tiebreak: list[str], bucket_seconds: int
) -> DataFrame:
    v = versions.select(
        "customer_id",
        F.col(time_col).alias("__t"),
        F.lit(0).alias("__side"),
        *[F.col(c).alias(f"__tb{i}") for i, c in enumerate(version_tiebreak)],
        F.struct(F.col("ts").alias("customer_ts"), "customer_info").alias("__ver"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("string").alias("trade_info"),
    )
    t = trades.select(
        "customer_id",
        F.col(time_col).alias("__t"),
        F.lit(1).alias("__side"),
        *[F.lit(None).cast(versions.schema[c].dataType).alias(f"__tb{i}") for i, c in enumerate(version_tiebreak)],
        F.lit(None).cast("struct<customer_ts:timestamp,customer_info:string>").alias("__ver"),
        "ts", "trade_info",
    )
    log = v.unionByName(t)
    order = ["__t", "__side", *[f"__tb{i}" for i in range(len(version_tiebreak))]]
    scanned = running_last(
        log, ["customer_id"], order, time_bucket("__t", bucket_seconds), F.col("__ver"), "__match", inclusive=True
    )
    return scanned.where(F.col("__side") == 1).select(
        "ts", "customer_id", "trade_info", F.col("__match.customer_ts").alias("customer_ts"),
        F.col("__match.customer_info").alias("customer_info"),
    )


def trades_asof_customer(trades: DataFrame, versions: DataFrame, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    """Each trade with the version of greatest ``ts`` at or before the trade;
    among versions with equal ``ts`` the last to arrive (then the larger
    info) wins. Versions sort before trades at equal times."""
    return _asof(trades, versions, "ts", ["arrival_ts", "customer_info"], bucket_seconds)


def trades_latest_customer(trades: DataFrame, versions: DataFrame, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    """Each trade with the version that had arrived most recently by the
    trade's arrival (ties: larger ``ts``, then larger info)."""
    return _asof(trades, versions, "arrival_ts", ["ts", "customer_info"], bucket_seconds)


def trades_asof_customer_job(spark, folder):
    return trades_asof_customer(load_trades(spark, folder), load_versions(spark, folder))


def trades_latest_customer_job(spark, folder):
    return trades_latest_customer(load_trades(spark, folder), load_versions(spark, folder))


def amount_cents(trade_info: str = "trade_info") -> Column:
    """Quantity times price of a trade's text in cents; null if it does not parse."""
    quantity = F.regexp_extract(trade_info, TRADE_TEXT, 2).try_cast("decimal(18,0)")
    price = F.concat(F.regexp_extract(trade_info, TRADE_TEXT, 4), F.regexp_extract(trade_info, TRADE_TEXT, 5)).try_cast("decimal(18,0)")
    return (quantity * price).try_cast("decimal(18,0)")


def parsed_trades(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(trades, quarantine)``: those whose text gives an amount, and the others."""
    parses = amount_cents().isNotNull()
    return trades.where(parses), trades.where(~parses)


def trade_limit_breaches(trades: DataFrame, versions: DataFrame, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    """Trades that find their customer's turnover of the UTC day above the limit
    in the customer record in force.

    ``trades`` all parse. The turnover counts purchases and sales up to the
    trade's instant, so trades of one instant share it. Trades without a
    record or a limit give no row.
    """
    known = trades_asof_customer(trades, versions, bucket_seconds).withColumn("day", F.to_date("ts"))
    summed = running_sum(
        known, ["customer_id", "day"], ["ts"], time_bucket("ts", bucket_seconds), {"cents": amount_cents()})
    # amounts are never negative, so an instant's last sum is its greatest
    instant = Window.partitionBy("customer_id", "ts")
    turnover = (F.max("cents").over(instant) * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(18,2)")
    limit = F.regexp_extract("customer_info", "(?:^|;)limit=([0-9]+)(?:;|$)", 1).try_cast("bigint")
    found = summed.select("ts", "customer_id", "trade_info", turnover.alias("turnover"), limit.alias("credit_limit"))
    return found.where(F.col("turnover") > F.col("credit_limit"))


def trade_limit_breaches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of limits; trades that do not parse are written to the scratch
    folder's ``unparsed-trades``."""
    trades, quarantine = parsed_trades(load_trades(spark, folder))
    quarantine.write.parquet(scratch_path(spark, "unparsed-trades"))
    return trade_limit_breaches(trades, load_versions(spark, folder))

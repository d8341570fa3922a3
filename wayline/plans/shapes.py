"""Rule-driven pairing of coloured shapes.

For a rule (first, second) and a colour, every item of the first shape waits
until the next item of the second shape, which matches all waiting items at
once. So each waiting item pairs with exactly the first later item of the
second shape: a reverse ordered scan per (colour, rule) finds it. Rules are a
small broadcast table; the scan is bucketed by ``seq`` ranges so a hot
colour spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.broadcast import bounded_broadcast
from wayline.operators.scan import running_last
from wayline.sources.tables import read_table

RULE_BROADCAST_ROWS = 10_000
#: Items per ``seq`` range scanned together.
SEQ_BUCKET = 1_000_000


def in_roles(items: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule_id, color, seq, is_first, is_second`` for each item and each rule
    that it plays a part in, by an equi-join on the shape."""
    first, second = (rules.select("rule_id", F.col(c).alias("shape"), F.lit(c).alias("role")) for c in ("first", "second"))
    roles = first.union(second).where("shape IS NOT NULL").groupBy("rule_id", "shape").agg(F.collect_set("role").alias("roles"))
    parts = items.select("color", "seq", "shape").join(bounded_broadcast(roles, RULE_BROADCAST_ROWS), "shape")
    return parts.select("rule_id", "color", "seq", F.array_contains("roles", "first").alias("is_first"), F.array_contains("roles", "second").alias("is_second"))


def next_second(parts: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``second_seq``, the next item of the rule's second shape."""
    return running_last(
        parts,
        ["color", "rule_id"],
        [F.col("seq").desc()],
        -F.floor(F.col("seq") / F.lit(seq_bucket)),
        F.when(F.col("is_second"), F.col("seq")),
        "second_seq",
        inclusive=False,
    )


def matches(parts: DataFrame) -> DataFrame:
    return parts.where("is_first AND second_seq IS NOT NULL").select("rule_id", "color", F.col("seq").alias("first_seq"), "second_seq")


def rule_pair_matches(items: DataFrame, rules: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    return matches(next_second(in_roles(items, rules), seq_bucket))


def rule_pair_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_pair_matches(read_table(spark, folder, "shape_items"), read_table(spark, folder, "shape_rules"))

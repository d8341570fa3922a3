"""A ledger of quality rules: each rule evaluated once, kept as one bit.

``ledger`` measures every text and stores which rules fail in ``failure_bits``
next to the measurements. A policy is a named, versioned set of rules; it is
applied to the stored bits without reading a text again, and ``ablation``
counts what each rule of a policy changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import SPACE_CLASS, WORD, documents, let

#: Rules in the order of their bits; each fails when its condition holds.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_windows")
#: Rule sets by version; a released version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE_RULES,
    "strict-1": tuple(RULES),
}
#: Low bits of a window's code that hold its position (a text of 2 GB has fewer words).
POSITION_BITS = 30


def bits(rules: tuple[str, ...]) -> int:
    """The bit mask of ``rules``."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def _repeated_positions(words: Column) -> Column:
    """Sorted start positions of the 3-word windows found twice or more.

    Windows are sorted by the upper bits of their hash, with the position in
    the lower bits; neighbours that agree are compared again by the full
    64-bit hash, so the short hash never decides.
    """
    low = (1 << POSITION_BITS) - 1
    positions = lambda ws: F.when(F.size(ws) >= 3, F.sequence(F.lit(0), F.size(ws) - 3)).otherwise(F.array().cast("array<int>"))
    window = lambda ws, i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
    alike = lambda a, b: F.coalesce(a == b, F.lit(False))
    upper = lambda code: F.shiftright(code, POSITION_BITS)

    def neighbours(codes: Column, key) -> Column:
        return F.filter(codes, lambda code, i: alike(key(code), key(F.get(codes, i - 1))) | alike(key(code), key(F.get(codes, i + 1))))

    def repeated(ws: Column) -> Column:
        codes = F.transform(positions(ws), lambda i: window(ws, i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
        near = let(F.sort_array(codes), lambda c: neighbours(c, upper))
        exact = F.transform(near, lambda code: let(code.bitwiseAND(F.lit(low)).cast("int"), lambda i: F.struct(window(ws, i).alias("hash"), i.alias("at"))))
        found = let(F.sort_array(exact), lambda c: neighbours(c, lambda item: item["hash"]))
        return F.sort_array(F.transform(found, lambda item: item["at"]))

    return let(words, repeated)


def _covered_words(starts: Column) -> Column:
    """Words that lie in the 3-word windows starting at sorted ``starts``."""
    return let(starts, lambda s: F.aggregate(
        F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    ))


def measurements(docs: DataFrame) -> DataFrame:
    """Counts per document, all of the whole text; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    removed = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    return docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        (F.char_length(text) - removed(SPACE_CLASS)).cast("long").alias("word_chars"),
        removed(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        removed(r"\p{Lu}").cast("long").alias("n_capitals"),
        let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("all"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("repeated"))).alias("lines"),
        _covered_words(_repeated_positions(words)).alias("n_repeat_words"),
    ).select("*", F.col("lines.all").alias("n_lines"), F.col("lines.repeated").alias("n_dup_lines")).drop("lines")


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements of each document and ``failure_bits``, one bit per rule."""
    failed = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = failed[0]
    for bit in failed[1:]:
        total = total.bitwiseOR(bit)
    return measurements(docs).withColumn("failure_bits", total.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col("failure_bits").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, that fail it alone (and
    would stay without it), and that the whole policy keeps.

    The ledger is first reduced to one count per pattern of bits.
    """
    mask = bits(POLICIES[policy])
    patterns = rows.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask)).alias("pattern")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).cast("long").alias("bit")) for name in POLICIES[policy]])
    each = patterns.select("pattern", "count", F.inline(rules))
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        counted(F.col("pattern").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        counted(F.col("pattern") == F.col("bit")).alias("failed_alone"),
        counted(F.col("pattern") == 0).alias("kept"),
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measurements, whether the base rules fail, and the strict verdict."""
    rows = ledger(documents(spark, folder))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("strict-1").alias("kept"), "failure_bits",
    )

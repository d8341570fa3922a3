"""Language popularity from tagged Q&A posts.

Posts are restricted to the reporting period, copies are removed by id, and
each is split into one row per tag. Copies of a post are equal, so the filter
comes first and reaches the Parquet scan. Tags are matched against a small, fixed language list
that is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.operators.broadcast import bounded_broadcast
from wayline.session import scratch_path
from wayline.sources.bikes import ingest_languages
from wayline.sources.posts_xml import read_posts_xml, write_posts_xml
from wayline.sources.tables import distinct_records, read_table

#: Reporting period, both ends inclusive (UTC).
PERIOD_START = "2010-01-01 00:00:00"
PERIOD_END = "2021-01-01 00:00:00"
#: Calendar years of the per-year ranking.
FIRST_YEAR, LAST_YEAR = 2010, 2020
LANGUAGE_BROADCAST_ROWS = 100_000


def load_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``posts``, copies included."""
    return read_table(spark, folder, "posts", columns)


def load_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language names lower-cased (full Unicode case rules), spaces kept."""
    return read_table(spark, folder, "languages").select(F.lower("name").alias("name"))


def posts_in_period(posts: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Tagged posts created from ``start`` to ``end`` inclusive, copies removed."""
    inside = F.col("creation_date").between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end)))
    return distinct_records(posts.where(F.col("tags").isNotNull() & inside), "posts")


def post_tags(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per post and tag: each text between a '<' and the next '>'."""
    keep = keep or []
    tags = F.regexp_extract_all(F.col("tags"), F.lit("<([^>]*)>"), 1)
    return posts.select("id", *keep, F.explode(F.array_distinct(tags)).alias("tag"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """Posts carrying each tag (case-sensitive) over the reporting period."""
    return post_tags(posts_in_period(posts)).groupBy("tag").agg(F.count("*").alias("count_posts"))


def language_substring_tags(counts: DataFrame, languages: DataFrame) -> DataFrame:
    """Keep tags that some lower-cased language name contains literally.

    The per-tag counts are aggregated first, so the theta semi-join sees one
    row per distinct tag against a broadcast language list.
    """
    langs = bounded_broadcast(languages.select(F.col("name").alias("lang_name")), LANGUAGE_BROADCAST_ROWS)
    return (
        counts.join(langs, F.instr(F.col("lang_name"), F.col("tag")) > 0, "left_semi")
        .select(F.col("tag").alias("language"), "count_posts")
    )


def popularity(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Language tags with their post counts, most used first."""
    return language_substring_tags(tag_counts(posts), languages).orderBy(
        F.desc("count_posts"), F.asc("language")
    )


def top_languages(posts: DataFrame, languages: DataFrame, n: int = 10) -> DataFrame:
    top = language_substring_tags(tag_counts(posts), languages).orderBy(
        F.desc("count_posts"), F.asc("language")
    ).limit(n)
    w = Window.orderBy(F.desc("count_posts"), F.asc("language"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "language", "count_posts")


def top_languages_per_year(posts: DataFrame, languages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used language tags of each year, ranked per year.

    Counting happens per (year, tag) before ranking, so the ranking window
    only sees distinct tags of a year.
    """
    tagged = post_tags(
        posts_in_period(posts, f"{FIRST_YEAR}-01-01 00:00:00", f"{LAST_YEAR}-12-31 23:59:59.999999").withColumn(
            "year", F.year("creation_date")
        ),
        keep=["year"],
    )
    counts = tagged.groupBy("year", "tag").agg(F.count("*").alias("count_posts"))
    langs = bounded_broadcast(languages.select(F.col("name").alias("lang_name")), LANGUAGE_BROADCAST_ROWS)
    matched = counts.join(langs, F.instr(F.col("lang_name"), F.col("tag")) > 0, "left_semi")
    w = Window.partitionBy("year").orderBy(F.desc("count_posts"), F.asc("tag"))
    return (
        matched.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(F.col("year").cast("int").alias("year"), "rank", F.col("tag").alias("language"), "count_posts")
    )


def language_exact_tags(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Counts of tags equal to a language name, ignoring case and padding."""
    tagged = post_tags(posts_in_period(posts)).select("id", F.lower("tag").alias("language"))
    names = bounded_broadcast(
        languages.select(F.trim(F.lower("name"), F.lit(" ")).alias("language")).distinct(),
        LANGUAGE_BROADCAST_ROWS,
    )
    return (
        tagged.join(names, "language", "left_semi")
        .groupBy("language")
        .agg(F.count_distinct("id").alias("count_posts"))
    )


def language_pairs(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Posts that two languages share, and their part of the posts with either.

    Each post gives its languages and their pairs in one pass; a post has few
    tags, so it has few pairs. Counts are summed before the shuffle, and what
    is joined afterwards has a row per language.
    """
    names = bounded_broadcast(
        languages.select(F.trim(F.lower("name"), F.lit(" ")).alias("language")).distinct(), LANGUAGE_BROADCAST_ROWS)
    tagged = post_tags(posts_in_period(posts)).select("id", F.lower("tag").alias("language")).join(names, "language", "left_semi")
    used = tagged.groupBy("id").agg(F.array_sort(F.collect_set("language")).alias("languages"))
    # a language paired with itself counts its posts
    pairs = used.select(F.explode("languages").alias("language_a"), "languages").select("language_a", F.explode("languages").alias("language_b"))
    counts = pairs.where("language_a <= language_b").groupBy("language_a", "language_b").agg(F.count("*").alias("both"))
    own = counts.where("language_a = language_b")
    a, b = own.select("language_a", F.col("both").alias("posts_a")), own.select("language_b", F.col("both").alias("posts_b"))
    shared = counts.where("language_a < language_b").join(a, "language_a").join(b, "language_b")
    return shared.select("language_a", "language_b", "both", (F.col("both") / (F.col("posts_a") + F.col("posts_b") - F.col("both"))).alias("overlap"))


# --- jobs over a table folder ---------------------------------------------------------

_POST_COLS = ["id", "creation_date", "tags"]


def posts_in_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return posts_in_period(load_posts(spark, folder, _POST_COLS)).select("id", "tags")


def post_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    posts = load_posts(spark, folder, ["id", "tags"]).where(F.col("tags").isNotNull())
    return post_tags(distinct_records(posts, "posts"))


def tag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_counts(load_posts(spark, folder, _POST_COLS))


def language_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_exact_tags(load_posts(spark, folder, _POST_COLS), read_table(spark, folder, "languages"))


def top_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_languages(load_posts(spark, folder, _POST_COLS), load_languages(spark, folder))


def top_languages_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_languages_per_year(load_posts(spark, folder, _POST_COLS), load_languages(spark, folder))


def report_parquet_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tag counts as a Parquet report and read the report back."""
    report = scratch_path(spark, "tag-report")
    tag_counts(load_posts(spark, folder, _POST_COLS)).write.parquet(report)
    return spark.read.parquet(report)


def posts_xml_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export every post row as XML and read the dump back into typed posts."""
    dump = scratch_path(spark, "posts-xml")
    write_posts_xml(read_table(spark, folder, "posts"), dump)
    return read_posts_xml(spark, dump)


def language_popularity_report(
    spark: SparkSession, posts_xml: str, languages_csv: str, report: str
) -> DataFrame:
    """The tag report job: posts from an XML dump and languages from a CSV
    list in, a Parquet report at ``report`` out (read back and ordered by
    count, then language)."""
    posts = read_posts_xml(spark, posts_xml, ["id", "creation_date", "tags"])
    popularity(posts, ingest_languages(spark, languages_csv)).write.parquet(report)
    return spark.read.parquet(report).orderBy(F.col("count_posts").desc(), F.col("language"))


def language_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_pairs(load_posts(spark, folder, _POST_COLS), load_languages(spark, folder))

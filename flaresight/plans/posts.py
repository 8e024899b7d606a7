"""Parse scraped lines into dated posts and aggregate them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.functions.dates import real_date
from flaresight.functions.headings import (
    extract_date_tokens,
    day_from_token,
    extract_last_tokens,
    month_number,
    parse_int_token,
)
from flaresight.functions.json_values import INTEGER, STRING, JsonField, read_object
from flaresight.operators.projection import prevent_filter_pushdown
from flaresight.operators.validation import (
    filter_valid_rows,
    drop_null_rows,
    first_null_field,
)

DATED_POST_FIELDS = ("urllink", "isvideo", "month", "day", "year", "post_date")

# 2 ** 14 registers give a standard error of 0.8%, and small groups are counted exactly.
HLL_PRECISION_BITS = 14


def parse_heading_dates(posts: DataFrame) -> DataFrame:
    """Parse ``metadata`` into ``month``, ``day``, ``year`` and ``post_date`` columns.

    ``reason`` records why parsing failed. A nonexistent date such as Feb 30 still parses; only its
    ``post_date`` is null.
    """
    month, day, year = extract_date_tokens(F.col("_tokens"))
    date_parts = {
        "month": month_number(month),
        "day": day_from_token(day),
        "year": parse_int_token(year),
    }
    checks = {"metadata": F.col("metadata"), "too_short": month} | {
        p: F.col(p) for p in date_parts
    }
    return (
        posts.withColumn("_tokens", extract_last_tokens(F.col("metadata")))
        .withColumns(date_parts)
        .withColumn("post_date", real_date(F.col("year"), F.col("month"), F.col("day")))
        .withColumn("reason", first_null_field(checks))
        .drop("_tokens")
    )


def parse_post_lines(
    lines: DataFrame, extra_fields: Mapping[str, JsonField] | None = None
) -> DataFrame:
    """Parse JSON lines into dated posts. Invalid rows keep the raw ``line`` and get a ``reason``.

    Any ``extra_fields`` are parsed in the same pass and added as columns.
    """
    extra_fields = extra_fields or {}
    json_fields = {
        "urllink": STRING,
        "isvideo": INTEGER,
        "metadata": STRING,
        **extra_fields,
    }
    isvideo = F.col("isvideo")
    extracted = (
        lines.withColumn("_post", read_object(F.col("line"), json_fields))
        .select("*", "_post.*")
        .withColumn("isvideo", F.when(isvideo.isin(0, 1), isvideo.cast("int")))
    )
    checks = {
        "not_json": F.col("_post"),
        "urllink": F.col("urllink"),
        "isvideo": isvideo,
    }
    parsed = (
        parse_heading_dates(extracted)
        .withColumn("reason", F.coalesce(first_null_field(checks), "reason"))
        .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        .drop("_post", *{"metadata"} - extra_fields.keys())
    )
    return prevent_filter_pushdown(
        parsed, [*DATED_POST_FIELDS, *extra_fields, "line", "reason"]
    )


def valid_posts(lines: DataFrame) -> DataFrame:
    """Return the valid posts with a parseable date, including duplicates."""
    return filter_valid_rows(parse_post_lines(lines)).drop("line")


def calendar_posts(lines: DataFrame) -> DataFrame:
    """Return the valid posts whose date exists in the calendar."""
    return drop_null_rows(valid_posts(lines), ["post_date"])


def rollup_posts_by_month(posts: DataFrame) -> DataFrame:
    """Aggregate line count, distinct posts and video share over a cube of year and month."""
    return posts.cube("year", "month").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("urllink").alias("n_posts"),
        F.avg("isvideo").alias("video_share"),
    )


def estimate_distinct_posts(posts: DataFrame) -> DataFrame:
    """Count lines and estimate distinct posts per hashtag, both by year and across all years.

    Only HyperLogLog sketches are shuffled, and the yearly sketches are merged for the totals.
    """
    yearly = posts.groupBy("hashtag", "year").agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg(F.xxhash64("urllink"), HLL_PRECISION_BITS).alias("sketch"),
    )
    return yearly.groupingSets(
        [["hashtag", "year"], ["hashtag"]], "hashtag", "year"
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_posts"),
    )

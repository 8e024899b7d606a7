"""Entry point for the four main pipeline steps. Each reads the stored output of earlier steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.jobs.flares import load_validated_catalogue
from flaresight.jobs.matching import MATCHED_POST_FIELDS
from flaresight.jobs.month_models import count_bagged_predictions
from flaresight.jobs.posts import extract_posts, screened_posts
from flaresight.jobs.result import JobResult
from flaresight.operators.projection import union_by_name
from flaresight.operators.splitting import SEED, split_weighted_rows
from flaresight.operators.validation import (
    filter_valid_rows,
    first_null_field,
    quarantine,
    filter_rejected_rows,
)
from flaresight.plans import matching
from flaresight.plans.flares import filter_strong, labelled_flares, with_calendar_day
from flaresight.plans.records import TEST_SHARE
from flaresight.schemas import MONTH_FEATURES, MONTHS, RECORD_FIELDS
from flaresight.sources.folders import publish
from flaresight.sources.tables import local_table, ensure_min_partitions, write_table

SAMPLING_RATE = 0.8
STEPS = ("1_labels", "2_posts", "3_matches", "4_months")


def run_all_steps(
    spark: SparkSession,
    catalogue: str,
    links: str,
    pages: str,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Label flares, extract posts, match them and predict months; rerun to resume.

    Each step's folder is published only on completion, and published steps are skipped on reruns.
    """
    labels, posts, matches, months = (f"{output}/{step}" for step in STEPS)
    publish(
        spark,
        labels,
        lambda folder: _run_labelling_step(spark, catalogue, folder, strict),
    )
    publish(
        spark, posts, lambda folder: extract_posts(spark, links, pages, folder, strict)
    )
    publish(spark, matches, lambda folder: _match(spark, labels, posts, folder, strict))
    publish(
        spark,
        months,
        lambda folder: _run_prediction_step(spark, matches, folder, strict),
    )
    summary_df = _build_summary(spark, matches, months)
    return JobResult(summary_df, {"Months": summary_df.orderBy("month")})


def _run_labelling_step(
    spark: SparkSession, catalogue: str, output: str, strict: bool
) -> None:
    flares_df = labelled_flares(
        load_validated_catalogue(spark, catalogue, output, strict)
    )
    flares_df.write.parquet(f"{output}/labelled_flares")


def _match(
    spark: SparkSession, labels: str, posts: str, output: str, strict: bool
) -> None:
    strong_df = filter_strong(spark.read.parquet(f"{labels}/labelled_flares"))
    validated_df = strong_df.withColumn(
        "reason", first_null_field({"no_date": F.col("flare_date")})
    )
    quarantine(
        filter_rejected_rows(validated_df), f"{output}/quarantine/flares", strict
    )
    lines_df = ensure_min_partitions(spark.read.text(f"{posts}/posts")).toDF("line")
    posts_df = screened_posts(lines_df, output, strict, *MATCHED_POST_FIELDS)

    flares_df = with_calendar_day(strong_df)
    match_counts_df = matching.count_matching_posts(flares_df, posts_df)
    match_counts_df.select(*matching.match_fields(), "n_posts").write.parquet(
        f"{output}/matches"
    )
    matching.count_both_sides(flares_df, posts_df, ["month"]).write.parquet(
        f"{output}/inputs"
    )


def _run_prediction_step(
    spark: SparkSession, matches: str, output: str, strict: bool
) -> None:
    matches_df = spark.read.parquet(f"{matches}/matches")
    validated_df = matches_df.withColumn(
        "reason", first_null_field({c: F.col(c) for c in matches_df.columns})
    )
    quarantine(
        filter_rejected_rows(validated_df), f"{output}/quarantine/matches", strict
    )

    weighted_df = (
        filter_valid_rows(validated_df)
        .groupBy(*RECORD_FIELDS)
        .agg(F.sum("n_posts").alias("n_copies"))
    )
    split_df = write_table(
        split_weighted_rows(weighted_df, RECORD_FIELDS, "n_copies", TEST_SHARE),
        f"{output}/records",
    )
    counts_df = count_bagged_predictions(split_df, [SAMPLING_RATE], SEED)
    counts_df.write.parquet(f"{output}/predicted_months")


def _build_summary(spark: SparkSession, matches: str, months: str) -> DataFrame:
    month = F.col("imonth").alias("month")
    counts_df = union_by_name(
        local_table(spark, [(number,) for number in MONTHS], "month int"),
        spark.read.parquet(f"{matches}/inputs").withColumnRenamed(
            "n_flares", "n_strong"
        ),
        spark.read.parquet(f"{matches}/matches").select(
            month, F.col("n_posts").alias("n_matches")
        ),
        spark.read.parquet(f"{months}/records")
        .groupBy(month)
        .agg(
            F.count_distinct(*MONTH_FEATURES).alias("n_distinct"),
            F.count_if(F.col("split") == "test").alias("n_test"),
        ),
        spark.read.parquet(f"{months}/predicted_months").select(
            F.col("predicted_month").alias("month"), F.col("n").alias("n_predicted")
        ),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts_df.columns[1:]
    )
    return counts_df.groupBy("month").agg(*totals)

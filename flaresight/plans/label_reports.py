"""Reports on the catalogue's ids, its measures and the labelling rules."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaresight.functions.rules import first_matching_rule_number, label_by_rules
from flaresight.operators.ordering import (
    compute_range_bounds,
    running_totals,
    top_n_per_group,
)
from flaresight.operators.projection import union_by_name
from flaresight.operators.validation import drop_null_rows
from flaresight.plans.flares import (
    STRONG,
    WEAK,
    Thresholds,
    is_valid_flare,
    parse_flares,
)
from flaresight.schemas import MEASURES
from flaresight.sources.tables import local_table

BAND_COLUMNS = ("lpeakenergy", "hpeakenergy")
PEAK_THRESHOLD_GRID = (25, 50, 100, 200, 400)
TOTAL_THRESHOLD_GRID = (7_500, 15_000, 30_000, 60_000, 120_000)
PERCENTILES = (1, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _rows_with_flare_id(catalogue: DataFrame) -> DataFrame:
    """Return catalogue rows that have an id, with null ``label`` and ``version`` if invalid."""
    df = drop_null_rows(catalogue, ["flareid"]).withColumn("valid", is_valid_flare())
    return parse_flares(df).select(
        "flareid",
        "row_id",
        "flare_date",
        F.when(F.col("valid"), F.col("label")).alias("label"),
        F.when(F.col("valid"), F.struct(*MEASURES)).alias("version"),
    )


def find_duplicate_ids(catalogue: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Find ids duplicated in either table and summarise conflicts among their catalogue rows."""
    n_catalogue = F.count("row_id")
    n_reviewed = F.count("*") - n_catalogue
    n_labels = F.coalesce(F.max("label") - F.min("label") + 1, F.lit(0)).cast("bigint")
    return (
        union_by_name(
            _rows_with_flare_id(catalogue), drop_null_rows(reviewed.select("flareid"))
        )
        .groupBy("flareid")
        .agg(
            n_catalogue.alias("n_catalogue"),
            n_reviewed.alias("n_reviewed"),
            (n_catalogue * n_reviewed).alias("n_joined"),
            F.count_distinct("flare_date").alias("n_dates"),
            F.count_distinct("version").alias("n_versions"),
            n_labels.alias("n_labels"),
        )
        .filter(F.greatest("n_catalogue", "n_reviewed") > 1)
    )


def compute_label_agreement(catalogue: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Count flare ids by rule-based and reviewed label: strong, weak, mixed or none."""

    def aggregate_labels(label: Column) -> Column:
        return (
            F.when(F.min(label) == STRONG, "strong")
            .when(F.max(label) == WEAK, "weak")
            .when(F.max(label).isNull(), "none")
            .otherwise("mixed")
        )

    reviewed_label = F.when(F.col("label").isin(WEAK, STRONG), F.col("label")).alias(
        "review"
    )
    reviews = drop_null_rows(reviewed, ["flareid"]).select("flareid", reviewed_label)
    return (
        union_by_name(_rows_with_flare_id(catalogue), reviews)
        .groupBy("flareid")
        .agg(
            aggregate_labels(F.col("label")).alias("rule_verdict"),
            aggregate_labels(F.col("review")).alias("reviewed_verdict"),
        )
        .groupBy("rule_verdict", "reviewed_verdict")
        .agg(F.count("*").alias("n_flares"))
    )


def rule_breakdown(
    flares: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute flare count, band share, mean duration and median total per band and matched rule.

    The exact median uses cumulative counts over distinct totals, so no task holds an entire band.
    """
    group_cols = [*BAND_COLUMNS, "rule_no", "label"]
    value_counts = (
        flares.withColumn("rule_no", first_matching_rule_number(thresholds.rules()))
        .groupBy(*group_cols, "totalpeakcnts")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("dursec").cast("double")).alias("dursec"),
        )
    )
    ranked = running_totals(
        value_counts,
        ["totalpeakcnts"],
        {"rank": F.col("n"), "seconds": F.col("dursec")},
        group_cols,
        cuts=compute_range_bounds(flares, "totalpeakcnts"),
    )
    group_size = F.col("rank_overall")
    spans_median = group_size.between(
        2 * (F.col("rank") - F.col("n")), 2 * F.col("rank")
    )
    group_stats = ranked.groupBy(*group_cols).agg(
        F.max(group_size).alias("n_flares"),
        F.max_by(F.col("seconds") / group_size, "rank").alias("mean_dursec"),
        F.avg(F.when(spans_median, F.col("totalpeakcnts"))).alias(
            "median_totalpeakcnts"
        ),
    )
    share = F.col("n_flares") / F.sum("n_flares").over(
        Window.partitionBy(*BAND_COLUMNS)
    )
    return group_stats.select(
        *group_cols,
        "n_flares",
        share.alias("band_share"),
        "mean_dursec",
        "median_totalpeakcnts",
    )


def threshold_sweep(
    flares: DataFrame,
    peak_grid: Sequence[int] = PEAK_THRESHOLD_GRID,
    total_grid: Sequence[int] = TOTAL_THRESHOLD_GRID,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count strong flares and label changes for each pair of count thresholds in a single scan.

    Flares are pre-aggregated by the highest thresholds they meet, so the size of the intermediate
    table depends only on the grid.
    """

    def bucket_by_threshold(name: str, limits: Sequence[int]) -> Column:
        cases = (
            F.when(F.col(name) >= limit, limit)
            for limit in sorted(limits, reverse=True)
        )
        return F.coalesce(*cases).alias(name)

    band_label = label_by_rules(thresholds.rules()[:-1], default=None).alias(
        "band_label"
    )
    bucket_counts = flares.groupBy(
        "label",
        band_label,
        bucket_by_threshold("peakcpers", peak_grid),
        bucket_by_threshold("totalpeakcnts", total_grid),
    ).count()
    grid = F.array(
        *(
            F.struct(F.lit(peak).alias("min_peak"), F.lit(total).alias("min_total"))
            for peak, total in product(peak_grid, total_grid)
        )
    )
    meets_thresholds = (F.col("peakcpers") >= F.col("min_peak")) & (
        F.col("totalpeakcnts") >= F.col("min_total")
    )
    new_label = F.coalesce(
        "band_label", F.when(meets_thresholds, STRONG).otherwise(WEAK)
    )
    changes = {
        "n_strong": new_label == STRONG,
        "n_gained": new_label > F.col("label"),
        "n_lost": new_label < F.col("label"),
    }
    zero_count_df = local_table(flares.sparkSession, [(0,)], "count bigint")
    return (
        union_by_name(bucket_counts, zero_count_df)
        .select("*", F.inline(grid))
        .groupBy("min_peak", "min_total")
        .agg(
            *(
                F.sum(F.when(c, F.col("count")).otherwise(0)).alias(n)
                for n, c in changes.items()
            )
        )
    )


def strongest_by_month(flares: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` dated flares by total counts per year and month, deduplicated by id."""
    sort_key = F.struct("totalpeakcnts", F.bitwise_not("row_id"))
    best_row = F.max_by(F.struct("row_id", "flare_date", "totalpeakcnts"), sort_key)
    deduplicated = (
        flares.groupBy(F.year("flare_date").alias("year"), "month", "flareid")
        .agg(best_row.alias("best"))
        .select("year", "month", "flareid", "best.*")
    )
    order_by = [F.desc("totalpeakcnts"), F.asc("row_id")]
    return top_n_per_group(
        deduplicated, ["year", "month"], order_by, n, "flare_rank"
    ).select(
        "year",
        "month",
        "flare_rank",
        "row_id",
        "flareid",
        "flare_date",
        "totalpeakcnts",
    )


def measure_quantiles(
    flares: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each measure per label in a single pass using mergeable sketches."""
    probs = [percentile / 100 for percentile in percentiles]
    quantiles = flares.groupBy("label").agg(
        F.count("*").alias("n"),
        *(
            F.percentile_approx(name, probs, QUANTILE_ACCURACY).alias(name)
            for name in MEASURES
        ),
    )
    return (
        quantiles.unpivot(["label", "n"], list(MEASURES), "measure", "estimate")
        .withColumn("percent", F.lit(list(percentiles)))
        .select("label", "measure", "n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("label", "measure", "percent", "n", "estimate")
    )

"""Test generic operators against plain Python, using skewed data (one key has 1/3 of the rows)."""

import math
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flaresight.operators import joins, metrics, ordering, splitting
from flaresight.operators.features import Scaler, square_features
from flaresight.operators.validation import enforce_schema
from flaresight.sources.tables import local_table
from tests.compare import assert_same_rows


def create_skewed_df(spark, size=30_000):
    """Create ``id`` and ``key`` columns, with ``key`` 0 in 1/3 of the rows and null in 1/10."""
    key = F.when(F.col("id") < size / 3, 0).when(F.col("id") < size * 0.9, F.col("id"))
    return spark.range(size).withColumn("key", key)


def get_largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@settings(max_examples=6)
@given(st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 50)))
def test_row_index_has_no_gaps(spark, ids):
    df = local_table(spark, [(value,) for value in ids], "id bigint")
    indexed_df = ordering.add_row_index(df, ["id"], start=0)
    assert sorted(indexed_df.collect()) == list(enumerate(sorted(ids)))


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_per_group(spark, descending):
    rng = Random(2)
    groups = {
        key: sorted(rng.sample(range(500), 90), reverse=descending)
        for key in ("a", None)
    }
    df = local_table(
        spark, [(k, x) for k, xs in groups.items() for x in xs], "key string, x int"
    )
    totals_df = ordering.running_totals(
        df, ["x"], {"sum": F.col("x")}, ["key"], descending
    )
    assert set(totals_df.collect()) == {
        (key, x, total, sum(xs))
        for key, xs in groups.items()
        for x, total in zip(xs, accumulate(xs))
    }


def test_row_index_distributes_single_group_across_partitions(spark, as_if_large):
    assert (
        get_largest_partition_fraction(
            ordering.add_row_index(spark.range(30_000), ["id"])
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    right_rows = [(0, "a"), (0, "b"), (20_000, "c"), (None, "d")]
    left = create_skewed_df(spark)
    right = local_table(spark, right_rows, "key long, x string")
    assert_same_rows(
        joins.salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_salted_join_reduces_partition_skew(spark, as_if_large):
    left = create_skewed_df(spark)
    right = spark.range(30_000).select(F.col("id").alias("key"))
    assert get_largest_partition_fraction(left.join(right, "key")) > 1 / 3
    assert (
        get_largest_partition_fraction(joins.salted_join(left, right, ["key"])) < 0.22
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.salted_join(
            create_skewed_df(spark), local_table(spark, [(0,)], "key int"), ["key"]
        )


def test_broadcast_or_salted_join_broadcasts_only_small_tables(spark, capsys):
    left = create_skewed_df(spark)
    right = spark.range(10).select(F.col("id").alias("key"))
    for row_count, should_broadcast in ((10, True), (joins.BROADCAST_ROWS + 1, False)):
        joined_df = joins.broadcast_or_salted_join(left, right, row_count, ["key"])
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == should_broadcast
        assert joined_df.count() == 10_000


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": joins.COPIES_PER_CHUNK, "hot": 1_000_001}
    repeated_df = joins.repeat_rows(
        local_table(spark, counts.items(), "name string, n long"), "n"
    )
    assert Counter(dict(repeated_df.groupBy("name").count().collect())) == Counter(
        counts
    )
    assert get_largest_partition_fraction(repeated_df) < 0.2


def test_join_next_event_matches_earliest_event_in_window(spark):
    rng = Random(3)
    rows = [(i, rng.choice("aab"), rng.randint(-200, 200)) for i in range(300)]
    events = [(i, rng.choice("abc"), 5 * rng.randint(-40, 40)) for i in range(90)]
    expected = set()
    for row_id, key, time in rows:
        waits = [
            (t - time, event)
            for event, k, t in events
            if k == key and 0 <= t - time <= 10
        ]
        expected |= {(row_id, *min(waits))} if waits else set()
    joined_df = joins.join_next_event(
        local_table(spark, rows, "id long, key string, time long"),
        local_table(spark, events * 2, "event long, key string, time long"),
        "key",
        "time",
        "event",
        within=10,
    )
    assert sorted(joined_df.select("id", "wait", "event").collect()) == sorted(expected)


def test_split_is_complete_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    split = splitting.split_train_test(df, ["id"], 0.2)
    train = splitting.filter_split(split, "train")
    test = splitting.filter_split(split, "test")
    assert abs(test.count() - 4_000) < 2 * math.sqrt(20_000)
    assert_same_rows(splitting.union_splits(train, test), split)
    assert_same_rows(splitting.split_train_test(df.repartition(5), ["id"], 0.2), split)
    assert (
        splitting.split_train_test(df, ["id"], 0.2, seed=2).exceptAll(split).count()
        > 5_000
    )


def test_folds_are_independent_of_train_test_split(spark):
    train = splitting.filter_split(
        splitting.split_train_test(spark.range(20_000), ["id"], 0.2), "train"
    )
    sizes = dict(
        splitting.assign_random_folds(train, ["id"]).groupBy("fold").count().collect()
    )
    assert sizes == {fold: pytest.approx(3_200, rel=0.07) for fold in range(5)}


@pytest.mark.parametrize("copies", [1, 3, 10**12])
def test_weighted_rows_split_like_repeated_rows(spark, copies):
    df = spark.range(20_000).withColumn("n", F.lit(copies))
    sizes = dict(
        splitting.split_weighted_rows(df, ["id"], "n", 0.2)
        .groupBy("split")
        .count()
        .collect()
    )
    assert sizes["test"] / 20_000 == pytest.approx(1 - 0.8**copies, abs=0.015)
    assert sizes["train"] / 20_000 == pytest.approx(1 - 0.2**copies, abs=0.015)
    assert copies > 1 or sum(sizes.values()) == 20_000


def test_roc_auc_matches_pairwise_reference(spark):
    rng = Random(4)
    samplers = {
        "smooth": lambda label: rng.gauss(label, 1),
        "tied": lambda label: float(rng.randint(0, 2 + label)),
        "crowded": lambda label: 0.5 + 1e-12 * rng.gauss(label, 1),
        "constant": lambda label: 0.5,
    }
    scores = {
        (group, label): [sampler(label) for _ in range(size)]
        for group, sampler in samplers.items()
        for label, size in ((0, 3_000), (1, 70))
    }
    expected = {"one label": None}
    for group in samplers:
        u_stat = sum(
            (p > n) + (p == n) / 2 for p in scores[group, 1] for n in scores[group, 0]
        )
        expected[group] = u_stat / (3_000 * 70)
    rows = [(*key, score) for key, values in scores.items() for score in values]
    df = local_table(
        spark, [*rows, ("one label", 1, 0.5)], "g string, label int, score double"
    )

    for auc_fn, tol in (
        (metrics.area_under_roc, 1e-12),
        (metrics.approx_area_under_roc, 0.004),
    ):
        auc_by_group = dict(auc_fn(df, ["g"]).select("g", "auc").collect())
        assert auc_by_group == pytest.approx(expected, abs=tol)


def test_select_best_params_breaks_ties_by_smallest_candidate(spark):
    scores = [("a", 0, 0.5), ("a", 1, 0.7), ("a", 1, None), ("a", 2, 0.7 + 1e-13)]
    scores += [("b", 4, None), ("b", 3, None), ("c", 0, None), ("c", 1, 0.0)]
    df = local_table(spark, scores, "run string, candidate int, score double")
    best_df = metrics.select_best_params(df, "score", ["run"]).select(
        "run", "candidate", "n_tied"
    )
    assert sorted(best_df.collect()) == [("a", 1, 2), ("b", 3, 2), ("c", 1, 1)]


def test_squares_do_not_overflow_and_constants_scale_to_zero(spark):
    df = local_table(spark, [(4_000_000_000, 7), (0, 7)], "big bigint, same bigint")
    features = square_features(df.columns)
    scaled = Scaler.fit(df, features).standardize(features)
    assert df.select(*features).first() == (4e9, 1.6e19, 7.0, 49.0)
    assert list(df.select(*scaled).first()) == pytest.approx([0.5**0.5, 0.5**0.5, 0, 0])


def test_required_fields_are_enforced(spark):
    df = local_table(spark, [("1", None)], "a string, b string")
    assert enforce_schema(df, "b int, a bigint not null, c date").collect() == [
        (None, 1, None)
    ]
    with pytest.raises(SparkRuntimeException, match="required field b"):
        enforce_schema(df, "a int, b int not null").collect()

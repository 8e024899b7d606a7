"""Deterministic train/test splits and folds. Assignment depends on row keys, not row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.functions.numbers import deterministic_uniform
from flaresight.operators.ordering import add_row_index, get_num_ranges

SEED = 1
FOLDS = 5


def split_train_test(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split``, sampling each key independently at ``test_fraction`` for test."""
    is_test = deterministic_uniform(keys, seed, "split") < test_fraction
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def split_weighted_rows(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    test_fraction: float,
    seed: int = SEED,
) -> DataFrame:
    """Return each split's distinct ``keys`` as if every copy of a row were assigned independently.

    A row with k copies in ``count_col`` is test-only with probability ``test_fraction ** k``,
    train-only with probability ``(1 - test_fraction) ** k``, and otherwise in both splits. The
    copies are never materialized.
    """
    draw = deterministic_uniform(keys, seed, "split")
    splits = (
        F.when(draw < F.pow(test_fraction, count_col), F.lit(["test"]))
        .when(draw >= 1 - F.pow(1 - test_fraction, count_col), F.lit(["train"]))
        .otherwise(F.lit(["train", "test"]))
    )
    return df.select(F.explode(splits).alias("split"), *keys)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows without the ``split`` column."""
    return df.filter(F.col("split") == split).drop("split")


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a ``split`` column and keeping duplicates."""
    tagged_test_df = test_df.withColumn("split", F.lit("test"))
    return train_df.withColumn("split", F.lit("train")).unionByName(tagged_test_df)


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns`` with their row counts in ``n_copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n_copies"))


def assign_random_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column, sampled uniformly and independently per key."""
    return df.withColumn(
        "fold", (deterministic_uniform(keys, seed, "fold") * num_folds).cast("int")
    )


def assign_stratified_folds(
    df: DataFrame, keys: Sequence[str], label_col: str, num_folds: int = FOLDS
) -> DataFrame:
    """Add a ``fold`` column such that fold sizes differ by at most one within each label.

    Rows are assigned round-robin, ordered by a fixed hash of ``keys``. The hashes are uniform, so
    even a heavily skewed label is indexed across all tasks. ``df`` is read twice.
    """
    indexed = _with_hash_order_index(df, keys, 0, "deal", by=[label_col])
    return indexed.select(
        *df.columns, (F.col("_place") % num_folds).cast("int").alias("fold")
    )


def permute_columns(
    df: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Jointly permute the values of ``columns`` across rows. Input rows must be distinct."""
    base = _with_hash_order_index(df, df.columns, seed, "take").drop(*columns)
    permuted = _with_hash_order_index(df, df.columns, seed, f"give {columns}").select(
        "_place", *columns
    )
    return base.join(permuted, "_place").select(*df.columns)


def _with_hash_order_index(
    df: DataFrame, keys: Sequence[str], seed: int, salt: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_place``, a 0-based index within each ``by`` group, ordered by a hash of ``keys``."""
    num_ranges = get_num_ranges(df)
    cuts = [i / num_ranges for i in range(1, num_ranges)]
    hashed = df.withColumn("_order", deterministic_uniform(keys, seed, salt))
    indexed = add_row_index(
        hashed, ["_order", *keys], "_place", start=0, by=by, cuts=cuts
    )
    return indexed.drop("_order")

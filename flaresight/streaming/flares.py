"""Label flares from a catalogue stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.operators.validation import filter_rejected_rows
from flaresight.plans.flares import STRONG, validate_catalogue, labelled_flares
from flaresight.schemas import FLARE_FEATURES
from flaresight.sources.append_table import AppendTable
from flaresight.sources.merge_table import MergeTable
from flaresight.streaming.batches import RunningStream, start_foreach_batch

LABEL_SCHEMA = """
    flareid bigint, row_id bigint, received_at timestamp, label int,
    n_versions bigint, ever_strong boolean
"""


def _merge_versions(versions: DataFrame) -> DataFrame:
    merged_df = versions.groupBy("flareid").agg(
        F.max(F.struct("received_at", "row_id", "label")).alias("last"),
        F.sum("n_versions").alias("n_versions"),
        F.bool_or("ever_strong").alias("ever_strong"),
    )
    return merged_df.select(
        "flareid",
        "last.row_id",
        "last.received_at",
        "last.label",
        "n_versions",
        "ever_strong",
    )


def label_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table that :func:`track_labels` maintains in ``output_dir``."""
    return MergeTable(spark, f"{output_dir}/labels", LABEL_SCHEMA, _merge_versions)


def track_labels(
    catalogue_df: DataFrame, output_dir: str, trigger_interval: str = ""
) -> RunningStream:
    """Upsert each flare's latest label, version count and whether it was ever labelled strong."""
    spark = catalogue_df.sparkSession
    labels = label_table(spark, output_dir)
    quarantine = AppendTable(spark, f"{output_dir}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            batch_id, filter_rejected_rows(validate_catalogue(batch_df, FLARE_FEATURES))
        )
        history_columns = {
            "n_versions": F.lit(1),
            "ever_strong": F.col("label") == STRONG,
        }
        labels.apply(
            f"batch-{batch_id}", labelled_flares(batch_df).withColumns(history_columns)
        )

    return RunningStream(
        start_foreach_batch(catalogue_df, process_batch, output_dir, trigger_interval),
        labels.read,
    )

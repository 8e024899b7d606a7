"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage consumes the output of the previous stage. All stages except the last pass retained rows
through unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flaresight.llm.decontamination import decontaminate
from flaresight.llm.frames import limit_arrow_batches
from flaresight.llm.jaccard_join import drop_near_duplicates
from flaresight.llm.language_id import fit_language_model, filter_by_language
from flaresight.llm.mixing import mix_documents, plan_mix
from flaresight.llm.queries import (
    export_tokens,
    load_multilingual_vocabulary,
    read_corpus_table,
    rotating_weights,
)
from flaresight.sources.scratch import scratch_path
from flaresight.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop low-scoring texts.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are scored like any
    other. If no row has a language label, all texts containing letters are kept.
    """
    limit_arrow_batches(spark)
    return filter_by_language(
        docs, fit_language_model(docs, load_multilingual_vocabulary()), min_score=0.5
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Clusters are connected components at a Jaccard threshold of 0.8 on five-word shingles. Null ids
    sort last, exact duplicate rows are kept once, and all rows without words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three epochs, to match the target source weights.

    A null source is treated as a separate source, rows without words are dropped, and duplicate
    rows are sampled identically.
    """
    return mix_documents(
        docs, plan_mix(docs, rotating_weights, total_share=1.0, max_epochs=3)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return each row's location. Null text is treated as empty.

    Files are written to the new folder configured by ``spark.flaresight.tokenFolder`` or, if unset,
    to scratch space that lasts for the lifetime of the application.
    """
    folder = spark.conf.get("spark.flaresight.tokenFolder", None)
    return export_tokens(docs, folder or scratch_path(spark, "tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs

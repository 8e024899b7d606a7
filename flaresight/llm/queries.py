"""Queries that run each corpus operator on the full tables in a data directory.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.llm.decontamination import find_leaks, flag_leaks
from flaresight.llm.frames import limit_arrow_batches
from flaresight.llm.jaccard_join import find_near_duplicate_groups
from flaresight.llm.language_id import (
    Vocabulary,
    fit_language_model,
    identify_languages,
)
from flaresight.llm.mixing import Weights, compute_mix_decisions, plan_mix
from flaresight.llm.quality import fit_line_labeller, evaluate_quality
from flaresight.llm.substring_dedup import remove_duplicate_substrings
from flaresight.llm.token_files import read_token_files, write_token_files
from flaresight.llm.toxicity import fit_toxicity, score_toxicity
from flaresight.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    build_url_index,
    apply_url_rules,
)
from flaresight.llm.warc import read_urls, write_archive
from flaresight.sources.scratch import scratch_path
from flaresight.sources.tables import local_table, ensure_min_partitions, table_path

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table.

    Every corpus job calls this first, so it also applies :func:`limit_arrow_batches` to the session.
    """
    limit_arrow_batches(spark)
    df = spark.read.parquet(table_path(data_dir, table_name))
    return ensure_min_partitions(df) if table_name == "documents" else df


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_vocabulary() -> Vocabulary:
    """Load the public vocabulary used for language identification."""
    return Vocabulary.from_rank_file(_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def rotating_weights(sources: list[str | None]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def export_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write byte-level BPE ids, ending each document with 0, and return per-document metadata."""
    write_token_files(docs, path, _tokenizer_path("byte_bpe_50k.json"), end_id=0)
    tokens = read_token_files(docs.sparkSession, path, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in :data:`URL_RULES` and verdict."""
    rules = local_table(spark, URL_RULES, RULE_SCHEMA)
    index = build_url_index(rules, scratch_path(spark, "url_index"))
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), index)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a digest of each remaining text."""
    deduped = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    normalized = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the most overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_leaks(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return export_tokens(docs, scratch_path(spark, "tokens"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule counts, content share and quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labeller = fit_line_labeller(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = evaluate_quality(docs, labeller)
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and look up each page's record through its index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    path = scratch_path(spark, "archive")
    write_archive(pages, path, min_revisit_bytes=0)
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    records = read_urls(pages, path)
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.85, four-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, width=4, threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = fit_language_model(docs.filter(~held_out), load_multilingual_vocabulary())
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with rotating weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, rotating_weights, total_share=1.0, max_epochs=3)
    sources = [
        (source, size, plan.targets[source])
        for source, size in plan.source_sizes.items()
    ]
    sources = local_table(
        spark, sources, "name string, source_size bigint, target double"
    )
    return (
        compute_mix_decisions(docs, plan)
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )

"""Mix sources to target weights, where a document may belong to multiple sources.

Word counts are aggregated by *pattern*, the set of sources a document belongs to, and a min-cost
flow (``source_flow``) allocates each pattern's words to its sources. A pattern's documents are then
ordered by a seeded hash (``draw``) and repeated for each epoch, and its sources are assigned
consecutive segments of that sequence.

Only the segment boundaries are computed. Each document's assignment then follows from its own hash,
which avoids shuffling text or sorting an entire source in a single task.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flaresight.llm.frames import map_text_column
from flaresight.llm.source_flow import compute_capped_targets, solve_min_cost_flow
from flaresight.llm.spans import Spans
from flaresight.operators.ordering import get_num_ranges, running_totals
from flaresight.sources.scratch import materialize, scratch_scope
from flaresight.sources.tables import local_table

Weights = Mapping[str | None, float]

_DRAW_BITS = 53
_SEGMENT_TYPE = "struct<source: string, epoch: int, last_draw: bigint>"


@dataclass(frozen=True)
class MixPlan:
    """Available, target and allocated word counts per source, and segment boundaries per pattern."""

    source_sizes: dict[str | None, int]
    targets: dict[str | None, float]
    routed: dict[str | None, int]
    stretches: dict[str, list[tuple]]
    max_epochs: int
    seed: int


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Spans.of_texts(texts).words().counts)


def _sampling_columns(docs: DataFrame, seed: int) -> list[Column]:
    """Build the ``pattern`` (JSON sources), ``draw`` (seeded hash) and ``size`` (words) columns."""
    is_array = isinstance(docs.select("source").schema[0].dataType, ArrayType)
    sources = (F.col("source") if is_array else F.array("source")).cast("array<string>")
    sources = F.coalesce(sources, F.array(F.lit(None).cast("string")))
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), "text")
    return [
        F.to_json(F.array_sort(F.array_distinct(sources))).alias("pattern"),
        F.shiftrightunsigned(doc_hash, 64 - _DRAW_BITS).alias("draw"),
        map_text_column(_count_words, "bigint").alias("size"),
    ]


def _find_draw_cutoffs(
    draws_df: DataFrame, budgets: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """For each (pattern, word budget), find the largest draw whose document at least half fits."""
    n_ranges = get_num_ranges(draws_df)
    bounds = [2.0**_DRAW_BITS * i / n_ranges for i in range(1, n_ranges)]
    cumulative_df = running_totals(
        draws_df, ["draw"], {"through": F.col("size")}, ["pattern"], cuts=bounds
    )
    budgets_df = local_table(
        draws_df.sparkSession, budgets, "pattern string, words bigint"
    )
    in_budget_df = cumulative_df.join(F.broadcast(budgets_df), "pattern").filter(
        "2 * through - size <= 2 * words"
    )
    cutoffs = in_budget_df.groupBy("pattern", "words").agg(F.max("draw")).collect()
    return {(pattern, n_words): draw for pattern, n_words, draw in cutoffs}


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, split by source ``weights``.

    ``source`` is a name or an array of names, and null is treated as its own source. ``weights``
    may be a callable that receives all sources in code point order, null last. A source without a
    weight gets no allocation. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed by weight. Overlapping sources may fall short of their targets,
    since a document is sampled at most ``max_epochs`` times in total.

    The plan is held in memory and broadcast, so exceeding ``max_patterns`` raises ``ValueError``.
    """
    with scratch_scope(docs.sparkSession):
        draws_df = docs.select(*_sampling_columns(docs, seed)).groupBy(
            "pattern", "draw"
        )
        draws_df = materialize(draws_df.agg(F.sum("size").alias("size")))
        totals = dict(
            sorted(draws_df.groupBy("pattern").sum("size").take(max_patterns + 1))
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"The documents have more than {max_patterns} patterns of sources"
            )
        patterns = {key: tuple(json.loads(key)) for key in totals}

        sources = {source for pattern in patterns.values() for source in pattern}
        sizes = dict.fromkeys(
            sorted(sources, key=lambda source: (source is None, source)), 0
        )
        for key, pattern in patterns.items():
            for source in pattern:
                sizes[source] += totals[key]
        weights = weights(list(sizes)) if callable(weights) else weights
        targets = compute_capped_targets(
            sizes, weights, total_share * sum(totals.values()), max_epochs
        )
        quotas = {source: round(target) for source, target in targets.items()}
        flows = solve_min_cost_flow(
            {patterns[key]: totals[key] for key in totals}, quotas, max_epochs
        )

        boundaries = []
        for key, pattern in patterns.items():
            assigned = [source for source in pattern if pattern in flows[source]]
            for source, n_words in zip(
                assigned, accumulate(flows[s][pattern] for s in assigned)
            ):
                boundaries.append((key, source, *divmod(n_words, totals[key])))
        cutoffs = _find_draw_cutoffs(
            draws_df, {(key, n_words) for key, _, _, n_words in boundaries}
        )

    segments = {key: [] for key in totals}
    for key, source, epoch, n_words in boundaries:
        segments[key].append((source, epoch, cutoffs.get((key, n_words), -1)))
    allocated_words = {source: sum(flows[source].values()) for source in sizes}
    return MixPlan(sizes, targets, allocated_words, segments, max_epochs, seed)


def _apply_mix_plan(
    docs: DataFrame, plan: MixPlan, *columns: Column | str
) -> DataFrame:
    """Select ``columns``, ``size`` and ``taken_for``, the source assigned to each copy of a row."""

    def find_segment(epoch: Column) -> Column:
        def is_within_cutoff(end: Column) -> Column:
            return (epoch < end.epoch) | (epoch == end.epoch) & (
                F.col("draw") <= end.last_draw
            )

        return F.get(F.filter("stretches", is_within_cutoff), 0)

    schema = f"pattern string, stretches array<{_SEGMENT_TYPE}>"
    segments_df = local_table(docs.sparkSession, plan.stretches.items(), schema)
    draws_df = docs.select(*columns, *_sampling_columns(docs, plan.seed))
    copies = F.transform(F.sequence(F.lit(0), F.lit(plan.max_epochs - 1)), find_segment)
    copies = F.filter(copies, lambda segment: segment.isNotNull() & (F.col("size") > 0))
    joined_df = draws_df.join(F.broadcast(segments_df), "pattern", "left")
    return joined_df.withColumn("taken_for", copies["source"]).drop(
        "pattern", "draw", "stretches"
    )


def compute_mix_decisions(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``taken_for``, ``copies`` and ``taken`` per row.

    ``taken`` is the number of words sampled. Documents are never split, so each segment boundary is
    off by at most half a document. Rows with the same ID and text count as one long document and
    get the same decision. Rows with no words, an empty source array or a pattern missing from the
    plan are never sampled. The result depends on the seed, not on row order or partitioning.
    """
    n_copies = F.size("taken_for")
    decisions_df = _apply_mix_plan(docs, plan, "doc_id", "source")
    return decisions_df.withColumns(
        {"copies": n_copies, "taken": n_copies * F.col("size")}
    )


def mix_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row unchanged, once per copy assigned by :func:`compute_mix_decisions`."""
    decisions_df = _apply_mix_plan(docs, plan, F.struct("*").alias("row"))
    return decisions_df.select("row", F.explode("taken_for")).select("row.*")

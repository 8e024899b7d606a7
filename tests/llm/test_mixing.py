"""Tests for source mixing: targets, min-cost flow (against brute force) and document sampling."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flaresight.llm.mixing import compute_mix_decisions, mix_documents, plan_mix
from flaresight.llm.queries import rotating_weights, source_mix
from flaresight.llm.source_flow import (
    COST_STEPS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.llm.corpus import ODD_TEXTS, random_text, table

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_all_targets_are_within_caps():
    sizes = {"a": 100, "b": 1, "c": 9, "d": 0, None: 50, "unweighted": 5}
    targets = compute_capped_targets(
        sizes, {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, 72, max_epochs=3
    )
    assert targets == {"a": 14, "b": 3, "c": 27, "d": 0, None: 28, "unweighted": 0}


@settings(max_examples=25)
@given(st.tuples(*[st.integers(0, 2)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_min_cost_max_flow_matches_brute_force(pattern_sizes, quota_values):
    def objective(amounts) -> tuple | None:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return None
        steps = (
            -(-COST_STEPS * (word + 1) // sizes[p])
            for p in outflow
            for word in range(outflow[p])
        )
        return -outflow.total(), sum(step**2 for step in steps)

    sizes = dict(zip([("a", "b"), ("b", "c"), ("a",), ("b",)], pattern_sizes))
    quotas = dict(zip("abc", quota_values))
    arcs = [(p, source) for p in sizes for source in p]
    flows = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    candidates = product(
        *(range(min(2 * sizes[p], quotas[source]) + 1) for p, source in arcs)
    )
    assert objective([flows[s].get(p, 0) for p, s in arcs]) == min(
        filter(None, map(objective, candidates))
    )


def test_assigns_shared_documents_to_source_without_exclusive_documents(spark):
    sources = (
        [["web", "news"]] * 100
        + [["web"]] * 200
        + [["books", "books"]] * 20
        + [[], None]
    )
    rows = [
        (doc_id, "w " * 10, doc_sources) for doc_id, doc_sources in enumerate(sources)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, source array<string>")
    plan = plan_mix(docs, {"web": 3, "news": 2, "books": 1}, total_share=3_000 / 3_220)
    assert plan.routed == {"books": 500, "news": 1_000, "web": 1_500, None: 0}
    decisions = compute_mix_decisions(docs, plan).collect()
    assert Counter(tuple(row.taken_for) for row in decisions) == {
        ("news",): 100,
        ("web",): 150,
        ("books",) * 2: 10,
        ("books",) * 3: 10,
        (): 52,
    }


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rng = Random(0)
    texts = [
        *ODD_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, 300) for _ in range(300)),
    ]
    sources = [*"aaaZé", None]
    rows = [
        (i % 290 or None, text, rng.choice(sources)) for i, text in enumerate(texts)
    ]
    docs = table(spark, rows * 2, DOCS_SCHEMA)
    reordered = table(spark, rows[::-1] * 2, DOCS_SCHEMA, parts=5)
    plan = plan_mix(docs, rotating_weights)
    assert list(plan.targets) == ["Z", "a", "é", None]
    assert plan == plan_mix(reordered, rotating_weights)
    assert plan.stretches != plan_mix(docs, rotating_weights, seed=1).stretches

    mixed_df = mix_documents(docs, plan)
    decisions = compute_mix_decisions(docs, plan).collect()
    assert mixed_df.columns == docs.columns and len(decisions) == 2 * len(rows)
    expected_counts = Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_empty_input(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert mix_documents(docs, plan_mix(docs, rotating_weights)).count() == 0


def test_sample_data_sources_are_within_half_a_document_of_targets(spark, data_dir):
    result = source_mix(spark, data_dir).toPandas()
    assert (result.taken <= 3 * result["size"]).all()
    assert result.groupby("source").target.first().sum() == pytest.approx(
        result["size"].sum()
    )
    for _, group in result.groupby("source"):
        assert group.source_size.iloc[0] == group["size"].sum()
        assert (
            abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1
        )

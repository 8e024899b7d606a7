"""Exact Jaccard similarity join on word shingles, using R-trees over count vectors.

Documents with identical shingle sets form one *node*. Its shingles are hashed into buckets, and the
bucket counts form its count vector. The vectors are indexed in R-trees (``count_tree``), which
prune pairs by the sum of element-wise minima. The remaining pairs are verified on the actual sets.

A single tree over the corpus could not be partitioned across tasks or searched in subquadratic
time. Instead, a small tree is built per *cell*: the nodes whose prefix contains a given rare
shingle. Two similar sets always share a cell (prefix filtering; Xiao et al., 2008). Large cells are
split into blocks, and a *tile* of one or two blocks is the largest unit a task must hold in memory.

Grouping does not need edges between nodes that are already connected. The nodes of each dense cell
are therefore first compared with one pivot, which connects large clusters of near duplicates in
linear time. All pairs still in different components are then checked, so no edge between groups is
missed.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.llm.components import EDGE_SCHEMA, connected_components
from flaresight.llm.count_tree import NO_LABEL
from flaresight.llm.frames import (
    DOC_KEY,
    doc_key,
    group_slices,
    key_by_document,
    map_slices,
    materialize_with_cleanup,
    aggregate_array,
    exclude_documents,
)
from flaresight.llm.shingles import FREQUENCY_BITS, Shingling, compute_rarity_levels
from flaresight.operators.joins import broadcast_or_salted_join
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table

# A cell is dense if more than this many nodes are outside its largest component.
CROWD = 12
# Pivot rounds continue while each connects at least this fraction of those nodes.
PIVOT_GAIN = 0.25

_PROFILE_SCHEMA = (
    f"{DOC_KEY}, digest binary, size int, point binary, prefix array<bigint>"
)


def _join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return broadcast_or_salted_join(df, lookup, lookup.count(), [key], how)


def _corpus_order() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return F.struct(F.isnull("doc_key.doc_id"), "doc_key")


def _empty_components(df: DataFrame) -> DataFrame:
    return local_table(df.sparkSession, [], EDGE_SCHEMA)


def _get_unresolved_cells(
    members: DataFrame, components: DataFrame, iteration: int = 0
) -> DataFrame:
    """Return the members of cells that still span multiple components.

    Each row gets its ``component`` and its cell's statistics: the number of ``nodes``, the
    ``largest`` component, the number of nodes outside it (``loose``), and a ``pivot``. The first
    pivot is the node with the fewest unshared rare shingles, which is typical of an original
    document. Later pivots come from a random component.
    """
    members = _join_lookup(
        members.select("cell", "node", "size", "reach"), components, "node", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    pivot_score = F.xxhash64("node", F.lit(iteration)) / 2.0**64
    if iteration == 0:
        pivot_score += F.col("reach") - F.col("size")
    component_stats = members.groupBy("cell", "component").agg(
        F.count("*").alias("nodes"),
        F.max_by("node", pivot_score).alias("pivot"),
        F.max(pivot_score).alias("merit"),
    )
    pivot_score = (
        F.xxhash64("component", F.lit(iteration)) if iteration else F.col("merit")
    )
    cell_stats = component_stats.groupBy("cell").agg(
        F.sum("nodes").alias("nodes"),
        (F.sum("nodes") - F.max("nodes")).alias("loose"),
        F.max_by("component", "nodes").alias("largest"),
        F.max_by("pivot", pivot_score).alias("pivot"),
    )
    return materialize(
        members.join(materialize(cell_stats.filter("loose > 0")), "cell")
    )


class _JaccardJoin:
    """The stages and materialized intermediate tables of one similarity join."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        num_buckets: int,
        block_size: int,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold is above 0 and at most 1"
            )
        self.shingling = Shingling(
            width, Fraction(threshold).limit_denominator(10**6), num_buckets
        )
        self.block = block_size
        self.texts = docs.select(doc_key(), F.col("text").cast("string"))

        accumulate = self.shingling.add_frequencies
        table_size = 2**FREQUENCY_BITS
        levels = compute_rarity_levels(
            aggregate_array(
                self.texts.select("text"), accumulate, (table_size,), np.uint32
            )
        )
        profiles = map_slices(
            self.texts, partial(self.shingling.profile, levels), _PROFILE_SCHEMA
        )
        self.profiles = materialize(
            profiles.withColumn("node", F.monotonically_increasing_id())
        )

        # Among rows with identical shingle sets, the first is canonical and the rest are duplicates.
        digests = self.profiles.filter("size > 0").select("digest", "doc_key", "node")
        by_digest = digests.groupBy("digest").agg(
            F.min_by("node", _corpus_order()).alias("original"),
            F.count("*").alias("rows"),
        )
        duplicate_digests = materialize(by_digest.filter("rows > 1").drop("rows"))
        duplicates = _join_lookup(digests, duplicate_digests, "digest").filter(
            "node != original"
        )
        self.copies = materialize(duplicates.select("node", "original"))

    def cell_members(self) -> DataFrame:
        """Return ``cell``, ``node``, ``size`` and ``reach`` for cells that may hold a similar pair.

        If the cell's shingle is the rarest one a node shares with a partner, earlier shingles
        cannot overlap. ``reach`` is the maximum partner size that can still meet the threshold.
        """
        numerator, denominator = self.shingling.threshold.as_integer_ratio()
        prefixes = self.profiles.select("node", "size", "prefix")
        canonical = _join_lookup(prefixes, self.copies.select("node"), "node", "anti")
        postings = canonical.select(
            "node", "size", F.posexplode("prefix").alias("before", "cell")
        )
        max_partner_size = F.expr(
            f"bigint(size - before) * {numerator + denominator} div {numerator} - size"
        )
        postings = postings.withColumn("reach", max_partner_size).drop("before")

        cell_stats = postings.groupBy("cell").agg(
            F.count("*").alias("nodes"),
            F.min("size").cast("bigint").alias("smallest"),
            F.max("size").cast("bigint").alias("largest"),
            F.max("reach").alias("reach"),
        )
        pair_size_filter = (
            f"nodes = 2 AND smallest * {denominator} >= largest * {numerator}"
        )
        candidate_cells = cell_stats.filter(
            f"(nodes > 2 OR {pair_size_filter}) AND reach >= smallest"
        ).select("cell")
        members = materialize(
            postings.join(materialize(candidate_cells), "cell", "semi")
        )

        # Near duplicates share many cells. Deduplicate cells with identical members, keeping the
        # one for the rarest shingle because it has the largest ``reach``.
        signatures = members.groupBy("cell").agg(
            F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("roster")
        )
        distinct_cells = (
            signatures.groupBy("first", "roster")
            .agg(F.min("cell").alias("cell"))
            .select("cell")
        )
        return materialize(members.join(distinct_cells, "cell", "semi"))

    def _block_count(self, node_count_expr: str) -> Column:
        return F.ceil(F.expr(node_count_expr) / self.block)

    def pivot_tiles(self, members: DataFrame) -> DataFrame:
        """Build one tile per block, replicating the cell's ``pivot`` to the higher side of each."""
        num_blocks = self._block_count("nodes")
        is_pivot = F.col("node") == F.col("pivot")
        own_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
        target_blocks = F.when(
            is_pivot, F.sequence(F.lit(0), num_blocks - 1)
        ).otherwise(own_block)
        return members.withColumn("block", F.explode(target_blocks)).withColumns(
            {"tile": F.xxhash64("cell", "block"), "side": is_pivot.cast("int")}
        )

    def all_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all node pairs in a cell, except those within its largest component."""
        is_unresolved = F.col("component") != F.col("largest")
        unresolved_blocks = self._block_count("loose")
        resolved_blocks = self._block_count("nodes - loose")
        block_id = F.when(
            is_unresolved, F.pmod(F.xxhash64("node"), unresolved_blocks)
        ).otherwise(unresolved_blocks + F.pmod(F.xxhash64("node"), resolved_blocks))
        last_paired_block = (
            F.when(is_unresolved, unresolved_blocks + resolved_blocks).otherwise(
                unresolved_blocks
            )
            - 1
        )
        is_split = F.col("nodes") > self.block
        assignments = members.withColumn(
            "block", F.when(is_split, block_id).otherwise(0)
        ).withColumn(
            "met",
            F.explode(
                F.sequence(F.lit(0), F.when(is_split, last_paired_block).otherwise(0))
            ),
        )
        tile = F.xxhash64("cell", F.least("block", "met"), F.greatest("block", "met"))
        side = F.when(F.col("block") == F.col("met"), NO_LABEL).otherwise(
            F.col("block")
        )
        return assignments.withColumns({"tile": tile, "side": side})

    def candidates(self, tiles: DataFrame) -> DataFrame:
        """Return candidate pairs from each ``tile``'s R-tree, with an upper ``bound`` on similarity.

        Nodes with the same component or side are not paired. ``partner`` is on the higher side.
        """
        assignments = tiles.select("tile", "side", "component", "node", "size", "reach")
        points = assignments.join(
            self.profiles.select("node", "point"), "node"
        ).repartition("tile")
        return map_slices(
            points.sortWithinPartitions("tile", "side", "size", "reach"),
            self.shingling.bound,
            "tile bigint, node bigint, partner bigint, bound double",
            partial(group_slices, key="tile", column="point"),
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that meet the threshold. Texts are shuffled once per tile, not per pair."""
        pairs = candidates.groupBy(
            F.least("node", "partner").alias("node"),
            F.greatest("node", "partner").alias("partner"),
        ).agg(F.min("tile").alias("tile"))
        endpoints = pairs.select(
            "tile", "partner", F.explode(F.array("node", "partner")).alias("node")
        )
        partners = F.collect_list(F.nullif("partner", "node")).alias("partners")
        adjacency = endpoints.groupBy("tile", "node").agg(partners)
        adjacency = materialize(
            adjacency.join(self.profiles.select("node", "doc_key"), "node")
        )
        texts = _join_lookup(
            self.texts, adjacency.select("doc_key"), "doc_key", "semi"
        ).distinct()
        members = adjacency.join(texts, "doc_key").drop("doc_key")
        return map_slices(
            members.repartition("tile").sortWithinPartitions("tile"),
            self.shingling.verify,
            "node bigint, partner bigint, jaccard double",
            partial(group_slices, key="tile", column="text"),
        )

    def _pivot_candidates(self, dense_members: DataFrame) -> DataFrame:
        """Pair each node in the dense cells with the pivot that has the highest similarity bound."""
        best = F.min(F.struct(-F.col("bound"), "partner", "tile")).alias("best")
        best_pivots = (
            self.candidates(self.pivot_tiles(dense_members)).groupBy("node").agg(best)
        )
        return best_pivots.select("node", "best.partner", "best.tile")

    def _connect(self, components: DataFrame, candidates: DataFrame) -> DataFrame:
        # Materialize the edges, or each task would need two Python workers that both stay alive.
        edges = materialize(self.verified(candidates).drop("jaccard"))
        return connected_components(edges.union(components))

    def components(self) -> DataFrame:
        """Map each connected ``node`` to its ``component`` root. Roots have no row of their own."""
        members = self.cell_members()
        components = _empty_components(members)
        prev_unresolved = math.inf
        for iteration in count():
            members = _get_unresolved_cells(members, components, iteration)
            dense_members = members.filter(F.col("loose") > CROWD)
            num_unresolved = dense_members.filter("component != largest").count()
            if not 0 < num_unresolved <= (1 - PIVOT_GAIN) * prev_unresolved:
                break
            components = self._connect(
                components, self._pivot_candidates(dense_members)
            )
            prev_unresolved = num_unresolved
        return self._connect(components, self.candidates(self.all_tiles(members)))

    def links(self) -> DataFrame:
        """Return each distinct ``node``, ``partner`` pair meeting the threshold, with its ``jaccard``."""
        members = _get_unresolved_cells(
            self.cell_members(), _empty_components(self.profiles)
        )
        return self.verified(self.candidates(self.all_tiles(members)))

    def _grouped(self, components: DataFrame) -> DataFrame:
        docs = self.profiles.select("doc_key", "size", "node")
        docs = _join_lookup(docs, self.copies, "node", "left")
        docs = docs.withColumn("node", F.coalesce("original", "node")).drop("original")
        docs = _join_lookup(docs, components, "node", "left")
        docs = docs.withColumn("component", F.coalesce("component", "node"))
        component_stats = docs.groupBy("component").agg(
            F.min_by("doc_key", _corpus_order()).alias("first"),
            F.count("*").alias("rows"),
        )
        grouped = _join_lookup(
            docs, materialize(component_stats.filter("rows > 1")), "component", "left"
        )
        first_key = F.coalesce("first", "doc_key").alias("first")
        return grouped.select("doc_key", "size", "node", first_key)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_key`` and ``size``, and the key of its group's ``first`` row."""
        return self._grouped(self.components()).drop("node")

    def counted_groups(self) -> DataFrame:
        """Return :meth:`groups` with ``n_links``, weighting each node by its row count."""
        edges = materialize(self.links().drop("jaccard"))
        grouped = materialize(self._grouped(connected_components(edges)))
        weights = materialize(grouped.groupBy(F.col("node").alias("partner")).count())
        neighbours = _join_lookup(
            edges.union(edges.select("partner", "node")), weights, "partner"
        )
        duplicate_counts = weights.filter("count > 1").selectExpr(
            "partner", "count - 1"
        )
        totals = (
            neighbours.select("node", "count").union(duplicate_counts).groupBy("node")
        )
        totals = materialize(totals.agg(F.sum("count").alias("n_links")))
        return (
            _join_lookup(grouped, totals, "node", "left")
            .fillna(0, "n_links")
            .drop("node")
        )

    def pairs(self) -> DataFrame:
        """Return document id pairs for every edge, and for each duplicate and its canonical row."""
        edges = self.links().union(self.copies.withColumn("jaccard", F.lit(1.0)))
        for join_key, doc_col in (("node", "one"), ("partner", "other")):
            doc_keys = self.profiles.select(
                F.col("node").alias(join_key), _corpus_order().alias(doc_col)
            )
            edges = edges.join(doc_keys, join_key)
        return edges.selectExpr(
            "least(one, other).doc_key.doc_id AS doc_id",
            "greatest(one, other).doc_key.doc_id AS other_id",
            "jaccard",
        )


def _compute_groups(docs: DataFrame, *settings) -> DataFrame:
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _JaccardJoin(docs, *settings).groups()
    )


def _select_group_columns(groups: DataFrame, *extra_cols: str) -> DataFrame:
    n_shingles = F.col("size").cast("bigint").alias("n_shingles")
    return groups.select(
        "doc_key.doc_id",
        n_shingles,
        F.col("first.doc_id").alias("component_id"),
        *extra_cols,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    num_buckets: int = 256,
    block_size: int = 512,
) -> DataFrame:
    """Group near duplicates, returning each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    A text's shingle set is its distinct sequences of ``width`` words, with A-Z lowercased; a
    shorter text is one shingle. Two rows match if their Jaccard similarity is at least
    ``threshold``. Null texts and texts without words match nothing.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    its ids are null. Duplicate rows and ids each get their own output row. Other columns are
    dropped. ``num_buckets`` is the count vector length and ``block_size`` is the number of nodes
    per block; neither affects the result.
    """
    return _select_group_columns(
        _compute_groups(docs, width, threshold, num_buckets, block_size)
    )


def count_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    num_buckets: int = 256,
    block_size: int = 512,
) -> DataFrame:
    """Return :func:`find_near_duplicate_groups` plus ``n_links``, the count of other matching rows.

    Exact duplicates, including repeated rows, are counted but never expanded into pairs. Rows
    without words get 0. Every edge between distinct shingle sets is verified, as in
    :func:`find_similar_pairs`.
    """
    settings = width, threshold, num_buckets, block_size
    link_counts = materialize_with_cleanup(
        docs.sparkSession, lambda: _JaccardJoin(docs, *settings).counted_groups()
    )
    return _select_group_columns(link_counts, "n_links")


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    num_buckets: int = 256,
    block_size: int = 512,
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``doc_id``, ``other_id`` and ``jaccard``.

    ``other_id`` is the later id in corpus order. Each set is represented by its first row, which is
    also paired with each of its exact duplicates at 1.0. Shingling and edge cases follow
    :func:`find_near_duplicate_groups`. The number of pairs grows quadratically with the size of a
    near-duplicate group, so prefer that function when groups are sufficient.
    """
    settings = width, threshold, num_buckets, block_size
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _JaccardJoin(docs, *settings).pairs()
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    num_buckets: int = 256,
    block_size: int = 512,
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each group from :func:`find_near_duplicate_groups`.

    Ties between rows with the same id and text are broken arbitrarily. Rows without words are
    always kept.
    """
    groups = _compute_groups(docs, width, threshold, num_buckets, block_size).filter(
        "size > 0"
    )
    is_first = F.col("doc_key") == F.col("first")
    key_counts = groups.groupBy("doc_key", is_first.alias("is_first")).count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT is_first"))
    tied_keys = duplicate_keys.filter("is_first").select("doc_key")
    unique_docs = exclude_documents(docs, duplicate_keys)
    if tied_keys.isEmpty():
        return unique_docs
    deduplicated = _join_lookup(
        key_by_document(docs), tied_keys, "doc_key", "semi"
    ).dropDuplicates(["doc_key"])
    return unique_docs.union(deduplicated.select("row.*"))

"""Exact Jaccard self-join on word shingles, prefix-filtered with multiple global token orderings.

Based on Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). Similar
sets share a prefix token under every ordering. The first ordering, by ascending frequency, generates
candidate pairs, which must pass the other orderings' filters before their full sets are compared.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles and sets are compared by 64-bit
hash. Null and empty texts produce an empty set, which never matches.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import split_ranges_by_size
from airledger.llm.frames import (
    DOCUMENT_KEY,
    release_shuffle_files,
    join_document_results,
)
from airledger.llm.shingles import set_members, shared_shingles
from airledger.operators.components import component_roots
from airledger.operators.joins import salted_join
from airledger.storage.scratch import materialize_to_parquet

# All remaining pairs are compared once there are no more than this many per original posting.
_PAIR_BUDGET = 32

_SETS_PER_BLOCK = 512
_PAIR_BATCH_SIZE = 2_000_000
_LINKS_PER_TASK = 1_000_000

_DOCUMENT_SORT_KEY = "struct(doc_id IS NULL AS is_nameless, doc_id, text_hash)"


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    ordering_count: int = 3,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``DOCUMENT_KEY``, ``n_shingles``, ``component_id``, ``class_size`` and ``is_first`` for
    each input row.

    Documents share an edge if their similarity is at least ``threshold``, checked with integer
    arithmetic. ``component_id`` is the minimum ID in the component. Already connected pairs are
    skipped, so a large cluster of near duplicates costs about one comparison per document.

    Duplicate rows are preserved, and different texts with the same ID are separate documents. Rows
    with a null ID are clustered normally, but ``component_id`` is null only if every ID in the
    component is null.
    """
    join = JaccardJoin(docs, threshold, shingle_words, ordering_count)
    node_roots_df = join.nodes.join(join.roots(), "node", "left")
    node_roots_df = materialize_to_parquet(
        node_roots_df.withColumn("root", F.coalesce("root", "node")), "rooted-sets"
    )
    components_df = node_roots_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    node_components_df = salted_join(
        node_roots_df.select("node", "root"),
        components_df,
        ["root"],
        spread_left="node",
    )
    return salted_join(
        join.members, node_components_df, ["node"], spread_left="doc_id"
    ).selectExpr(
        *DOCUMENT_KEY,
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "rows AS class_size",
        f"first <=> {_DOCUMENT_SORT_KEY} AS is_first",
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    ordering_count: int = 3,
) -> DataFrame:
    """Return all similar pairs of distinct sets, with their minimum ``doc_ids`` and ``similarity``.

    A cluster of n near duplicates has up to n(n-1)/2 pairs. ``similarity_classes`` avoids
    enumerating them.
    """
    join = JaccardJoin(docs, threshold, shingle_words, ordering_count)
    return _with_endpoints(join.all_links(), join.nodes, "first").selectExpr(
        "sort_array(ends.first.doc_id) AS doc_ids", "similarity"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row with the minimum ID per ``similarity_classes`` component, with all columns."""
    doc_counts_df = (
        similarity_classes(docs, **options).groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    duplicates_df = materialize_to_parquet(
        doc_counts_df.filter("count > 1 OR NOT is_first"), "near-duplicates"
    )
    release_shuffle_files(docs.sparkSession)
    retained_df = (
        join_document_results(docs, duplicates_df)
        .filter("is_first IS NULL")
        .select("doc.*")
    )
    canonical_keys_df = duplicates_df.filter("is_first")
    if canonical_keys_df.isEmpty():
        return retained_df
    canonical_copies_df = (
        join_document_results(docs, canonical_keys_df)
        .filter("is_first")
        .select("doc", "doc.doc_id", "doc.text")
    )
    return retained_df.union(
        canonical_copies_df.dropDuplicates(["doc_id", "text"]).select("doc.*")
    )


class JaccardJoin:
    """Materialized tables for one join. A node represents all documents with the same shingle set."""

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, ordering_count: int
    ):
        if not 0 < threshold <= 1 or ordering_count < 2:
            raise ValueError(
                "The threshold must lie in (0, 1], and there must be several orders"
            )
        self._threshold = Fraction(str(threshold))
        self._orders = ordering_count
        self.members = materialize_to_parquet(
            set_members(docs, shingle_words), "set-members"
        )
        self.nodes = self.members.groupBy("node", "size").agg(
            F.expr(f"min({_DOCUMENT_SORT_KEY}) AS first"), F.expr("count(*) AS rows")
        )
        posting_count = self.members.agg(F.sum("size")).first()[0] or 0
        shared_shingles_df = shared_shingles(docs, shingle_words, posting_count)
        sets_df = shared_shingles_df.join(self.nodes.select("node", "size"), "node")
        candidate_sets_df = materialize_to_parquet(
            sets_df.filter(self._prefix_length() > 0), "shared-shingles"
        )
        release_shuffle_files(docs.sparkSession)
        self._sets = materialize_to_parquet(
            self._ordered(candidate_sets_df), "ordered-sets"
        )
        release_shuffle_files(docs.sparkSession)

    def all_links(self) -> DataFrame:
        postings_df = self._postings()
        postings_df = _join_postings_to_tokens(
            postings_df, _find_active_tokens(postings_df)
        )
        return self._verified(self._across_components(postings_df))

    def roots(self) -> DataFrame:
        """Return each connected ``node`` with the ``root`` of its component.

        Sets sharing a token are first compared only with that token's pivot set, which connects
        near duplicates cheaply. Once few pairs remain or pivots stop reducing the pair count
        enough, all remaining pairs are compared.
        """
        postings_df = self._postings()
        roots_df = postings_df.selectExpr("node", "node AS root").limit(0)
        pair_budget, previous_pair_count = 0, math.inf
        while True:
            tokens_df = _find_active_tokens(postings_df)
            pair_count, posting_count = tokens_df.selectExpr(
                "sum(pairs)", "sum(sets)"
            ).first()
            if not pair_count:
                return roots_df
            postings_df = _join_postings_to_tokens(postings_df, tokens_df)
            if pair_count <= pair_budget or pair_count > 0.75 * previous_pair_count:
                return _merge_components(
                    roots_df, self._verified(self._across_components(postings_df))
                )
            pair_budget = pair_budget or _PAIR_BUDGET * posting_count
            previous_pair_count = pair_count
            postings_df = materialize_to_parquet(postings_df, "postings")
            roots_df = _merge_components(
                roots_df, self._verified(self._with_pivots(postings_df))
            )
            remaining_df = postings_df.filter("node <> pivot.node").drop(
                *tokens_df.drop("token").columns
            )
            remaining_df = remaining_df.join(roots_df, "node", "left")
            remaining_df = remaining_df.withColumn(
                "component", F.coalesce("root", "node")
            ).drop("root")
            postings_df = materialize_to_parquet(remaining_df, "postings")

    def _prefix_length(self) -> Column:
        """Count the shared ``tokens`` in a set's prefix. Unique tokens sort first in every ordering."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"int(size(tokens) + 1 - (size * {numerator} + {denominator - 1}) DIV {denominator})"
        )

    def _suffices(self, overlap: str, total_size: str) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"{numerator + denominator}L * {overlap} >= {numerator}L * ({total_size})"
        )

    def _ordered(self, sets_df: DataFrame) -> DataFrame:
        """Sort ``tokens`` by ascending frequency and add ``prefixes`` for the other orderings.

        Each additional ordering permutes tokens differently within log2 frequency buckets. A set's
        ``centrality`` is its mean token frequency, which measures its overlap with all other sets.
        """
        postings_df = sets_df.select("node", "size", F.explode("tokens").alias("token"))
        frequencies_df = postings_df.groupBy("token").count().filter("count > 1")
        ranked_df = (
            salted_join(postings_df, frequencies_df, ["token"], spread_left="node")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "token"))).alias("tokens")
            )
            .filter(self._prefix_length() > 0)
        )

        def build_prefix(ordering: int) -> Column:
            rank_expr = (
                f"(floor(log2(t.count)) << 56) + (xxhash64(t.token, {ordering}) >>> 8)"
            )
            ranks = F.expr(f"sort_array(transform(tokens, t -> {rank_expr}))")
            return F.transform(
                F.slice(ranks, 1, self._prefix_length()), lambda rank: F.hash(rank)
            )

        prefixes = F.array(*map(build_prefix, range(1, self._orders))).alias("prefixes")
        centrality = F.expr(
            "aggregate(tokens.count, 0L, (a, b) -> a + b) / size AS centrality"
        )
        return ranked_df.select(
            "node", "size", centrality, F.expr("tokens.token AS tokens"), prefixes
        )

    def _postings(self) -> DataFrame:
        """Explode each set's first-ordering prefix, with the suffix length starting at each token."""
        prefix = F.posexplode(F.slice("tokens", 1, self._prefix_length())).alias(
            "place", "token"
        )
        return (
            self._sets.withColumn("shared", F.size("tokens"))
            .select("node", "size", "centrality", "shared", prefix)
            .selectExpr(
                "* EXCEPT (shared, place)",
                "shared - place AS rest",
                "node AS component",
            )
            # A similar pair's first common token must fall in this shorter prefix of the smaller set.
            .withColumn("is_early", self._suffices("rest", "2 * size"))
        )

    def _with_pivots(self, postings_df: DataFrame) -> DataFrame:
        return (
            postings_df.filter("component <> pivot.component")
            .filter(self._suffices("least(rest, pivot.rest)", "size + pivot.size"))
            .selectExpr("node", "pivot.node AS partner")
        )

    def _across_components(self, postings_df: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a token and pass the positional filter.

        Each token's sets are split into blocks, and tasks process tiles (pairs of blocks). Sets in
        the token's largest component go in separate blocks, which are never paired together. Tokens
        with the same pivot are co-located in a few tasks, which deduplicate pairs before the shuffle.
        """
        numerator, denominator = self._threshold.as_integer_ratio()

        def find_tile_pairs(tile: pa.ListScalar) -> pa.RecordBatch:
            nodes, sizes, suffix_lengths, components = (
                field.to_numpy() for field in tile.values.flatten()
            )
            max_overlap = np.minimum.outer(suffix_lengths, suffix_lengths)
            passes_filter = (
                numerator + denominator
            ) * max_overlap >= numerator * np.add.outer(sizes, sizes)
            left_indices, right_indices = np.nonzero(
                passes_filter & np.less.outer(components, components)
            )
            return pa.record_batch(
                {"node": nodes[left_indices], "partner": nodes[right_indices]}
            )

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = batch["tile"]
                for start, stop in split_ranges_by_size(
                    tiles.value_lengths().to_numpy() ** 2, _PAIR_BATCH_SIZE
                ):
                    pairs = pa.Table.from_batches(
                        map(find_tile_pairs, tiles[start:stop])
                    )
                    distinct_pairs = pairs.group_by(
                        pairs.schema.names, use_threads=False
                    ).aggregate([])
                    yield from distinct_pairs.to_batches()

        largest_component_blocks = f"ceil(home.sets / {_SETS_PER_BLOCK})"
        other_blocks = f"ceil((sets - home.sets) / {_SETS_PER_BLOCK})"
        in_largest_component = "component = home.component"
        block_expr = f"if({in_largest_component}, {other_blocks} + pmod(node, {largest_component_blocks}), pmod(node, {other_blocks})) AS block"
        partner_expr = f"explode(sequence(0, {other_blocks} + if({in_largest_component}, 0, {largest_component_blocks}) - 1)) AS partner"
        partition_key_expr = (
            f"hash(pivot.node, if(sets > {_SETS_PER_BLOCK}, token % 16, 0)) AS family"
        )
        return (
            postings_df.selectExpr("*", block_expr, partner_expr)
            .selectExpr(
                "*", partition_key_expr, "sort_array(array(block, partner)) AS blocks"
            )
            .repartition("family", "blocks")
            .groupBy("family", "blocks", "token")
            .agg(
                F.expr(
                    "collect_list(struct(node, size, bigint(rest), component)) AS tile"
                )
            )
            .select("tile")
            .mapInArrow(generate_candidates, "node long, partner long")
        )

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return candidates that pass the other orderings' prefix filters and meet the threshold."""
        endpoints = F.expr("least(node, partner) AS one"), F.expr(
            "greatest(node, partner) AS other"
        )
        pairs_df = materialize_to_parquet(
            candidates_df.select(*endpoints).distinct(), "candidates"
        )
        prefix_overlap_expr = "zip_with(ends[0].prefixes, ends[1].prefixes, (a, b) -> arrays_overlap(a, b))"
        pairs_df = _with_endpoints(pairs_df, self._sets, "prefixes").filter(
            f"forall({prefix_overlap_expr}, met -> met)"
        )
        pairs_df = materialize_to_parquet(pairs_df.drop("ends"), "candidates")
        edges_df = (
            _with_endpoints(pairs_df, self._sets, "size", "tokens")
            .withColumn(
                "overlap",
                F.expr("size(array_intersect(ends[0].tokens, ends[1].tokens))"),
            )
            .withColumn("total", F.expr("ends[0].size + ends[1].size"))
            .filter(self._suffices("overlap", "total"))
            .selectExpr("one", "other", "overlap / (total - overlap) AS similarity")
        )
        return materialize_to_parquet(edges_df, "links")


def _find_active_tokens(postings_df: DataFrame) -> DataFrame:
    """Return tokens that still generate cross-component ``pairs``, with ``sets`` and ``pivot``.

    The pivot is the set with the highest centrality. It is the most likely to match the others and
    is the same across the many tokens that near duplicates share. ``home`` is the component with
    the most sets for the token.
    """
    pivot_expr = "struct(is_early, centrality, node, size, rest, component)"
    component_stats_df = postings_df.groupBy("token", "component").agg(
        F.expr("double(count(*)) AS sets"),
        F.expr("count_if(is_early) AS early"),
        F.expr(f"max({pivot_expr}) AS pivot"),
    )
    tokens_df = (
        component_stats_df.groupBy("token")
        .agg(
            F.expr("count(*) > 1 AND sum(early) > 0 AS is_open"),
            F.expr("greatest(sum(early) * sum(sets) - sum(early * sets), 1) AS pairs"),
            F.expr("sum(sets) AS sets"),
            F.expr("max(pivot) AS pivot"),
            F.expr("max(struct(sets, component)) AS home"),
        )
        .filter("is_open")
    )
    return materialize_to_parquet(tokens_df.drop("is_open"), "open-tokens")


def _join_postings_to_tokens(postings_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    return salted_join(postings_df, tokens_df, ["token"], spread_left="node")


def _merge_components(roots_df: DataFrame, new_edges_df: DataFrame) -> DataFrame:
    """Return the component roots after adding ``new_edges_df``.

    Edges are first contracted within each partition to reduce the number of global iterations.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.hstack(
            [
                np.zeros((2, 0), np.int64),
                *(np.array(batch.columns) for batch in batches),
            ]
        )
        nodes, endpoints = np.unique(edges, return_inverse=True)
        parents = np.arange(len(nodes))
        endpoints = endpoints.reshape(edges.shape)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pa.record_batch({"one": nodes, "other": nodes[parents]})

    edges_df = new_edges_df.select("one", "other").union(roots_df)
    partition_count = max(math.ceil(edges_df.count() / _LINKS_PER_TASK), 1)
    partitioned_df = edges_df.repartitionById(
        partition_count, F.pmod(F.hash("one", "other"), F.lit(partition_count))
    )
    return component_roots(
        partitioned_df.mapInArrow(contract_edges, "one long, other long"),
        "one",
        "other",
    )


def _with_endpoints(
    pairs_df: DataFrame, nodes_df: DataFrame, *columns: str
) -> DataFrame:
    """Add an ``ends`` array with ``columns`` for nodes ``one`` and ``other``, in arbitrary order."""
    endpoints_df = pairs_df.withColumn("node", F.explode(F.array("one", "other")))
    joined_df = salted_join(
        endpoints_df,
        nodes_df.select("node", *columns),
        ["node"],
        spread_left=F.expr("one ^ other"),
    )
    return joined_df.groupBy(pairs_df.columns).agg(
        F.collect_list(F.struct(*columns)).alias("ends")
    )

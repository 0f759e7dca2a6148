"""Exact Jaccard similarity self-join of documents on their word n-grams.

``fragments`` counts partial overlaps; this module sums them for the pairs that pass a prefix filter.
Two documents can link only if enough of both sets remains from their first shared posting list
(``circle``) onwards. Lists are ordered by ascending size, so common lines and passages fall outside
the prefix and generate no candidates. N-grams are compared by 64-bit hashes, and whole sets by
128-bit digests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import binary_column
from pricevault.llm.corpus import (
    join_findings,
    freeing_shuffles,
    deduplicate_by_id,
    select_texts,
    written,
)
from pricevault.llm.fragments import overlap_profiles, exact_overlap
from pricevault.llm.tasks import Columns, map_blocks
from pricevault.llm.words import SHINGLE_WORDS, ShingleSets
from pricevault.operators.components import connected_components
from pricevault.operators.skew import HotKeys, materialize_counts
from pricevault.sources.scratch import materialize_measured

_INITIAL_PAIRS_PER_MEMBER = 2
_GROWTH_PER_PASS = 4

# Posting list members whose sizes and suffix sums are within about 1% have nearly the same candidates.
_SIZE_BUCKET_SQL = "shiftleft(floor(100 * ln(size_b)), 32) + floor(100 * ln(rest_b))"


@dataclass(frozen=True)
class Similarity:
    """Two texts link if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``words`` words is a
    single shingle. A text that is null or has no words has no shingles and never links.
    """

    percent: int = 75
    words: int = SHINGLE_WORDS

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "a similarity lies between 1 and 100 percent, and a shingle has a word or more"
            )

    def reached_by(self, overlap: str) -> str:
        """Return an integer-only SQL predicate for whether sets of ``size_a`` and ``size_b`` meet the threshold."""
        return (
            f"{100 + self.percent}L * {overlap} >= {self.percent}L * (size_a + size_b)"
        )


class JaccardJoin:
    """Similarity self-join of a corpus. Documents with equal sets are duplicates, represented by their lowest id.

    Null and duplicate ids are handled as described in ``deduplicate_by_id``. An empty input
    returns no rows.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity = Similarity()):
        texts = deduplicate_by_id(select_texts(docs))
        shingle_words = similarity.words

        def fingerprint_block(block: pa.RecordBatch) -> Columns:
            sets = ShingleSets.of_texts(block["text"], shingle_words)
            digests = binary_column(sets.digests(), np.arange(len(block) + 1))
            return {
                "doc_id": block["doc_id"],
                "n_shingles": sets.sizes,
                "digest": digests,
            }

        fingerprints = map_blocks(
            texts, fingerprint_block, "doc_id long, n_shingles long, digest binary"
        )
        self._documents, metrics = materialize_measured(
            fingerprints, shingles="coalesce(sum(n_shingles), 0)"
        )
        distinct_sets = self._documents.groupBy("digest").agg(
            F.min("doc_id").alias("representative"),
            F.min("n_shingles").alias("size"),
            F.count("*").alias("copies"),
        )
        self._sets, self._much_copied = materialize_counts(
            distinct_sets, "digest", "copies"
        )
        sizes = self._sets.selectExpr("representative AS doc_id", "size")
        profiles = overlap_profiles(texts, shingle_words, metrics["shingles"]).join(
            sizes.hint("merge"), "doc_id"
        )
        self._profiles = written(
            profiles.filter(f"100L * rests[0] >= {similarity.percent} * size")
        )
        prefix_sql = f"filter(arrays_zip(circles, rests), one -> 100L * one.rests >= {similarity.percent} * size)"
        self._prefixes = self._profiles.selectExpr(
            "doc_id AS b", "size AS size_b", f"inline({prefix_sql}) AS (circle, rest_b)"
        )
        self._possible = similarity.reached_by("least(rest_a, rest_b)")
        self._linked = similarity.reached_by("overlap")

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for every document."""
        return self._per_document(self._sets, "representative")

    def links(self) -> DataFrame:
        """Return every link ``a < b`` between representatives, with ``overlap``, ``size_a`` and ``size_b``.

        A cluster of near duplicates may have a link for every pair. ``components`` doesn't need them all.
        """
        other_prefixes = self._prefixes.toDF("a", "size_a", "circle", "rest_a")
        candidates = HotKeys.of(self._prefixes, "circle").join(
            self._prefixes, other_prefixes, "circle", "b"
        )
        return self._verified(
            candidates.filter(f"a < b AND {self._possible}").select("a", "b").distinct()
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links``, the number of other documents each one links with.

        Duplicates are counted without being paired, but this requires all ``links`` between distinct sets.
        """
        edges = written(self.links().select("a", "b")).selectExpr(
            "stack(2, a, b, b, a) AS (representative, other)"
        )
        copy_counts = self._sets.selectExpr("representative AS other", "copies").hint(
            "merge"
        )
        weighted_edges = HotKeys.of(edges, "other").join(
            edges, copy_counts, "other", "representative"
        )
        neighbour_counts = weighted_edges.groupBy("representative").agg(
            F.sum("copies").alias("partners")
        )
        sets = self._sets.join(neighbour_counts, "representative", "left")
        return self._per_document(
            sets.selectExpr("*", "copies - 1 + coalesce(partners, 0) AS n_links"),
            "n_links",
            "0",
        )

    def spanning_links(self) -> DataFrame:
        """Return edges ``(a, b)`` between representatives that give the same connected components as all links.

        Each document is first compared with the leader of its largest posting list, which connects most
        of a near-duplicate cluster with one pair per document. A remaining document may have the whole
        cluster as candidates but needs only one link to it. Each later pass therefore verifies a growing
        budget of candidates and merges the components they connect. The final pass verifies all remaining
        cross-component candidates, so no connection is missed.
        """
        edges = self._verified(self._leader_pairs())
        pair_budget = _INITIAL_PAIRS_PER_MEMBER
        is_complete = False
        while not is_complete:
            labels = written(connected_components(edges.select("a", "b")))
            pairs, is_complete = self._unconnected_pairs(labels, pair_budget)
            edges = labels.toDF("a", "b").union(self._verified(pairs).select("a", "b"))
            pair_budget *= _GROWTH_PER_PASS
        return edges

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the connected component."""
        labels = written(connected_components(self.spanning_links()))
        min_ids = labels.groupBy("component").agg(
            F.min("node").alias("least"), F.count("*").alias("members")
        )
        min_ids, hot_keys = materialize_counts(min_ids, "component", "members")
        component_ids = hot_keys.join(labels, min_ids, "component", "node").selectExpr(
            "node AS representative", "least"
        )
        sets = self._sets.join(component_ids, "representative", "left")
        sets = sets.withColumn("component_id", F.coalesce("least", "representative"))
        return self._per_document(sets, "component_id")

    def _per_document(
        self, sets: DataFrame, column: str, empty_text_expr: str = "doc_id"
    ) -> DataFrame:
        documents = self._much_copied.join(
            self._documents, sets.select("digest", column), "digest", "doc_id"
        )
        return documents.selectExpr(
            "doc_id",
            "n_shingles",
            f"IF(n_shingles = 0, {empty_text_expr}, {column}) AS {column}",
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each document with the leader of its largest eligible posting list.

        The leader has the highest ratio of suffix sum to set size, so it is closest to what all members share.
        """
        leader_sql = "max(struct(rest_b / size_b, b AS a, size_b AS size_a, rest_b AS rest_a)) AS leader"
        posting_lists = self._prefixes.groupBy("circle").agg(
            F.expr(leader_sql), F.count("*").alias("members")
        )
        leaders, hot_keys = materialize_counts(
            posting_lists.filter("members > 1"), "circle", "members"
        )
        pairs = hot_keys.join(self._prefixes, leaders, "circle", "b").select(
            "*", "leader.*"
        )
        return (
            pairs.filter(f"a <> b AND {self._possible}")
            .groupBy("b")
            .agg(F.expr("max(struct(members, a)).a AS a"))
        )

    def _unconnected_pairs(
        self, labels: DataFrame, pair_budget: int
    ) -> tuple[DataFrame, bool]:
        """Return cross-component candidate pairs and whether they are exhaustive.

        Pairs are limited to about ``pair_budget`` per posting list member. Only members outside a list's
        largest component probe for matches, so that component is never self-joined. Probes are first
        matched to size buckets, which counts the candidates without enumerating them.
        """
        labelled = self._prefixes.join(labels.toDF("b", "label_b"), "b", "left")
        labelled = labelled.withColumn("label_b", F.coalesce("label_b", "b"))
        label_counts = labelled.groupBy("circle", "label_b").count().groupBy("circle")
        posting_lists = label_counts.agg(
            F.expr("max(struct(count, label_b)) AS main"),
            F.sum("count").alias("members"),
        )
        mixed_lists, hot_keys = materialize_counts(
            posting_lists.filter("main.count < members"), "circle", "members"
        )
        main_components = mixed_lists.selectExpr(
            "circle", "main.label_b AS main", "members"
        )
        members = hot_keys.join(labelled, main_components, "circle", "b").withColumn(
            "shape", F.expr(_SIZE_BUCKET_SQL)
        )
        with freeing_shuffles(members):
            members, member_metrics = materialize_measured(members, members="count(*)")
            probes, probe_metrics = materialize_measured(
                self._seekers(members, hot_keys), pairs="coalesce(sum(partners), 0)"
            )

        is_complete = probe_metrics["pairs"] <= pair_budget * member_metrics["members"]
        if is_complete:
            candidates = hot_keys.join(members, probes, ["circle", "shape"], "b")
        else:
            pair_counts = probes.groupBy("circle").agg(F.sum("partners").alias("pairs"))
            sample_filter = f"pmod(xxhash64(b, {pair_budget}L), {2**53}) / {2**53} < {pair_budget}L * members / pairs"
            sampled_members = hot_keys.join(members, pair_counts, "circle", "b").filter(
                sample_filter
            )
            candidates = hot_keys.join(
                probes, sampled_members, ["circle", "shape"], "a"
            )
        candidates = candidates.filter("label_b = main OR label_a < label_b")
        return (
            candidates.filter(self._possible).select("a", "b").distinct(),
            is_complete,
        )

    def _seekers(self, members: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Join each member outside a posting list's largest component to the size buckets it could match there.

        ``shape`` identifies the bucket, and ``partners`` is its member count.
        """
        size_buckets = members.groupBy("circle", "shape").agg(
            F.min("size_b").alias("size_b"),
            F.max("rest_b").alias("rest_b"),
            F.count("*").alias("partners"),
        )
        probes = members.filter("label_b <> main").selectExpr(
            "circle",
            "b AS a",
            "size_b AS size_a",
            "rest_b AS rest_a",
            "label_b AS label_a",
        )
        return (
            hot_keys.join(probes, size_buckets, "circle", "a")
            .filter(self._possible)
            .drop("size_b", "rest_b")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = written(pairs)
        profiles_a = self._profiles.selectExpr(
            "doc_id AS a", "size AS size_a", "circles", "rests"
        ).hint("merge")
        profiles_b = self._profiles.selectExpr(
            "doc_id AS b", "size AS size_b", "circles AS other_circles"
        ).hint("merge")
        joined = HotKeys.of(pairs, "a").join(
            pairs.join(profiles_b, "b"), profiles_a, "a", "b"
        )
        scored = joined.withColumn(
            "overlap",
            exact_overlap(F.col("circles"), F.col("rests"), F.col("other_circles")),
        )
        return scored.filter(self._linked).select(
            "a", "b", "overlap", "size_a", "size_b"
        )


def find_near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """See ``JaccardJoin.components``."""
    return JaccardJoin(docs, similarity).components()


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    representatives = find_near_duplicate_components(docs, similarity).filter(
        "doc_id = component_id"
    )
    return join_findings(docs, representatives.select("doc_id"), "left_semi")

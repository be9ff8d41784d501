"""Exact Jaccard self-join on word shingles, using T-occurrence search over a sharded inverted index.

1. Documents with identical shingle sets form an equivalence class, represented by its minimum id.
2. Each representative becomes a *record*: its set size and the weighted posting lists it shares with other documents.
3. Prefix filtering: two documents can only match if they share an *anchor*, one of the few rarest posting lists of
   each. Most documents have none.
4. Each record is indexed in one search group (``home``) along with its likely matches. As a query, it is routed to
   every group that indexes one of its anchors, where DivideSkip finds its matches.
5. For connected components, a large group of near-duplicates is first compared with one typical member, the *pivot*.
   Documents that match the pivot (``settled``) are already connected, so they are not compared with each other.

Groups and pivots only organise the work and never drop an edge between components. Shingles are compared by their
64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    size,
    struct,
    when,
)

from cupel.llm.corpus import deduplicate_documents, materialize_table
from cupel.llm.shard_search import ShardSearch
from cupel.llm.shingle_index import build_shared_postings, summarize_shingle_sets
from cupel.llm.words import SHINGLE_WORDS
from cupel.operators.components import find_connected_components
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import new_scratch_path, materialize, temporary_folder


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and a text shorter than one shingle is treated as a single shingle. Null texts and
    texts with no words have an empty set and match nothing. Texts are never truncated. Rows with a null id are dropped,
    and duplicate ids keep the text that sorts last. Other columns are ignored, and empty input gives empty output.
    ``shard_documents`` limits the size of each search shard and never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    shard_documents: int = 128

    def __post_init__(self) -> None:
        if not 0 < self._ratio <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id and class_id for each document.

        ``component_id`` is the minimum id in the document's connected component, and ``class_id`` is the minimum id
        with an identical shingle set.
        """
        spark = docs.sparkSession
        with temporary_folder(spark, "jaccard") as temp_dir:
            members, records = self._index(docs, temp_dir)
            leaders = _find_anchor_leaders(records, temp_dir)
            pivot_edges = self._ties_to_pivots(leaders, records, temp_dir)
            edges = self._search(
                _assign_groups(leaders, pivot_edges), records, temp_dir, spanning=True
            )
            roots = find_connected_components(
                pivot_edges.union(edges.select("doc", "partner"))
            ).toDF("class_id", "root")
            component_id = coalesce("root", "class_id").alias("component_id")
            labelled = lookup_join(members, roots, ["class_id"], "left")
            return materialize(
                labelled.select("doc_id", "n_shingles", component_id, "class_id"),
                new_scratch_path(spark, "groups"),
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each matching pair of classes once (class_id, other_class_id, similarity), and the class members.

        The members have columns doc_id, n_shingles and class_id. The number of pairs is quadratic in the size of a
        near-duplicate cluster; ``components`` avoids enumerating them.
        """
        spark = docs.sparkSession
        with temporary_folder(spark, "jaccard") as temp_dir:
            members, records = self._index(docs, temp_dir)
            assignments = _find_anchor_leaders(records, temp_dir).select(
                "doc", _build_group_assignment("leader")
            )
            pairs = self._search(assignments, records, temp_dir, spanning=False).select(
                least("doc", "partner").alias("class_id"),
                greatest("doc", "partner").alias("other_class_id"),
                (col("overlap") / col("union")).alias("similarity"),
            )
            return materialize(pairs, new_scratch_path(spark, "links")), materialize(
                members, new_scratch_path(spark, "classes")
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each connected component, preserving all columns."""
        docs = deduplicate_documents(docs)
        duplicates = (
            self.components(docs)
            .where(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        return lookup_join(docs, duplicates, ["doc_id"], "left_anti")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _index(self, docs: DataFrame, temp_dir: str) -> tuple[DataFrame, DataFrame]:
        """Return the members of all classes, and the records of the representatives that have an anchor."""
        texts = deduplicate_documents(
            docs.select(col("doc_id").cast("bigint"), "text")
        ).toDF("doc", "text")
        sets = materialize_table(
            temp_dir, summarize_shingle_sets(texts, self.shingle_words)
        )
        classes = (
            sets.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc").alias("least"), count("*").alias("rows"))
        )
        joined = lookup_join(
            sets.drop("probes"),
            materialize_table(temp_dir, classes.where("rows > 1")),
            ["digest"],
            "left",
        )
        members = materialize_table(
            temp_dir,
            joined.select("doc", "size", coalesce("least", "doc").alias("class_id")),
        )
        postings = build_shared_postings(texts, sets, self.shingle_words).join(
            members.where("doc = class_id"), "doc"
        )
        return members.toDF("doc_id", "n_shingles", "class_id"), materialize_table(
            temp_dir, self._records(postings)
        )

    def _records(self, postings: DataFrame) -> DataFrame:
        """Aggregate each document's posting lists into a record.

        The overlap of two documents is bounded by the weight of their rarest shared list plus that of all more
        frequent lists. A list is an anchor if this bound can meet the threshold, and its ``reach`` is the largest
        candidate set size for which it can.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        max_overlap = F.sum("weight").over(
            Window.partitionBy("doc").orderBy(desc("length"), "list")
        )
        max_match_size = expr(
            f"at_most * {numerator + denominator} DIV {numerator} - size"
        ).alias("reach")
        anchor = when(
            col("at_most") * denominator >= col("size") * numerator,
            struct("list", max_match_size),
        )
        records = (
            postings.withColumn("at_most", max_overlap)
            .groupBy("doc", "size")
            .agg(
                collect_list(struct("list", "weight")).alias("shared"),
                collect_list(anchor).alias("anchors"),
                F.sum(col("weight") * log("length") / col("size")).alias("typicality"),
            )
        )
        columns = {"lists": col("shared.list"), "weights": col("shared.weight")}
        return records.where(size("anchors") > 0).withColumns(columns).drop("shared")

    def _ties_to_pivots(
        self, leaders: DataFrame, records: DataFrame, temp_dir: str
    ) -> DataFrame:
        """Return edges (doc, pivot) to the most typical document of each group that is too large for one shard."""
        pivot = max_by("doc", struct("typicality", "doc")).alias("pivot")
        group_sizes = leaders.groupBy("leader").agg(
            pivot, count("*").alias("residents")
        )
        large_groups = materialize_table(
            temp_dir, group_sizes.where(col("residents") > self.shard_documents)
        )
        pivots = large_groups.select(
            col("pivot").alias("doc"), "pivot", _build_group_assignment("leader")
        )
        if large_groups.isEmpty():
            return pivots.drop("home")
        candidates = lookup_join(
            leaders.select("doc", explode("leaders").alias("leader")),
            large_groups,
            ["leader"],
        )
        search = ShardSearch(
            self._ratio, self.shard_documents, downwards=False, spanning=False
        )
        edges = search.run(
            pivots.drop("pivot"),
            candidates.select("doc", _build_group_assignment("leader")),
            records,
            temp_dir,
        )
        pivot_edges = pivots.drop("home").union(edges.select("doc", "partner"))
        return materialize_table(
            temp_dir, pivot_edges.groupBy("doc").agg(F.min("pivot").alias("pivot"))
        )

    def _search(
        self, assignments: DataFrame, records: DataFrame, temp_dir: str, spanning: bool
    ) -> DataFrame:
        """Query each document against the groups that may contain a match of equal or smaller size."""
        assigned = materialize_table(
            temp_dir, records.select("doc", "size", "anchors").join(assignments, "doc")
        )
        anchors = assigned.select(
            "doc", "size", col("home").alias("own_home"), inline("anchors")
        )
        grouped_anchors = anchors.where("reach >= size").groupBy(
            "list", col("own_home").alias("home")
        )
        routing_table = materialize_table(
            temp_dir,
            grouped_anchors.agg(
                F.min("size").alias("smallest"), F.max("reach").alias("farthest")
            ),
        )
        size_filter = (col("smallest") <= least("size", "reach")) & (
            col("size") <= col("farthest")
        )
        is_connected = col("home.settled") & (col("home") == col("own_home"))
        queries = (
            lookup_join(anchors, routing_table, ["list"])
            .where(size_filter & ~is_connected)
            .select("doc", "home")
            .distinct()
        )
        indexed = assigned.where(array_max("anchors.reach") >= col("size")).select(
            "doc", "home"
        )
        search = ShardSearch(
            self._ratio, self.shard_documents, downwards=True, spanning=spanning
        )
        return search.run(indexed, queries, records, temp_dir)


def _build_group_assignment(
    group_id: Column | str, is_connected: Column | bool = False
) -> Column:
    group_id = col(group_id) if isinstance(group_id, str) else group_id
    return struct(group_id.alias("name"), lit(is_connected).alias("settled")).alias(
        "home"
    )


def _find_anchor_leaders(records: DataFrame, temp_dir: str) -> DataFrame:
    """Find the leaders of each document that shares an anchor.

    ``leaders`` holds the minimum document id of each shared anchor, and ``leader`` is the smallest of those.
    """
    anchors = records.select("doc", "typicality", explode("anchors.list").alias("list"))
    anchor_stats = anchors.groupBy("list").agg(
        F.min("doc").alias("leader"), count("*").alias("holders")
    )
    shared_anchors = lookup_join(
        anchors,
        materialize_table(temp_dir, anchor_stats.where("holders > 1").drop("holders")),
        ["list"],
    )
    leader_aggs = F.min("leader").alias("leader"), collect_set("leader").alias(
        "leaders"
    )
    return materialize_table(
        temp_dir, shared_anchors.groupBy("doc", "typicality").agg(*leader_aggs)
    )


def _assign_groups(leaders: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Assign each document to its pivot's search group, or to its leader's if it has no pivot."""
    assignment = _build_group_assignment(
        coalesce("pivot", "leader"), col("pivot").isNotNull()
    )
    return leaders.join(pivot_edges, "doc", "left").select("doc", assignment)

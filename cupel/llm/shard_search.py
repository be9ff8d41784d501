"""Jaccard similarity search over a sharded inverted index.

Documents are partitioned by ``home``. Within a partition, indexed documents are split into shards and queries into
slices, both of bounded size. Each task searches one shard with one slice of queries.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cupel.llm.corpus import materialize_table
from cupel.llm.divide_skip import divide_skip
from cupel.operators.skew import lookup_join

# Size of a query slice, as a multiple of the shard size.
_SLICE_SHARDS = 4

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc", "partner", "overlap", "union")]
)


@dataclass(frozen=True)
class ShardSearch:
    """Finds document pairs with a Jaccard similarity of at least ``threshold``.

    With ``downwards``, a query only matches documents that precede it in (size, id) order, so each pair is seen once.
    With ``spanning``, a task skips candidates that its earlier matches already put in the query's connected component.
    """

    threshold: Fraction
    shard_documents: int
    downwards: bool
    spanning: bool

    def run(
        self, indexed: DataFrame, queries: DataFrame, records: DataFrame, temp_dir: str
    ) -> DataFrame:
        """Return matches (doc, partner, overlap, union) between ``queries`` and ``indexed`` within each partition.

        Both have the columns doc and home (the partition key). ``records`` provides each doc's size, lists and weights.
        """
        tagged_docs = indexed.withColumn("is_query", lit(False)).unionByName(
            queries.withColumn("is_query", lit(True))
        )
        tagged_docs = materialize_table(temp_dir, tagged_docs)
        is_query = col("is_query")
        grid_sizes = tagged_docs.groupBy("home").agg(
            ceil(count_if(~is_query) / self.shard_documents).alias("shards"),
            ceil(count_if(is_query) / (self.shard_documents * _SLICE_SHARDS)).alias(
                "slices"
            ),
        )
        with_grid_sizes = lookup_join(
            tagged_docs,
            materialize_table(temp_dir, grid_sizes.where("shards > 0 AND slices > 0")),
            ["home"],
        )
        cells = (
            with_grid_sizes.join(
                records.select("doc", "size", "lists", "weights"), "doc"
            )
            .withColumn("shard", _replicate_or_hash_partition("shards", is_query))
            .withColumn("slice", _replicate_or_hash_partition("slices", ~is_query))
        )
        return cells.groupBy("home", "shard", "slice").applyInArrow(
            lambda cell: self._search_cell(cell),
            "doc bigint, partner bigint, overlap bigint, union bigint",
        )

    def _search_cell(self, cell: pa.Table) -> pa.Table:
        sorted_cell = cell.sort_by([("size", "ascending"), ("doc", "ascending")])
        records = sorted_cell.select(
            ["size", "doc", "is_query", "lists", "weights"]
        ).to_pylist()
        shard = _ShardIndex(
            [record for record in records if not record["is_query"]], self
        )
        matches = [
            match
            for record in records
            if record["is_query"]
            for match in shard.links_of(record)
        ]
        return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


class _ShardIndex:
    """In-memory inverted index for one shard. Postings are document positions in (size, id) order."""

    def __init__(self, records: list[dict], search: ShardSearch) -> None:
        self._search = search
        self._part, self._whole = search.threshold.as_integer_ratio()
        self._documents = [(record["size"], record["doc"]) for record in records]
        self._lists: dict[int, list[int]] = defaultdict(list)
        for position, record in enumerate(records):
            for list_id in record["lists"]:
                self._lists[list_id].append(position)
        self._parents: dict[int, int] = {}

    def links_of(self, query: dict) -> Iterator[dict]:
        doc_id, size = query["doc"], query["size"]
        list_weights = zip(query["lists"], query["weights"])
        posting_lists = [
            (self._lists[list_id], weight)
            for list_id, weight in list_weights
            if list_id in self._lists
        ]
        candidate_range = self._of_fitting_size(
            doc_id, size, sum(weight for _, weight in posting_lists)
        )
        if not candidate_range:
            return

        def get_required_overlap(position: int) -> float:
            candidate_size, candidate_id = self._documents[position]
            return (
                math.inf
                if self._root(candidate_id) == self._root(doc_id)
                else self._least_overlap(size + candidate_size)
            )

        min_overlap = self._least_overlap(
            size + self._documents[candidate_range.start][0]
        )
        for position, overlap in divide_skip(
            posting_lists, min_overlap, candidate_range, get_required_overlap
        ):
            match_size, match_id = self._documents[position]
            if self._search.spanning:
                self._parents[self._root(doc_id)] = self._root(match_id)
            yield {
                "doc": doc_id,
                "partner": match_id,
                "overlap": overlap,
                "union": size + match_size - overlap,
            }

    def _least_overlap(self, combined_size: int) -> int:
        return -(-combined_size * self._part // (self._part + self._whole))

    def _of_fitting_size(self, doc_id: int, size: int, max_overlap: int) -> range:
        min_size = -(-size * self._part // self._whole)
        upper_bound = (
            max_overlap * (self._part + self._whole) // self._part - size,
            math.inf,
        )
        if self._search.downwards:
            upper_bound = min(upper_bound, (size, doc_id))
        return range(
            bisect_left(self._documents, (min_size, -math.inf)),
            bisect_left(self._documents, upper_bound),
        )

    def _root(self, doc_id: int) -> int:
        while (parent := self._parents.get(doc_id, doc_id)) != doc_id:
            self._parents[doc_id] = self._parents.get(parent, parent)
            doc_id = parent
        return doc_id


def _replicate_or_hash_partition(count_col: str, replicate: Column) -> Column:
    """Emit every partition id below ``count_col`` if ``replicate`` is true, otherwise the document's hash partition."""
    hash_partition = array(pmod(xxhash64("doc"), col(count_col)))
    return explode(
        when(replicate, sequence(lit(0), col(count_col) - 1)).otherwise(hash_partition)
    )

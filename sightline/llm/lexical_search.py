"""Ranked lexical search: the best documents for each query text, by weighted common terms.

A term is a run of ASCII letters (A-Z as a-z), digits and non-ASCII characters. Its weight falls
with the number of documents that hold it, and its worth within a document levels off with repeats
and shrinks in long documents. Both are whole numbers, so a score is an exact inner product of a
sparse query with a sparse document.

Documents are reduced to the terms that the queries use. Each batch of them becomes a ball tree: a
node has a centroid and the radius of the ball around it that holds its documents, and no document
inside can score above the query's product with the centroid plus the query's length times the
radius. A search opens the most promising node first and stops when no open node can reach the
scores already found. These limits are rounded up, and the documents of a leaf are scored exactly.

Queries are taken in blocks with a bounded number of words, so a task never holds all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sightline.llm.components import Scratch
from sightline.llm.textarrays import PUNCTUATION, WordHasher, ranges, slices, text_bytes

#: Most words of the queries searched at once; a longer query is a block of its own.
QUERY_WORDS = 32_768
#: Most documents of a leaf.
LEAF = 256


class Queries(NamedTuple):
    """A block of queries: their ids, the terms of all, and each query's terms with repeats."""

    ids: list
    hashes: np.ndarray  # of the terms, ascending
    term_bytes: np.ndarray  # the terms in lower case, one after the other
    term_ends: np.ndarray
    query: np.ndarray  # one entry per query and distinct term
    term: np.ndarray
    times: np.ndarray


def _lowered(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def _block(items: list[tuple[object, str]]) -> Queries:
    data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
    words = WordHasher(PUNCTUATION).words(data, offsets)
    hashes, first, term = np.unique(words.hash, return_index=True, return_inverse=True)
    lengths = (words.end - words.start)[first]
    keys, times = np.unique(words.doc * len(hashes) + term, return_counts=True)
    return Queries(
        [item for item, _ in items],
        hashes,
        _lowered(data[ranges(words.start[first], lengths)]),
        np.cumsum(lengths),
        keys // max(len(hashes), 1),
        keys % max(len(hashes), 1),
        times,
    )


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries with at least one word, in blocks."""
    items, size, hasher = [], 0, WordHasher(PUNCTUATION)
    for item, text in queries.toLocalIterator():
        words = len(hasher.words(*text_bytes(pa.array([text], pa.string()))).doc)
        if items and size + words > QUERY_WORDS:
            yield _block(items)
            items, size = [], 0
        if words:
            items.append((item, text))
            size += words
    if items:
        yield _block(items)


def _term_counter(queries: Queries) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of (id, text): the number of words and the counts of known terms."""
    hashes, known, ends = queries.hashes, queries.term_bytes, queries.term_ends
    starts = np.r_[0, ends][:-1]

    def known_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are terms, and these terms; equal hashes are verified."""
        term = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
        at = np.flatnonzero((hashes[term] == hashed) & ((ends - starts)[term] == end - start))
        term, lengths = term[at], (end - start)[at]
        if not len(at):
            return at, term
        differ = _lowered(data[ranges(start[at], lengths)]) != known[ranges(starts[term], lengths)]
        same = ~np.logical_or.reduceat(differ, np.r_[0, np.cumsum(lengths)[:-1]])
        return at[same], term[same]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in slices(offsets):
                words = hasher.words(data, offsets[lo : hi + 1])
                at, term = known_terms(data, words.start, words.end, words.hash)
                keys, times = np.unique(words.doc[at] * len(hashes) + term, return_counts=True)
                rows = np.r_[0, np.cumsum(np.bincount(keys // len(hashes), minlength=hi - lo))].astype(np.int32)
                lists = [pa.ListArray.from_arrays(rows, pa.array(v, pa.int32())) for v in (keys % len(hashes), times)]
                total = pa.array(np.bincount(words.doc, minlength=hi - lo), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], total, *lists], ["id", "words", "terms", "times"])

    return count


class BallTree:
    """Sparse documents under nested balls, with each query's upper limit for every ball.

    ``sizes`` tells how many entries each document has in ``term`` and ``worth``; none is empty.
    """

    def __init__(self, sizes: np.ndarray, term: np.ndarray, worth: np.ndarray, queries: Queries, weight: np.ndarray) -> None:
        self.sizes, self.term, self.worth, self.width = sizes, term, worth, len(weight)
        self.starts = np.cumsum(sizes) - sizes
        self.squares = np.add.reduceat(worth.astype(np.float64) ** 2, self.starts)
        self.queries, self.factors = queries, queries.times * weight[queries.term]
        self.lengths = np.sqrt(np.bincount(queries.query, self.factors.astype(np.float64) ** 2, len(queries.ids)))
        self.order = np.arange(len(sizes))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.limits: list[np.ndarray] = []
        self._add(0, len(sizes))
        at = ranges(self.starts[self.order], self.sizes[self.order])
        self.term, self.worth, self.sizes = term[at], worth[at], sizes[self.order]
        self.starts = np.r_[0, np.cumsum(self.sizes)]

    def _add(self, lo: int, hi: int) -> int:
        docs = self.order[lo:hi]
        sizes = self.sizes[docs]
        at, first = ranges(self.starts[docs], sizes), np.cumsum(sizes) - sizes
        term, worth = self.term[at], self.worth[at].astype(np.float64)
        along = lambda v: np.add.reduceat(worth * v[term], first)
        apart = lambda v: self.squares[docs] - 2 * along(v) + v @ v
        center = np.bincount(term, worth, self.width) / len(docs)
        distances = apart(center)
        # rounding errors stay far below these margins, so a limit is never too low
        radius = np.sqrt(max(distances.max(), 0) + 1e-9 * (self.squares[docs].max() + center @ center))
        products = np.bincount(self.queries.query, self.factors * center[self.queries.term], len(self.queries.ids))
        node = len(self.spans)
        self.spans.append((lo, hi))
        self.children.append(None)
        self.limits.append((products + self.lengths * radius) * (1 + 1e-9) + 1)
        if hi - lo > LEAF:
            one = self._dense(docs[distances.argmax()])
            other = self._dense(docs[apart(one).argmax()])
            self.order[lo:hi] = docs[np.argsort(along(one - other), kind="stable")]
            middle = (lo + hi) // 2
            self.children[node] = self._add(lo, middle), self._add(middle, hi)
        return node

    def _dense(self, doc: int) -> np.ndarray:
        out, part = np.zeros(self.width), slice(self.starts[doc], self.starts[doc] + self.sizes[doc])
        out[self.term[part]] = self.worth[part]
        return out

    def search(self, query: int, factors: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``top`` documents that score ``least`` or more, and their scores.

        ``factors`` is the query as a dense vector. Of equal scores the earlier document is better.
        """
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        queue = [(-self.limits[0][query], 0)]
        while queue:
            limit, node = heapq.heappop(queue)
            if -limit < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-self.limits[child][query], child))
                continue
            lo, hi = self.spans[node]
            a, b = self.starts[lo], self.starts[hi]
            found = np.add.reduceat(factors[self.term[a:b]] * self.worth[a:b], self.starts[lo:hi] - a)
            good = np.flatnonzero(found >= least)
            if len(good):
                docs, scores = np.r_[docs, self.order[lo + good]], np.r_[scores, found[good]]
                best = np.lexsort((docs, -scores))[:top]
                docs, scores = docs[best], scores[best]
                if len(docs) == top:
                    least = max(least, int(scores[-1]))
        return docs, scores


def _searcher(
    queries: Queries, id_type: pa.DataType, weight: np.ndarray, documents: int, words: int, top: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of documents as counted terms: the best of each batch per query."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, edges = pa.array(queries.ids, id_type), np.searchsorted(queries.query, np.arange(len(queries.ids) + 1))
        best = np.zeros((len(ids), top), np.int64)  # scores so far, ascending
        for batch in filter(len, batches):
            # in order of ids, so that the earlier of two equal documents is the better one
            batch = batch.take(pc.array_sort_indices(batch.column(0), null_placement="at_end"))
            terms, times = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            sizes = pc.list_value_length(terms).to_numpy().astype(np.int64)
            length = 75 + 25 * batch.column(1).to_numpy() * documents // words
            worth = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes))
            tree = BallTree(sizes, terms.flatten().to_numpy(), worth, queries, weight)
            factors, found = np.zeros(len(weight), np.int64), []
            for query, (a, b) in enumerate(zip(edges, edges[1:])):
                factors[queries.term[a:b]] = tree.factors[a:b]
                docs, scores = tree.search(query, factors, top, max(1, int(best[query, 0])))
                factors[queries.term[a:b]] = 0
                best[query] = np.sort(np.r_[best[query], scores])[-top:]
                found.append((np.full(len(docs), query), docs, scores))
            query, docs, scores = (np.concatenate(c) for c in zip(*found))
            columns = [pa.array(query, pa.int32()), ids.take(pa.array(query)), batch.column(0).take(pa.array(docs)), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    return search


def _search_block(counted: DataFrame, queries: Queries, item_type: T.DataType, top: int) -> DataFrame:
    documents, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holders = np.zeros(len(queries.hashes))
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, count in held.collect():  # one row per term of the block at most
        holders[term] = count
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
    schema = T.StructType(
        [
            T.StructField("query", T.IntegerType()),
            T.StructField("item_id", item_type),
            T.StructField("doc_id", counted.schema["id"].dataType),
            T.StructField("score", T.LongType()),
        ]
    )
    search = _searcher(queries, to_arrow_type(item_type), weight, documents, words, top)
    found = counted.filter(F.size("terms") > 0).mapInArrow(search, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_documents(
    docs: DataFrame, queries: DataFrame, top: int = 20, id: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0.

    Both tables have a column ``text``; other columns may have any name. Equal scores are ordered by
    document id, NULL last. NULL and empty texts have no terms: such documents count in no statistic
    and are never found, and such queries have no rows. Rows of ``docs`` that repeat an id are
    documents of their own. Repeated rows of ``queries`` are one query; rows that only share the id
    are ranked each on its own.
    """
    scratch = Scratch(docs.sparkSession, "lexical_search")
    narrow = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    item_type = queries.schema[item].dataType
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id].dataType),
            T.StructField("words", T.LongType()),
            T.StructField("terms", T.ArrayType(T.IntegerType())),
            T.StructField("times", T.ArrayType(T.IntegerType())),
        ]
    )
    out = None
    for block in _blocks(queries.select(item, text).distinct()):
        counted = scratch.keep(narrow.mapInArrow(_term_counter(block), schema).filter("words > 0"))
        found = scratch.keep(_search_block(counted, block, item_type, top))
        scratch.drop(counted)
        out = found if out is None else out.union(found)
    if out is None:
        kinds = [schema["id"].dataType.simpleString(), item_type.simpleString()]
        return docs.sparkSession.createDataFrame([], f"item_id {kinds[1]}, rank int, doc_id {kinds[0]}, score bigint")
    return out

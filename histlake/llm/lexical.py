"""Ranked lexical search over hashed sketches of documents.

The index keeps each document's terms with their counts and a sketch of them: every term
is hashed to two coordinates, and a coordinate keeps the largest count folded into it. As
a term's impact on a document's score grows with its count, the smaller of its two
coordinates bounds the impact from above, and the weighted sum over a query's terms
bounds the score.

A search looks all queries of a block up in the sketches of many documents at once. For
each query the documents are then scored exactly in descending order of their bounds,
until the bound falls under the k-th best score known to the task; the best of all tasks
are merged. Statistics cover all documents with a term.

Defined cases: null and empty texts have no terms; queries without a known term, and
documents with score 0, give no row; equal scores are ranked by document id, null first;
repeated rows are ranked separately. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake import session
from histlake.llm import text_arrays as T
from histlake.llm.rows import documents, written

K = 10
#: Coordinates of a sketch for each distinct term, rounded up to a power of two.
WIDTH = 8
#: The largest count a coordinate tells apart; it stands for any number from here on.
MANY = 255
#: Queries looked up together, and documents they are compared with at once.
QUERIES = 500
BLOCK = 1024

#: Stands for a null document id within a task.
NO_ID = -(1 << 63)

#: Letters, digits and all bytes of other characters.
TERM = T.LETTERS.copy()
TERM[48:58] = True


def counted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the distinct terms in a slice of texts, by row and hash."""
    starts, ends, row = T.words(data, offsets, TERM)
    term = T.hashes(data, starts, ends)
    order = np.lexsort((term, row))
    term, row = term[order], row[order]
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return row[first], term[first], np.diff(np.append(first, len(term)))


def places(term: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two coordinates of terms in sketches whose width is a power of two."""
    mask = (width - 1).astype(np.uint64)
    return (term & mask).astype(np.int64), ((term >> np.uint64(32)) & mask).astype(np.int64)


def binary(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    """One run of values for each row, given where each starts and the end."""
    at = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, at, pa.py_buffer(np.ascontiguousarray(values))])


def sketched(batches):
    """doc_id, length in terms, distinct terms with counts, and the sketch, for batches of doc_id and text."""
    for batch in batches:
        for first, data, offsets in T.slices(batch.column("text")):
            rows = len(offsets) - 1
            row, term, count = counted(data, offsets)
            distinct = np.bincount(row, minlength=rows)
            width = 1 << np.ceil(np.log2(np.maximum(distinct * WIDTH, 1))).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(width)])
            sketch = np.zeros(begin[-1], dtype=np.uint8)
            for place in places(term, width[row]):
                np.maximum.at(sketch, begin[row] + place, np.minimum(count, MANY).astype(np.uint8))
            at = np.concatenate([[0], np.cumsum(distinct)])
            length = np.bincount(row, count, rows).astype(np.int64)
            columns = [batch.column("doc_id").slice(first, rows), pa.array(length), binary(at, term), binary(at, count.astype("<u4")), binary(begin, sketch)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts", "sketch"])


@dataclass
class Queries:
    """A block of queries: their ids, all their terms, sorted, and each query's terms by place with their weights."""

    ids: np.ndarray
    terms: np.ndarray
    used: list[np.ndarray]
    weights: list[np.ndarray] | None = None


class SketchIndex:
    """The terms and sketches of a table of documents, and how many documents and terms there are."""

    def __init__(self, docs: DataFrame):
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        kind = "doc_id bigint, length bigint, terms binary, counts binary, sketch binary"
        self.rows = written(texts.mapInArrow(sketched, kind).where("length > 0"), "lexical-index")
        self.documents, total = self.rows.agg(F.count("*"), F.sum("length")).first()
        self.total = total or 0

    def weigh(self, queries: Queries) -> None:
        """Sets the weight of every term from the number of documents that hold it; a term of none weighs nothing."""
        terms = queries.terms

        def held(batches):
            found = np.zeros(len(terms), dtype=np.int64)
            for batch in batches:
                at, there = looked_up(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint64), terms)
                found += np.bincount(at[there], minlength=len(terms))
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["at", "n"])

        counts = np.zeros(len(terms), dtype=np.int64)
        for r in self.rows.select("terms").mapInArrow(held, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
            counts[r["at"]] = r["n"]
        weight = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) if n else 0 for n in counts]
        queries.weights = [np.array([weight[t] for t in used], dtype=np.int64) for used in queries.used]

    def search(self, queries: DataFrame, k: int = K) -> DataFrame:
        """item_id, rank, doc_id and score of the k best documents for queries of item_id and text.

        Queries are read in blocks of about QUERIES; each block's best are written
        before the next is read.
        """
        texts = queries.select(F.col("item_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        asked = written(texts.mapInArrow(sketched, "doc_id bigint, length bigint, terms binary, counts binary, sketch binary").where("length > 0"), "lexical-queries")
        parts = -(-asked.count() // QUERIES)
        kind = "item_id bigint, doc_id bigint, score bigint"
        best = self.rows.sparkSession.createDataFrame([], kind)
        for part in range(parts if self.documents else 0):
            block = block_of(asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part).select("doc_id", "terms").toArrow())
            if not len(block.ids):
                continue
            self.weigh(block)
            found = self.rows.mapInArrow(best_documents(block, self.documents, self.total, k), kind)
            best = best.unionByName(written(found, "lexical-best"))
        rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        return best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def block_of(rows: pa.Table) -> Queries:
    each = [np.frombuffer(t, np.uint64) for t in rows.column("terms").to_pylist()]
    terms = np.unique(np.concatenate([*each, np.zeros(0, np.uint64)]))
    return Queries(np.array(rows.column("doc_id").to_pylist(), dtype=object), terms, [np.searchsorted(terms, t) for t in each])


def looked_up(found: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each found term among the sorted terms, and whether it is there."""
    at = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
    return at, terms[at] == found


def impact(count: np.ndarray, norm: int) -> np.ndarray:
    """What a term that occurs `count` times adds for each unit of its weight."""
    return (1_000_000_000 * count) // (1000 * count + 8 * norm)


class Block:
    """A few documents of the index, ready to be bounded and scored."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries, documents: int, total: int):
        self.queries = queries
        self.ids = np.asarray(batch.column("doc_id").fill_null(NO_ID))
        self.norm = 10 + 90 * np.asarray(batch.column("length")) * documents // total
        self.held = batch.column("terms").to_pylist(), batch.column("counts").to_pylist()
        sketches = batch.column("sketch").to_pylist()
        self.width = np.array([len(s) for s in sketches], dtype=np.int64)
        self.begin = np.cumsum(self.width) - self.width
        self.sketch = np.frombuffer(b"".join(sketches), np.uint8)

    def bounds(self) -> np.ndarray:
        """A number that no score exceeds, by query and document."""
        folded = None
        for place in places(self.queries.terms[:, None], self.width):
            found = self.sketch[self.begin + place]
            folded = found if folded is None else np.minimum(folded, found)
        count = folded.astype(np.float32)
        count[folded == MANY] = np.inf
        with np.errstate(divide="ignore"):
            share = np.float32(1e6 * (1 + 1e-5)) / (1 + np.float32(0.008) * self.norm.astype(np.float32) / count)
        return np.stack([w.astype(np.float32) @ share[used] for used, w in zip(self.queries.used, self.queries.weights)])

    def scores(self, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The exact scores of pairs of a query and a document, both by place."""
        chosen, which = np.unique(doc, return_inverse=True)
        impacts = np.zeros((len(chosen), len(self.queries.terms)), dtype=np.int64)
        for i, d in enumerate(chosen):
            at, there = looked_up(np.frombuffer(self.held[0][d], np.uint64), self.queries.terms)
            impacts[i, at[there]] = impact(np.frombuffer(self.held[1][d], "<u4")[there].astype(np.int64), self.norm[d])
        out = np.zeros(len(query), dtype=np.int64)
        for q in np.unique(query):
            own = np.flatnonzero(query == q)
            out[own] = impacts[which[own]][:, self.queries.used[q]] @ self.queries.weights[q]
        return out


@dataclass
class Best:
    """The k best documents of each query so far, and the least score that still counts."""

    k: int
    queries: int

    def __post_init__(self):
        self.query = self.doc = self.score = np.zeros(0, np.int64)
        self.least = np.ones(self.queries, dtype=np.int64)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[query]
        query, doc, score = (np.concatenate(p) for p in ((self.query, query[good]), (self.doc, doc[good]), (self.score, score[good])))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        full = place == self.k - 1
        self.least[query[full]] = score[full]


def best_documents(queries: Queries, documents: int, total: int, k: int):
    """The k best documents among all that one task reads, for every query."""

    def run(batches):
        best = Best(k, len(queries.ids))
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                rescore(Block(batch.slice(first, BLOCK), queries, documents, total), best)
        columns = [pa.array(queries.ids[best.query].tolist(), pa.int64()), pa.array(best.doc, mask=best.doc == NO_ID), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run


def rescore(block: Block, best: Best) -> None:
    """Scores documents by descending bound, twice as many each time, until no bound reaches the least score that counts."""
    bounds = block.bounds()
    order = np.argsort(-bounds, axis=1)
    done, more = 0, best.k
    while done < order.shape[1]:
        docs = order[:, done : done + more]
        query, at = np.nonzero(np.take_along_axis(bounds, docs, axis=1) >= best.least[:, None])
        if not len(query):
            break
        found = docs[query, at]
        best.add(query, block.ids[found], block.scores(query, found))
        done, more = done + more, 2 * more


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = SketchIndex(documents(spark, tables_dir)).search(session.table(spark, tables_dir, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")

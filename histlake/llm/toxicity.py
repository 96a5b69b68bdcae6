"""Toxicity scores by non-negative positive-unlabelled learning.

A linear model learns from texts confirmed as toxic and from unlabelled texts,
some of which are toxic too. With the share of toxic texts (the class prior) known,
the risk on clean texts is the risk on unlabelled ones less what toxic ones add to
it; when that estimate turns negative the model has begun to overfit, and the step
is reversed. Features are the beginnings of words, so stems count in any inflection,
and short pieces from every later character on, so that parts of compounds and words of
scripts without spaces count wherever they stand.

Fitting uses at most POSITIVES confirmed and UNLABELLED other texts, drawn by the
hash of their id; every text is scored whole.

Defined cases: null and empty texts get the score of a text without telling words;
a null label is no label; without any confirmed text every score is the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake import session
from histlake.llm import text_arrays as T
from histlake.llm.rows import documents, written

POSITIVES = 3000
UNLABELLED = 9000
REJECTED_FROM = 0.7

#: Lengths in bytes of the word beginnings taken as features, and of the pieces within words.
BEGINNINGS = (4, 6, 8)
PIECE = 6
BINS = 1 << 21
#: Standard errors between its shares that make a bin telling.
ERRORS = 5.0


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bin of every word beginning and every later piece of a word in a slice of texts.

    The last pieces of a word are shorter and tell its end.
    """
    starts, ends, row = T.words(data, offsets, T.LETTERS)
    binned = lambda packed, salt: (T.mixed(packed * np.uint64(salt)) % np.uint64(BINS)).astype(np.int64)
    bins = [binned(T.packed(data, starts, ends, n), n | 1) for n in BEGINNINGS]
    at, word = later_characters(data, starts, ends)
    bins.append(binned(T.packed(data, at, ends[word], PIECE), 11))
    return np.concatenate([np.tile(row, len(BEGINNINGS)), row[word]]), np.concatenate(bins)


def later_characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and word of every character of the words but their first."""
    later = ends - starts - 1
    word = np.repeat(np.arange(len(starts)), later)
    at = np.arange(len(word)) + np.repeat(starts + 1 - (np.cumsum(later) - later), later)
    begins = (data[at] & 0xC0) != 0x80
    return at[begins], word[begins]


@dataclass
class Model:
    """Weights of the telling bins, sorted by bin, and the score without any."""

    bins: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score from 0 to 1 of each text; a bin counts once in a text."""
        margin = np.full(len(texts), self.bias)
        telling = np.zeros(BINS, dtype=bool)
        telling[self.bins] = True
        for first, data, offsets in T.slices(texts):
            row, found = features(data, offsets)
            hit = telling[found]
            once = np.unique(row[hit] * BINS + found[hit])
            np.add.at(margin, first + once // BINS, self.weights[np.searchsorted(self.bins, once % BINS)])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def is_telling(counts_p, n_p: int, counts_u, n_u: int):
    """Whether a bin's share among toxic texts is many standard errors from that among all; for arrays and columns alike."""
    gap = counts_p / n_p - counts_u / n_u
    both = (counts_p + counts_u + 1) / (n_p + n_u + 1)
    return gap * gap > ERRORS**2 * both * (1 - both) * (1 / n_p + 1 / n_u)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 1500, rate: float = 0.1) -> Model:
    """Fits weights to the distinct bins of each text by the non-negative risk estimator."""
    if not toxic or not unlabelled:
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    count = lambda texts: np.bincount(np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64), minlength=BINS)
    bins = np.flatnonzero(is_telling(count(toxic), len(toxic), count(unlabelled), len(unlabelled)))
    place = np.full(BINS, -1)
    place[bins] = np.arange(len(bins))

    def matrix(texts):
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        col = place[np.concatenate(texts).astype(np.int64)]
        return row[col >= 0], col[col >= 0], len(texts)

    def margins(x, w):
        return np.bincount(x[0], w[x[1]], x[2]) + w[-1]

    def slope(x, d):
        return np.append(np.bincount(x[1], d[x[0]], len(bins)), d.sum()) / x[2]

    p, u = matrix(toxic), matrix(unlabelled)
    w, mean, square = np.zeros(len(bins) + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        gp, gu = margins(p, w), margins(u, w)
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        clean_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        clean_slope = slope(u, su) - prior * slope(p, sp)
        grad = prior * slope(p, sp - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        grad[:-1] += 1e-5 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(bins, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """One third of all documents by id, whose labels are never learned from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def bins_of(batches):
    for batch in batches:
        rows = []
        for _, data, offsets in T.slices(batch.column("text")):
            row, found = features(data, offsets)
            once = np.unique(row * BINS + found)
            rows += np.split((once % BINS).astype(np.int32), np.searchsorted(once // BINS, np.arange(1, len(offsets) - 1)))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "bins"])


def only(telling: np.ndarray):
    """Leaves only the telling bins in the column bins."""

    def run(batches):
        for batch in batches:
            lists = batch.column("bins")
            flat = lists.flatten().to_numpy()
            kept = np.isin(flat, telling)
            before = np.concatenate([[0], np.cumsum(kept)])
            ends = before[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            bins = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[kept], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), bins], ["toxic", "bins"])

    return run


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits a model to labels (doc_id, toxic) outside the held-out third.

    The ids are drawn first, so the texts are read once and only the drawn ones move.
    Bins are counted in Spark; the driver gets the telling ones of each drawn text only,
    so its memory does not grow with the length of texts.
    """
    marks = labels.where(F.col("toxic").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
    n, toxic = marks.agg(F.count("*"), F.sum((F.col("toxic") == 1).cast("long"))).first()
    prior = min(max((toxic or 0) / max(n, 1), 0.001), 0.5)
    order = F.xxhash64("doc_id")
    chosen = marks.where("toxic = 1").select("doc_id", F.lit(1).alias("toxic")).orderBy(order).limit(POSITIVES)
    others = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.lit(0).alias("toxic")).orderBy(order).limit(UNLABELLED)
    drawn = F.broadcast(chosen.unionByName(others))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(drawn, "doc_id").select("toxic", "text")
    kind = "toxic int, bins array<int>"
    sample = written(texts.mapInArrow(bins_of, kind), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return fit([], [], prior)
    found = sample.select("toxic", F.explode("bins").alias("bin")).groupBy("bin").agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("u"))
    telling = found.where(is_telling(F.col("p"), sizes[1], F.col("u"), sizes[0])).select("bin").toPandas()["bin"].to_numpy()
    small = sample.mapInArrow(only(telling), kind).toArrow()
    rows, is_toxic = [np.asarray(x.values) for x in small.column("bins").combine_chunks()], small.column("toxic").to_pylist()
    return fit([r for r, t in zip(rows, is_toxic) if t], [r for r, t in zip(rows, is_toxic) if not t], prior)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Adds the column toxicity, the score of the column text, to `docs` as a struct `row`."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.select(F.struct("*").alias("row"), score(F.col("text").cast("string")).alias("toxicity"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = train(docs, session.table(spark, tables_dir, "labels"))
    return scored(docs, model).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECTED_FROM).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored under REJECTED_FROM, with all their columns."""
    return scored(docs, train(docs, labels)).where(F.col("toxicity") < REJECTED_FROM).select("row.*")

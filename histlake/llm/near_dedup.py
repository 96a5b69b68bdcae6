"""Near duplicates by an inverted join of MinHash signatures.

A text becomes the set of its shingles, and the set a signature of COORDINATES
values; two sets agree in about as many coordinates as they are similar. Texts are
posted under their coordinate values and meet where values are equal. Two texts that
agree in MATCHES coordinates share a value among the rarest COORDINATES - MATCHES + 1
of either, so only those are posted (the prefix), and values of a single text are
never joined. Pairs with enough collisions are confirmed on their full sets.

Large groups cost no pairs within them: each list of postings has one leader, the text
whose values are the most widespread and which is thus closest to all copies made of
it. Every text is first compared with the leader it meets most often, then with the
leaders of other components, and what remains apart is compared across components.

A pair at the least similarity of 0.8 is missed with a chance of about 3 in 100,000.
Defined cases: null and empty texts have no shingles and are linked with nothing; a
text of fewer words than a shingle is one shingle; texts with equal sets are one node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from histlake.llm import text_arrays as T
from histlake.llm.components import components
from histlake.llm.rows import documents, keep_rows, whole_text, written

COORDINATES = 64
MATCHES = 36
PERCENT = 80
WORDS = 5

#: One odd factor for each coordinate.
FACTORS = T.mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a slice of texts, row after row, and where each row starts."""
    starts, ends, row = T.words(data, offsets, T.NOT_SPACE)
    word = T.hashes(data, starts, ends)
    rows, n = len(offsets) - 1, len(word)
    count = np.bincount(row, minlength=rows)
    first = np.zeros(n, dtype=bool)
    first[(np.cumsum(count) - count)[count > 0]] = True
    code = np.zeros(n, dtype=np.uint64)
    last = np.zeros(n, dtype=bool)
    for k in range(words):
        there = np.flatnonzero(row[k:] == row[: n - k]) if k < n else np.zeros(0, np.int64)
        code[there] = T.mixed(code[there] * np.uint64(31) + word[there + k] + np.uint64(k + 1))
        if k == words - 1:
            last[there] = True
    kept = last | (first & (count[row] < words))
    code, row = code[kept], row[kept]
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=rows))])


def signed(words: int):
    """Adds n_shingles, node (a hash of the set) and marks (its signature) to batches of key columns and text."""

    def run(batches):
        for batch in batches:
            count, node, marks = [], [], []
            for _, data, offsets in T.slices(batch.column("text")):
                code, at = shingles(data, offsets, words)
                full = np.flatnonzero(np.diff(at))
                size = np.diff(at)
                least = np.zeros((len(size), COORDINATES), dtype=np.int32)
                total = np.zeros(len(size), dtype=np.uint64)
                if len(full):
                    total[full] = np.add.reduceat(code, at[full])
                    for k, factor in enumerate(FACTORS):
                        high = ((code * factor) >> np.uint64(32)).astype(np.uint32)
                        least[full, k] = np.minimum.reduceat(high, at[full]).view(np.int32)
                count.append(size)
                node.append(T.mixed(total + size.astype(np.uint64)).view(np.int64))
                marks.append(least)
            if count:
                flat = pa.array(np.concatenate(marks).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32)), flat)
                columns = [batch.column("doc_id"), batch.column("row_key"), pa.array(np.concatenate(count)), pa.array(np.concatenate(node)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "node", "marks"])

    return run


def full_sets(words: int):
    """The shingles of each text, for batches of node and text."""

    def run(batches):
        for batch in batches:
            for first, data, offsets in T.slices(batch.column("text")):
                code, at = shingles(data, offsets, words)
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(code.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, len(lists)), lists], ["node", "shingles"])

    return run


def postings(nodes: DataFrame) -> DataFrame:
    """node, k and value for the rarest coordinate values of each node that others share.

    weight tells how widespread all values of the node are.
    """
    posts = nodes.select("node", F.posexplode("marks").alias("k", "value"))
    shared = posts.groupBy("k", "value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("node")
    ranked = posts.join(shared, ["k", "value"]).select(
        "node",
        "k",
        "value",
        F.row_number().over(own.orderBy("n", "k")).alias("place"),
        F.count("*").over(own).alias("shared"),
        F.sum("n").over(own).alias("weight"),
    )
    return ranked.where(F.col("place") + COORDINATES - F.col("shared") <= COORDINATES - MATCHES + 1).select("node", "k", "value", "weight")


def led(posts: DataFrame) -> DataFrame:
    """Pairs of a leader a and a node b of its lists, with the number of lists (hits) and the leader's weight."""
    leaders = posts.groupBy("k", "value").agg(F.max_by("node", F.struct("weight", "node")).alias("a"), F.max("weight").alias("weight"))
    pairs = posts.select("k", "value", F.col("node").alias("b")).join(leaders, ["k", "value"]).where("a != b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("hits"), F.max("weight").alias("weight"))


def apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (a, b) whose nodes are in different components so far."""
    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    return pairs.where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b")


def confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that collide in enough coordinates and are similar enough on their full sets."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("marks").alias(f"marks_{side}")), side)
    equal = F.size(F.filter(F.zip_with("marks_a", "marks_b", lambda x, y: x == y), lambda e: e))
    near = written(pairs.where(equal >= MATCHES).select("a", "b"), "near-candidates")
    sets = sets.join(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    for side in ("a", "b"):
        near = near.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    sized = near.select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum"))
    return written(sized.where(f"100L * both >= {PERCENT} * (sum - both)").select("a", "b"), "near-links")


def across(posts: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs that share a posted value but are in different components so far.

    In each list the largest component is compared with the others, never with itself.
    """
    named = posts.join(found, "node", "left").select("k", "value", "node", F.coalesce("root", "node").alias("root"))
    sizes = named.groupBy("k", "value", "root").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("k", "value").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    mixed = written(named.join(lists, ["k", "value"]).select("k", "value", "node", "root", (F.col("root") == F.col("main")).alias("is_main")), "near-rest")
    a = mixed.where("NOT is_main").select("k", "value", F.col("node").alias("a"), F.col("root").alias("root_a"))
    b = mixed.select("k", "value", F.col("node").alias("b"), F.col("root").alias("root_b"), "is_main")
    pairs = a.join(b, ["k", "value"]).where("root_a != root_b AND (is_main OR a < b)")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, row_key (a hash of id and text), n_shingles and component_id of every document.

    component_id is the smallest doc_id among all documents connected by links.
    """
    row_key = F.xxhash64("doc_id", whole_text())
    texts = docs.select("doc_id", row_key.alias("row_key"), whole_text().alias("text"))
    kind = "doc_id bigint, row_key bigint, n_shingles bigint, node bigint, marks array<int>"
    facts = written(texts.mapInArrow(signed(words), kind), "near-signatures")
    nodes = facts.where("n_shingles > 0").groupBy("node").agg(F.first("marks").alias("marks"), F.min("row_key").alias("row_key"))
    nodes = written(nodes, "near-nodes")
    posts = written(postings(nodes), "near-posts")
    wanted = nodes.join(posts.select("node").distinct(), "node", "left_semi").select("row_key", "node")
    chosen = texts.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["row_key"]).select("node", "text")
    sets = written(chosen.mapInArrow(full_sets(words), "node bigint, shingles array<bigint>"), "near-sets")
    stars = written(led(posts), "near-stars")
    closest = stars.groupBy("b").agg(F.max_by("a", F.struct("hits", "weight", "a")).alias("a")).select("a", "b")
    links = confirmed(closest, nodes, sets)
    links = links.unionByName(confirmed(apart(stars, components(links)), nodes, sets))
    links = links.unionByName(confirmed(across(posts, components(links)), nodes, sets))
    found = components(links)
    named = facts.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    named = named.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = written(named.select("doc_id", "row_key", "n_shingles", "root"), "near-named")
    smallest = written(named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id")), "near-smallest")
    return named.join(smallest, "root", "left").select("doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns."""
    kept = near_duplicates(docs, words).where("doc_id <=> component_id").select("row_key")
    return keep_rows(docs, [F.xxhash64("doc_id", whole_text())], kept)


def near_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of two words."""
    found = near_duplicates(documents(spark, tables_dir), words=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

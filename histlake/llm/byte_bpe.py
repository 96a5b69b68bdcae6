"""Byte-level BPE encoding and decoding.

A text is split into words, and each word's bytes are merged pair by pair, always
the pair with the lowest rank first: Spark's higher-order functions fold an array of
token ids, with the ranked pairs as a constant of the plan. Frequent words are folded
once, into a dictionary that every task looks words up in; every other word is folded
where it stands. Which words the dictionary holds changes only the speed: those of
SAMPLED documents are taken, beside all tokens that are words.

Decoding joins the bytes of each id. Defined cases: a null text is empty and has no
tokens; special tokens have no meaning, their strings are ordinary text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from histlake.llm.rows import documents, whole_text, written

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SAMPLED = 16_000
WORDS = 250_000
#: Texts whose words are looked up, or whose ids are joined, at once.
ROWS = 1000
#: Groups and least number of slots in the table of pairs.
GROUPS = 65_537
SLOTS = 600_000

#: Contractions, then letters, digits and other characters, each with at most one
#: space before, then white space, of which the last before a word is left to it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"

#: Ids are packed into numbers in fields of this size.
FIELD = 1 << 20

TABLES = "struct<divisors: array<int>, slots: array<bigint>, bytes: array<int>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed(left, right):
    """A pair of ids as one number, never a small one; for numbers and columns alike."""
    return (left + FIELD) * FIELD + right


def pair_slots(pairs: dict[int, int]) -> tuple[list[int], list[int]]:
    """A table in which every pair has a slot of its own: a divisor for each group of pairs, and the slots.

    A pair's slot is its remainder by the divisor of its group, the first one that
    sends all pairs of the group to free slots. It holds the pair and its merged id.
    """
    groups = [[] for _ in range(GROUPS)]
    for pair in pairs:
        groups[pair % GROUPS].append(pair)
    divisors, slots = [SLOTS] * GROUPS, {}
    for group in sorted(range(GROUPS), key=lambda g: -len(groups[g])):
        places = [pair % SLOTS for pair in groups[group]]
        while len(set(places)) < len(places) or any(place in slots for place in places):
            divisors[group] += 1
            places = [pair % divisors[group] for pair in groups[group]]
        slots.update((place, pair * FIELD + pairs[pair]) for place, pair in zip(places, groups[group]))
    return divisors, [slots.get(place, -1) for place in range(max(divisors))]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SPLIT), F.lit(0))


def tables_of(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """One row with all that a fold looks up.

    divisors and slots: the pairs of ids that merge, each packed into one number, with
    the merged id; bytes: the id of each single byte.
    """
    pairs = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                pairs[packed(left, right)] = rank
    divisors, slots = pair_slots(pairs)
    tables = {"divisors": divisors, "slots": slots, "bytes": [ranks[bytes([b])] for b in range(256)]}
    row = spark.createDataFrame([(json.dumps(tables),)], "tables string")
    return written(row.select(F.from_json("tables", TABLES).alias("tables")), "bpe-tables")


class Codec:
    """Encodes and decodes columns by one table of ranks.

    `tables` is the value of a scalar subquery: Spark reads it once, before the job,
    and every task gets it as one compact constant. `words` and `ids` are the
    dictionary, `pieces` the bytes of each id.
    """

    def __init__(self, tables: DataFrame, words: pa.Array, ids: pa.Array, pieces: pa.Array):
        self.tables, self.words, self.ids, self.pieces = tables, words, ids, pieces

    def encode(self, docs: DataFrame, kept: list[str], text: Column | None = None) -> DataFrame:
        """The `kept` columns and ids, the token ids of the text."""
        split = docs.select(*kept, words_of(whole_text() if text is None else text).alias("ids"))
        kind = StructType(split.schema.fields[:-1]).add("runs", ArrayType(ArrayType(IntegerType()))).add("rare", ArrayType(StringType()))
        found = split.mapInArrow(look_up(self.words, self.ids), kind)

        def whole(t: Column) -> Column:
            rare = F.transform("rare", lambda word: fold(t, word))
            return F.flatten(F.zip_with("runs", rare, lambda run, ids: F.when(ids.isNull(), run).otherwise(F.concat(run, ids))))

        return with_tables(found, kept, self.tables, whole).withColumnRenamed("result", "ids")

    def decode(self, rows: DataFrame, kept: list[str]) -> DataFrame:
        """The `kept` columns, packed, the column ids as little-endian 32-bit numbers, and bytes, decoded from it."""
        rows = rows.select(*kept, "ids")
        kind = StructType(rows.schema.fields[:-1]).add("packed", "binary").add("bytes", "binary")
        return rows.mapInArrow(join_pieces(self.pieces), kind)


def with_tables(rows: DataFrame, kept: list[str], tables: DataFrame, expression) -> DataFrame:
    """The `kept` columns and `result`, the value of `expression(tables)`.

    The tables must be named in one place only: the optimizer then puts the
    subquery itself there, and its value is not copied into every row.
    """
    named = rows.select("*", tables.scalar().alias("codec_tables"))
    return named.select(*kept, bound(F.col("codec_tables"), expression).alias("result"))


def bound(value: Column, expression) -> Column:
    """`expression(value)` with the value computed once."""
    return F.get(F.transform(F.array(value), expression), F.lit(0))


def starts_of(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in the flattened array, and the end."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ROWS rows and at least one, so that no worker holds the tokens of very many texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def look_up(words: pa.Array, ids: pa.Array):
    """Replaces the last column, lists of words, by the ids of known words and the unknown ones.

    Unknown words cut the ids of a row into runs, one more than there are such words.
    """
    size = np.diff(starts_of(ids))

    def run(batches):
        for batch in parts(batches):
            lists = batch.column(batch.num_columns - 1)
            flat, start = lists.flatten(), starts_of(lists)
            place = pc.index_in(flat, value_set=words)
            unknown = place.is_null()
            at = np.flatnonzero(unknown.to_numpy(zero_copy_only=False))
            length = size[place.fill_null(0).to_numpy()]
            length[at] = 0
            tokens = np.concatenate([[0], np.cumsum(length)])
            cuts = tokens[np.concatenate([np.sort(np.concatenate([start[:-1], at])), start[-1:]])]
            before = np.searchsorted(at, start)
            runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), ids.take(place.drop_null()).flatten())
            runs = pa.ListArray.from_arrays(pa.array(before + np.arange(len(start)), pa.int32()), runs)
            rare = pa.ListArray.from_arrays(pa.array(before, pa.int32()), flat.filter(unknown))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], runs, rare], [*batch.schema.names[:-1], "runs", "rare"])

    return run


def join_pieces(pieces: pa.Array):
    """Replaces the last column, lists of ids, by the ids as binary numbers and the joined bytes of their pieces."""

    def binary(starts: np.ndarray, data) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])

    def run(batches):
        for batch in parts(batches):
            lists = batch.column(batch.num_columns - 1)
            flat, start = lists.flatten(), starts_of(lists)
            found = pieces.take(flat)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))])
            columns = [binary(start * 4, flat.to_numpy(zero_copy_only=False).astype("<u4")), binary(ends[start], found.buffers()[2] or b"")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "packed", "bytes"])

    return run


def merged(t: Column, pair: Column) -> Column:
    """The id of a pair of ids taken together, or a number of FIELD or more if that is no token."""
    slot = pair % F.get(t["divisors"], (pair % GROUPS).cast("int"))
    return F.shiftrightunsigned(F.shiftleft(F.get(t["slots"], slot.cast("int")).bitwiseXOR(pair * FIELD), 1), 1)


def fold(t: Column, word: Column) -> Column:
    """Merges the bytes of one word, always the first pair with the lowest rank.

    Beside each id stands what it merges into with the next one, so that a merge looks up
    only the two pairs that it changes.
    """
    latin = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")
    start = F.transform(F.split(latin, ""), lambda c: F.get(t["bytes"], F.ascii(c)).cast("long"))

    def ranked(ids: Column) -> Column:
        pairs = F.transform(ids, lambda x, i: packed(x, F.get(ids, i + 1)))
        return F.struct(ids.alias("ids"), F.transform(pairs, lambda pair: merged(t, pair)).alias("ranks"))

    def replaced(ids: Column, ranks: Column, at: Column) -> Column:
        """Ids and ranks after the merge of the pair at a place, counted from 1."""
        best = F.get(ranks, at - 1)
        changed = F.array(packed(F.get(ids, at - 2), best), packed(best, F.get(ids, at + 1)))
        changed = F.transform(F.slice(changed, F.when(at == 1, 2).otherwise(1), 2), lambda pair: merged(t, pair))
        rest = lambda values: F.slice(values, at + 2, F.size(values))
        return F.struct(
            F.concat(F.slice(ids, 1, at - 1), F.array(best), rest(ids)).alias("ids"),
            F.concat(F.slice(ranks, 1, F.greatest(at - 2, F.lit(0))), changed, rest(ranks)).alias("ranks"),
        )

    def merge(state: Column, _: Column) -> Column:
        ids, ranks = state["ids"], state["ranks"]
        best = F.array_min(ranks)
        at = F.array_position(ranks, best).cast("int")
        return F.when(best < FIELD, bound(at, lambda at: replaced(ids, ranks, at))).otherwise(state)

    steps = F.sequence(F.lit(1), F.octet_length(word))
    return F.aggregate(steps, bound(start, ranked), merge, lambda state: state["ids"].cast("array<int>"))


def codec_for(docs: DataFrame, folder: str, ranks_file: str = RANKS_FILE) -> Codec:
    """A codec whose dictionary holds all tokens that are words and frequent words of `docs`."""
    spark, ranks = docs.sparkSession, read_ranks(os.path.join(folder, ranks_file))
    tables = tables_of(spark, ranks)
    drawn = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLED)
    sample = docs.join(F.broadcast(drawn), "doc_id", "left_semi")
    words = sample.select(F.explode(words_of(whole_text())).alias("word")).groupBy("word").count()
    frequent = words.where("count > 1").orderBy(F.desc("count"), "word").limit(WORDS).select("word").repartition(spark.sparkContext.defaultParallelism)
    folded = with_tables(written(frequent, "bpe-words"), ["word"], tables, lambda t: fold(t, F.col("word"))).toArrow()
    whole = {token.decode(): [rank] for token, rank in ranks.items() if is_text(token)}
    known = pa.table({"word": pa.array(whole, pa.string()), "result": pa.array(whole.values(), pa.list_(pa.int32()))})
    more = folded.cast(known.schema).filter(pc.invert(pc.is_in(folded["word"], value_set=known["word"])))
    both = pa.concat_tables([known, more]).combine_chunks()
    by_id = {rank: token for token, rank in ranks.items()}
    pieces = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
    return Codec(tables, both["word"].chunk(0), both["result"].chunk(0), pieces)


def is_text(token: bytes) -> bool:
    """Whether the bytes are complete characters."""
    return token.decode(errors="ignore").encode() == token


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the bytes decoded from them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    codec = codec_for(docs, os.environ["TOKENIZER_DIR"])
    return codec.decode(codec.encode(docs, ["doc_id"]), ["doc_id"]).select(
        "doc_id",
        (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def tokenize(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, lang, ids, the token ids of the whole text, and the digest of the bytes decoded from them."""
    codec, kept = codec_for(docs, folder), ["doc_id", "source", "lang"]
    encoded = codec.encode(docs, kept).withColumn("token_ids", F.col("ids"))
    decoded = codec.decode(encoded, [*kept, "token_ids"])
    return decoded.select(*kept, F.col("token_ids").alias("ids"), F.sha2("bytes", 256).alias("decoded_sha256"))

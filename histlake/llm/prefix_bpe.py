"""BPE encoding by the last token of every prefix, and decoding.

Cut anywhere, a word's encoding leaves the encoding of what stands before the cut, so
every prefix of a word has exactly one last token. An automaton over the vocabulary finds
the tokens that end at each place; of these, the last token is the one that the last token
before it can stand next to. Following the last tokens back from the word's end gives
its ids in time that grows with the word's length only.

Two tokens can stand next to each other if no merge joins them across their border while
they are built. Merges happen in the order of their ranks, so it is enough to walk through
the tokens that ever touch the border from either side, in that order.

Defined cases: a null text is empty and has no tokens; the strings of special tokens are
their ids wherever they stand; texts of any length are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from histlake.llm.rows import documents

VOCABULARY = "byte_bpe_50k.json"
NEVER = 1 << 62

NONE = -1

#: Words, and pairs of tokens, that a worker remembers; beyond it starts again.
REMEMBERED = 400_000
#: Texts encoded or decoded at once.
ROWS = 500

#: Letters or digits with at most one space before, contractions, other characters, then
#: white space, of which the last before a word is left to it.
SPLIT = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for.

    Printable characters stand for themselves, all other bytes for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file.

    `pieces` holds the bytes of each id, `merges` the rank and id that a pair of ids gives.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model, table = tokenizer["model"], byte_of()
        ids = model["vocab"]
        self.pieces = {i: bytes(table[c] for c in token) for token, i in ids.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.specials = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.pieces.update((i, text.encode()) for text, i in self.specials.items())


class Encoder:
    """Encodes texts; what it has found for frequent words stays with the worker process."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = None

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "automaton": None}

    def prepare(self) -> None:
        """Builds the automaton and, for each token, what touches its ends while it is built."""
        v = self.vocabulary
        parts = {token: (rank, *pair) for pair, (rank, token) in sorted(v.merges.items(), key=lambda m: -m[1][0])}
        self.at_end, self.at_start = {}, {}
        tokens = [i for i in v.pieces if i not in v.specials.values()]
        for token in sorted(tokens, key=lambda t: parts.get(t, (-1,))[0]):
            rank, left, right = parts.get(token, (-1, None, None))
            self.at_end[token] = (*self.at_end.get(right, ()), (rank, token))
            self.at_start[token] = (*self.at_start.get(left, ()), (rank, token))
        self.sizes = {token: len(v.pieces[token]) for token in tokens}
        self.neighbours = Found(lambda pair: self.meet(*pair))
        self.words = Found(self.encode_word)
        self.automaton = ahocorasick.Automaton()
        for token in tokens:
            if token not in parts or self.meet(*parts[token][1:], parts[token][0]):
                self.automaton.add_word(v.pieces[token].decode("latin-1"), token)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT)
        self.special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(v.specials, key=len, reverse=True)) + ")") if v.specials else None

    def meet(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge of a rank below `until` joins two tokens across their border.

        Of two merges of one rank the one further left comes first.
        """
        ends, starts, merges = self.at_end[left], self.at_start[right], self.vocabulary.merges
        i = j = 0
        while True:
            across = merges.get((ends[i][1], starts[j][1]), (NEVER,))[0]
            next_left = ends[i + 1][0] if i + 1 < len(ends) else NEVER
            next_right = starts[j + 1][0] if j + 1 < len(starts) else NEVER
            if across < until and across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as packed 32-bit numbers."""
        data = word.encode()
        last, sizes, neighbours = [NONE] * len(data), self.sizes, self.neighbours
        for end, token in self.automaton.iter(data.decode("latin-1")):
            if last[end] == NONE:
                before = end - sizes[token]
                if before < 0 or neighbours[last[before], token]:
                    last[end] = token
        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(last[end])
            end -= sizes[last[end]]
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit numbers."""
        if self.automaton is None:
            self.prepare()
        found = self.words.__getitem__
        if self.special is None or not self.special.search(text):
            return b"".join(map(found, self.split.findall(text)))
        ids = self.vocabulary.specials
        parts = self.special.split(text)
        return b"".join(array("i", [ids[p]]).tobytes() if k % 2 else b"".join(map(found, self.split.findall(p))) for k, p in enumerate(parts))


class Found(dict):
    """Values of a function, each computed when first asked for."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.function(key)
        return found


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ROWS rows, so that no worker holds the tokens of very many texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def encode(docs: DataFrame, kept: list[str], vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """The `kept` columns and ids, the token ids of the whole text."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def run(batches):
        for batch in parts(batches):
            packed = [encoder.value.encode(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            starts = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*kept, "ids"])

    rows = docs.select(*kept, F.col(text).cast("string").alias("encoded_text"))
    return rows.mapInArrow(run, StructType(rows.schema.fields[:-1]).add("ids", ArrayType(IntegerType())))


def decode(rows: DataFrame, kept: list[str], vocabulary: Vocabulary) -> DataFrame:
    """The `kept` columns and decoded, the text of the column ids.

    Bytes that are no characters become replacement characters; unknown ids are left out.
    """
    unknown = max(vocabulary.pieces) + 1
    pieces = pa.array([vocabulary.pieces.get(i, b"") for i in range(unknown + 1)], pa.large_binary())

    def run(batches):
        for batch in parts(batches):
            lists = batch.column(batch.num_columns - 1)
            ids = np.asarray(lists.flatten().fill_null(unknown))
            found = pieces.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown)))
            ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(found)))])
            starts = ends[np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))])]
            joined = memoryview(found.buffers()[2] or b"")
            texts = [str(joined[a:b], "utf-8", "replace") for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "decoded"])

    rows = rows.select(*kept, F.col("ids").alias("decoded_ids"))
    return rows.mapInArrow(run, StructType(rows.schema.fields[:-1]).add("decoded", "string"))


def prefix_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode(documents(spark, tables_dir), ["doc_id"], vocabulary)
    facts = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode(facts, ["doc_id", "n_tokens", "ids_sha256"], vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

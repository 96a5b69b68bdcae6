"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. The
probability of a word is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's is the product over its words. Piece
probabilities are fitted by expectation maximisation on at most DOCUMENTS texts of
each language; every text is then scored whole.

Defined cases: a null text, a text without a letter, and any text where nothing was
learned are `und` with score 0; on a tie the first language by name wins.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histlake.llm import text_arrays as T
from histlake.llm.rows import documents
from histlake.llm.toxicity import held_out

DOCUMENTS = 400
UNKNOWN = "und"

#: Words whose scores a task keeps.
REMEMBERED = 400_000

#: Longest piece in bytes, so that a piece fits one 64-bit number.
PIECE_BYTES = 8
#: Longer runs of letters are cut into words of this many bytes.
WORD_BYTES = 24
#: Splits a lower-cased text at all ASCII characters that are not letters.
NOT_LETTERS = r"[\x00-@\[-`{-\x7F]+"


def vocabulary(folder: str) -> np.ndarray:
    """All pieces of up to PIECE_BYTES bytes as sorted numbers, with every single byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = {model.id_to_piece(i).replace("▁", "").lower().encode() for i in range(model.get_piece_size()) if not model.is_control(i)}
    pieces = {int.from_bytes(p, "little") for p in texts if 0 < len(p) <= PIECE_BYTES}
    return np.array(sorted(pieces | set(range(1, 256))), dtype=np.uint64)


def letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of WORD_BYTES bytes for each word, padded with zeros."""
    at = starts[:, None] + np.arange(WORD_BYTES)
    there = at < ends[:, None]
    return np.where(there, data[np.where(there, at, 0)], 0).astype(np.uint8)


def cut(starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts words longer than WORD_BYTES into parts of that size."""
    parts = -(-(ends - starts) // WORD_BYTES)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + part * WORD_BYTES
    return begin, np.minimum(begin + WORD_BYTES, np.repeat(ends, parts)), np.repeat(row, parts)


def piece_ids(words: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The piece that ends before byte i and has n bytes, at [:, i, n - 1], or the number of pieces."""
    ids = np.full((len(words), words.shape[1] + 1, PIECE_BYTES), len(pieces), dtype=np.int32)
    wide = words.astype(np.uint64)
    for i in range(1, words.shape[1] + 1):
        rows = np.flatnonzero(words[:, i - 1])
        key = np.zeros(len(rows), dtype=np.uint64)
        for n in range(1, min(i, PIECE_BYTES) + 1):
            key = (key << np.uint64(8)) | wide[rows, i - n]
            at = np.minimum(np.searchsorted(pieces, key), len(pieces) - 1)
            ids[rows, i, n - 1] = np.where(pieces[at] == key, at, len(pieces))
    return ids


def forward(ids: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of the first i bytes of each word, at [:, i], over all segmentations."""
    total = np.zeros(ids.shape[:2])
    total[:, 0] = 1
    for i in range(1, ids.shape[1]):
        for n in range(1, min(i, PIECE_BYTES) + 1):
            total[:, i] += total[:, i - n] * chance[ids[:, i, n - 1]]
    return total


def fit(ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray, pieces: int, rounds: int = 4) -> np.ndarray:
    """Piece probabilities for words that occur `counts` times; the last entry is 0, for no piece."""
    chance = np.append(np.full(pieces, 1 / pieces), 0)
    rows = np.arange(len(ids))
    for _ in range(rounds):
        before = forward(ids, chance)
        whole = np.maximum(before[rows, lengths], 1e-300)
        after = np.zeros_like(before)
        after[rows, lengths] = 1
        used = np.zeros(pieces + 1)
        for i in range(ids.shape[1] - 1, 0, -1):
            for n in range(1, min(i, PIECE_BYTES) + 1):
                through = chance[ids[:, i, n - 1]] * after[:, i]
                used += np.bincount(ids[:, i, n - 1], counts * before[:, i - n] * through / whole, pieces + 1)
                after[:, i - n] += through
        used[:-1] += 0.01
        chance = np.append(used[:-1] / used[:-1].sum(), 0)
    return chance


@dataclass
class Model:
    """Languages by name, the vocabulary, and piece probabilities by language."""

    languages: list[str]
    pieces: np.ndarray
    chances: list[np.ndarray]
    codes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    scores: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its probability, for each text."""
        logs = np.zeros((len(texts), len(self.languages)))
        for first, data, offsets in T.slices(texts):
            starts, ends, row = cut(*T.words(data, offsets, T.LETTERS))
            if not len(starts):
                continue
            code, one, word = np.unique(T.hashes(data, starts, ends), return_index=True, return_inverse=True)
            scores = self.remembered(code, lambda new: letters(data, starts[one[new]], ends[one[new]]))
            for k, score in enumerate(scores):
                logs[:, k] += np.bincount(first + row, score[word], len(texts))
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return logs.argmax(axis=1), 1 / odds.sum(axis=1)

    def remembered(self, codes: np.ndarray, words) -> np.ndarray:
        """Scores of words by their sorted hashes; only words not seen by this task are computed.

        `words(places)` gives the bytes of the words at some places. Memory is
        bounded: beyond REMEMBERED words the task starts again from the latest ones.
        """
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        new = np.flatnonzero(self.codes[at] != codes) if len(self.codes) else np.arange(len(codes))
        scores = np.zeros((len(self.languages), len(codes)))
        if len(self.codes):
            scores[:] = self.scores[:, at]
        scores[:, new] = self.word_scores(words(new))
        if len(self.codes) + len(new) > REMEMBERED or not len(self.codes):
            self.codes, self.scores = codes, scores
        else:
            place = np.searchsorted(self.codes, codes[new])
            self.codes, self.scores = np.insert(self.codes, place, codes[new]), np.insert(self.scores, place, scores[:, new], axis=1)
        return scores

    def word_scores(self, words: np.ndarray, block: int = 10_000) -> np.ndarray:
        """Log probability of each word by language, in blocks of words of like length."""
        out = np.zeros((len(self.languages), len(words)))
        lengths = (words > 0).sum(axis=1)
        order = np.argsort(lengths)
        for a in range(0, len(words), block):
            part = order[a : a + block]
            ids = piece_ids(words[part, : lengths[part[-1]]], self.pieces)
            for k, chance in enumerate(self.chances):
                out[k, part] = np.log(np.maximum(forward(ids, chance)[np.arange(len(part)), lengths[part]], 1e-300))
        return out


def train(docs: DataFrame, folder: str) -> Model:
    """Fits piece probabilities to text and lang of documents outside the held-out third."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = known.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= DOCUMENTS).drop("place")
    word = F.explode(F.split(F.lower("text"), NOT_LETTERS))
    words = known.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("lang", word.alias("word"))
    counts = words.where("word != ''").groupBy("lang", "word").count().toPandas()
    pieces, languages, chances = vocabulary(folder), sorted(counts["lang"].unique()), []
    for language in languages:
        own = counts[counts["lang"] == language]
        data = np.zeros((len(own), WORD_BYTES), dtype=np.uint8)
        for i, w in enumerate(own["word"]):
            raw = w.encode()[:WORD_BYTES]
            data[i, : len(raw)] = np.frombuffer(raw, np.uint8)
        chances.append(fit(piece_ids(data, pieces), (data > 0).sum(axis=1), own["count"].to_numpy(float), len(pieces)))
    return Model(languages, pieces, chances)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", has_letter.alias("has_letter"), predict(F.col("text").cast("string")).alias("best"))
    return found.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("best.score")).otherwise(0.0).alias("score"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text alone."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    found = identify(docs, train(docs, os.environ["TOKENIZER_DIR"]))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

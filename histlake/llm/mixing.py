"""Mixing sources, languages and topics to target shares of tokens.

Iterative proportional fitting turns target shares for each attribute into one
probability for every combination of values, and a hash of each document decides
against it whether the document is drawn. The fit needs only the tokens of each
combination. Up to LOCAL_CELLS combinations are fitted in memory, more by the same
sweeps as Spark aggregates and joins, so every value can have a target of its own.

Defined cases: null attributes count as `other`, and so do values that given targets
leave out; texts without words have no
tokens and are drawn like the rest of their combination; a value that is too rare
for its target is taken whole; repeated rows share one decision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake.llm.rows import documents, whole_text, written

OTHER = "other"
ATTRIBUTES = ("source", "language", "topic")
LOCAL_CELLS = 100_000
FLATTENING = 0.7
KEPT_SHARE = 0.8
SEED = 17
SWEEPS = 200
SETTLED = 1e-9

#: Words that tell a document's topic; the first topic with a word in the text counts.
TOPIC_WORDS = {
    "software": ("license", "copyright", "token", "http"),
    "contact": ("@", "phone", "+"),
    "tables": (" | ", "\t"),
}


def topic(text: Column) -> Column:
    """A coarse topic from the words of TOPIC_WORDS, else `prose`."""
    lower = F.lower(text)
    found = F.lit("prose")
    for name, words in reversed(TOPIC_WORDS.items()):
        has = F.lit(False)
        for w in words:
            has = has | F.contains(lower, F.lit(w))
        found = F.when(has, name).otherwise(found)
    return found


Targets = dict[str, dict[str, float]]


def grouped(rows: DataFrame, targets: Targets | None) -> DataFrame:
    """Attributes with null, and every value that given targets leave out, replaced by `other`."""
    if targets is None:
        return rows.withColumns({a: F.coalesce(a, F.lit(OTHER)) for a in ATTRIBUTES})
    return rows.withColumns({a: F.when(F.col(a).isin(list(t)), F.col(a)).otherwise(OTHER) for a, t in targets.items()})


def with_shares(cells: DataFrame, targets: Targets | None, power: float = FLATTENING) -> DataFrame:
    """Adds the target share of each cell's value, as share_<attribute>.

    Without given targets they shrink the lead of large values: present share to the power `power`.
    """
    for a in targets or ATTRIBUTES:
        if targets:
            shares = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in targets[a].items()], f"{a} string, share_{a} double")
        else:
            flat = cells.groupBy(a).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("flat"))
            total = flat.agg(F.sum("flat")).first()[0] or 1.0
            shares = flat.select(a, (F.col("flat") / total).alias(f"share_{a}"))
        cells = cells.join(shares, a, "left").fillna(0.0, [f"share_{a}"])
    return cells


def rake(tokens: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray], kept_share: float, sweeps: int = SWEEPS) -> np.ndarray:
    """The probability of each cell under which every attribute meets its targets.

    `values` holds each cell's value number for each attribute, `targets` the
    shares by that number. Each sweep scales the cells of one value so that its
    expected tokens meet the target; no probability exceeds 1.
    """
    chance = np.full(len(tokens), min(1.0, kept_share))
    for _ in range(sweeps):
        before = chance.copy()
        for value, target in zip(values, targets):
            present = np.bincount(value, tokens * chance, len(target))
            wanted = target * kept_share * tokens.sum()
            chance = np.minimum(1.0, chance * np.divide(wanted, present, out=np.ones_like(wanted), where=present > 0)[value])
        if np.abs(chance - before).max(initial=0) < SETTLED:
            break
    return chance


def rake_in_spark(cells: DataFrame, names: list[str], kept_share: float, sweeps: int = SWEEPS) -> DataFrame:
    """The same as `rake` for any number of cells: adds their probability to a table with shares."""
    wanted = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.withColumn("probability", F.lit(min(1.0, kept_share)))
    for _ in range(sweeps):
        cells = cells.withColumn("before", F.col("probability"))
        for a in names:
            present = cells.groupBy(a).agg(F.sum(F.col("tokens") * F.col("probability")).alias("present"))
            scale = F.when(F.col("present") > 0, F.col(f"share_{a}") * wanted / F.col("present")).otherwise(1.0)
            cells = cells.join(present, a).withColumn("probability", F.least(F.lit(1.0), F.col("probability") * scale)).drop("present")
        cells = written(cells, "mix-sweep")
        if (cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] or 0) < SETTLED:
            break
    return cells


def fit(cells: DataFrame, targets: Targets | None, kept_share: float = KEPT_SHARE, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """A table of probabilities by combination of attribute values."""
    names = list(targets or ATTRIBUTES)
    sums = grouped(cells, targets).groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    cells = written(with_shares(sums, targets), "mix-shares")
    if cells.count() > local_cells:
        return rake_in_spark(cells, names, kept_share).select(*names, "probability")
    table = cells.toPandas().sort_values(names, ignore_index=True)
    values = [pd.factorize(table[a])[0] for a in names]
    shares = [table.groupby(v)[f"share_{a}"].first().to_numpy() for a, v in zip(names, values)]
    chance = rake(table["tokens"].to_numpy(float), values, shares, kept_share)
    rows = list(zip(*[table[a].tolist() for a in names], chance.tolist()))
    return F.broadcast(cells.sparkSession.createDataFrame(rows, ", ".join(f"{a} string" for a in names) + ", probability double"))


def drawn(*keys: Column, seed: int = SEED) -> Column:
    """A number from 0 to 1 that depends on the keys and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 53)) / F.lit(float(1 << 53))


def described(docs: DataFrame) -> dict[str, Column]:
    """The attributes and the number of words of a document."""
    text = whole_text()
    return {
        "source": F.col("source").cast("string"),
        "language": F.col("lang").cast("string"),
        "topic": topic(text),
        "tokens": F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")).cast("long"),
    }


def mix(docs: DataFrame, targets: Targets | None = None, kept_share: float = KEPT_SHARE) -> DataFrame:
    """doc_id, text_hash, attributes, tokens, probability and kept of every document.

    Without `targets`, every value gets one from its present share, see `with_shares`.
    """
    facts = written(docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), *[c.alias(n) for n, c in described(docs).items()]), "mix")
    cells = facts.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens"))
    return (
        grouped(facts, targets)
        .join(fit(cells, targets, kept_share), list(targets or ATTRIBUTES))
        .withColumn("kept", drawn(F.col("doc_id"), F.col("text_hash")) < F.col("probability"))
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability under the target mix and whether it is drawn."""
    return mix(documents(spark, tables_dir)).select("doc_id", *ATTRIBUTES, "tokens", "probability", "kept")


def draw(docs: DataFrame) -> DataFrame:
    """The documents drawn for the target mix, with all their columns."""
    facts = described(docs)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(whole_text()).alias("text_hash"), *[c.alias(n) for n, c in facts.items()])
    cells = rows.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens"))
    cells = written(cells, "mix-cells")
    kept = grouped(rows, None).join(fit(cells, None), list(ATTRIBUTES)).where(drawn(F.col("doc_id"), F.col("text_hash")) < F.col("probability"))
    return kept.select("row.*")

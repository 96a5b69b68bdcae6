"""Personal data in text: rules for plain formats, boosted trees for all that looks like them.

Four rules find e-mail and IP addresses, card and phone numbers. Generators with high
recall propose further spans, which may overlap: loosely grouped numbers, anything
around an @, long mixed tokens. Gradient-boosted trees select more spans by format alone.
They learn what is personal from candidates that follow a telling word, from the rules'
spans, and from their phone numbers without the plus and country code; and what is not
from dates, amounts and the like, and from numbers that fail a rule's check. All other
candidates are not taught as either. The threshold is calibrated on candidates that the
trees did not learn from, both kinds weighing the same.

Everything runs as DataFrame expressions; the trees learn from all known candidates,
equal formats counted together. Defined cases: a null text is empty; positions are code points, the end
exclusive; where nothing is known to be personal nothing is added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histlake.llm.rows import documents, whole_text, written

PRECISION = 0.98

#: Each kind with its pattern, and what a text must contain for a search to be worth it.
RULES = {
    "email": (r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}

#: Generators of candidates.
CANDIDATES = r"(?<![A-Za-z0-9])[+(]?[0-9][0-9 ().-]{5,}[0-9](?![A-Za-z0-9])|[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+|[A-Za-z0-9+/_=-]{24,}+"

#: Words before a span that tell of personal data or secrets.
CUES = r"(?i)(?<![a-z])(e?mail|(tele|cell)?phone|tel|call|card|ip|token|key|secret|password)\W*$"
CONTEXT = 16

#: Dates and times, ranges of years, decimals, round amounts, book numbers, package versions and ruled lines.
ORDINARY = (
    r"^((19|20)[0-9]{2}[-./ ]?(0[1-9]|1[0-2])[-./ ]?(0[1-9]|[12][0-9]|3[01])([ .-].*|[0-9]{4}|[0-9]{6})?"
    r"|(0?[1-9]|[12][0-9]|3[01])[-./ ](0?[1-9]|1[0-2])[-./ ](19|20)[0-9]{2}([ .-].*)?|(19|20)[0-9]{2} ?- ?(19|20)[0-9]{2}"
    r"|[0-9]+\.[0-9]+|[0-9]{1,3}([ .]000)+|97[89][- ]?([0-9][- ]?){9}[0-9]|[^@]+@(latest|[0-9.]+)|[-=_+/]+)$"
)

#: Examples of these, so that the trees know them where a table has none; each form occurs often enough to be learned and checked.
ORDINARY_EXAMPLES = [
    form.format(y=1990 + 3 * i, z=1994 + 3 * i, m=i + 1, d=2 * i + 5, h=i + 9, n=104729 * (i + 1))
    for i in range(12)
    for form in (
        "{y}-{m:02}-{d:02}", "{y}{m:02}{d:02}", "{y}.{m:02}.{d:02}", "{d:02}.{m:02}.{y}", "{d}-{m}-{y}", "{y}-{m:02}-{d:02} {h:02}", "{d:02}.{m:02}.{y} {h:02}",
        "{y}{m:02}{d:02} {h:02}30", "{y}{m:02}{d:02}{h:02}30", "{y}{m:02}{d:02}{h:02}3000", "{y}-{z}", "{y} - {z}", "{m}.{n}", "{n}.{d:02}", "{m} 000 000", "{d}.000.000",
        "978-3-{d:02}-{y}{m:02}-1", "978{n:010}", "package@{m}.{d}.0", "module@latest",
    )
] + ["-" * n for n in range(24, 80, 8)] + ["=" * n for n in range(24, 80, 8)]

SPAN = "array<struct<kind: int, start: int, end: int, found: string>>"
FEATURES = ("length", "digits", "letters", "separators", "brackets", "dots", "at", "first_group", "last_group")


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern with their places: what lies between them gives the distances."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.aggregate(pairs, start, step, lambda s: s["spans"])


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts double."""
    code = F.reverse(digits)
    each = F.transform(F.sequence(F.lit(1), F.length(code)), lambda i: F.substr(code, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def holds(kind: str, found: Column) -> Column:
    """Whether a match of a rule's pattern is valid."""
    if kind == "ip":
        return found.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.|$)){4}$")
    n = F.length(digits_of(found))
    if kind == "card":
        return F.when((n >= 16) & (n <= 19), passes_luhn(digits_of(found))).otherwise(False)
    return (n >= 8) & (n <= 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column) -> Column:
    """The valid spans of all rules, by kind and then by place."""
    parts = []
    for number, (kind, (pattern, needed)) in enumerate(RULES.items()):
        there = F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9][ -]?[0-9]")
        valid = F.filter(matches(text, pattern, number), lambda s: holds(kind, s["found"]))
        parts.append(F.when(there, valid).otherwise(F.array().cast(SPAN)))
    return F.concat(*parts)


def shape(found: Column) -> list[Column]:
    """The format of a candidate as numbers, the same with and without a leading plus."""
    plain = F.regexp_replace(found, r"^\+", "")
    count = lambda kind: F.length(F.regexp_replace(plain, f"[^{kind}]", ""))
    group = lambda pattern: F.length(F.regexp_extract(plain, pattern, 1))
    values = (
        F.length(plain), count("0-9"), count("A-Za-z"), count(" -"), count("()"), count("."), count("@"),
        group("^[^0-9]*([0-9]*)"), group("([0-9]+)[^0-9]*$"),
    )
    return [v.cast("double").alias(n) for n, v in zip(FEATURES, values)]


def fails_a_check(found: Column) -> Column:
    """Whether a candidate looks like a card number or IP address but is none."""
    card = found.rlike(r"^[0-9]([ -]?[0-9]){15,18}$") & ~holds("card", found)
    return card | (found.rlike(r"^[0-9]+(\.[0-9]+){3}$") & ~holds("ip", found))


def described(text: Column, span: Column) -> Column:
    """Place and format of a candidate, and whether it is known to be personal: 1, 0 or null."""
    found = span["found"]
    before = F.substr(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
    known = F.when(found.rlike(ORDINARY) | fails_a_check(found), 0).when(before.rlike(CUES), 1)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), known.alias("known"), *shape(found))


def examined(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, the rules' spans, all candidates, and the phone numbers as written within their country."""
    text = F.col("text")
    spans = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text", rule_spans(text).alias("base"), matches(text, CANDIDATES, len(RULES)).alias("seen")
    )
    candidates = F.transform("seen", lambda s: described(text, s)).alias("candidates")
    phones = F.filter("base", lambda s: s["kind"] == list(RULES).index("phone"))
    national = F.transform(phones, lambda s: F.struct(*shape(F.regexp_replace(s["found"], r"^\+[0-9]{1,3}[ .-]+", "")))).alias("national")
    return written(spans.select("doc_id", "row_key", F.transform("base", lambda s: s.dropFields("found")).alias("base"), candidates, national), "personal-spans")


def proposed(facts: DataFrame) -> DataFrame:
    """Every candidate: row_key, place, format, what is known of it, and whether it overlaps a rule's span."""
    rows = facts.select("row_key", "base", F.explode("candidates").alias("c"))
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
    return rows.select("row_key", "c.*", overlaps.alias("in_rules"))


def taught(facts: DataFrame) -> DataFrame:
    """All that the trees can learn from or be checked on: each format with its label, fold and how often it occurs."""
    rows = proposed(facts)
    label = F.when(F.col("in_rules"), 1).otherwise(F.col("known")).alias("label")
    known = rows.select(*FEATURES, label, F.xxhash64("row_key", "start").alias("order")).where("label is not null")
    national = facts.select("row_key", F.posexplode("national").alias("place", "n")).select("n.*", F.lit(1).alias("label"), F.xxhash64("row_key", "place", F.lit("national")).alias("order"))
    examples = facts.sparkSession.createDataFrame([(x,) for x in ORDINARY_EXAMPLES], "found string")
    examples = examples.select(*shape(F.col("found")), F.lit(0).alias("label"), F.xxhash64("found").alias("order"))
    every = known.unionByName(national).unionByName(examples)
    return every.groupBy(*FEATURES, "label", F.pmod("order", F.lit(4)).alias("fold")).agg(F.count("*").alias("n"))


def selected(facts: DataFrame) -> DataFrame:
    """row_key and added, the candidates that the trees select beside the rules' spans."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    formats = written(vectors.transform(taught(facts)).select("features", "label", "fold", "n"), "personal-formats")
    training, rest = formats.where("fold != 0"), formats.where("fold = 0")
    none = facts.select("row_key", F.array().cast("array<struct<start: int, end: int>>").alias("added")).limit(0)
    sizes = {r["label"]: r["n"] for r in training.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        return none
    weight = F.when(F.col("label") == 1, 1 / sizes[1]).otherwise(1 / sizes[0]) * F.col("n") * sum(sizes.values()) / 2
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight").fit(training.withColumn("weight", weight))
    chance = F.round(vector_to_array("probability")[1], 3)
    counts = model.transform(rest).groupBy(chance.alias("chance")).agg(F.sum(F.col("label") * F.col("n")).alias("personal"), F.sum("n").alias("n")).collect()
    threshold = least_chance([(r["chance"], r["personal"], r["n"] - r["personal"]) for r in counts])
    if threshold is None:
        return none
    found = model.transform(vectors.transform(proposed(facts).where("not in_rules and coalesce(known, 1) = 1"))).where(chance >= threshold)
    return found.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("added"))


def least_chance(counts: list[tuple[float, int, int]]) -> float | None:
    """The lowest chance from which on PRECISION is reached, from (chance, personal, others), if both kinds were equally frequent."""
    all_personal, all_others = sum(c[1] for c in counts), sum(c[2] for c in counts)
    threshold, personal, others = None, 0.0, 0.0
    for chance, p, o in sorted(counts, reverse=True):
        personal, others = personal + p / max(all_personal, 1), others + o / max(all_others, 1)
        if personal and personal / (personal + others) >= PRECISION:
            threshold = chance
    return threshold


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    facts = examined(documents(spark, tables_dir))
    name = F.array(*[F.lit(k) for k in RULES])
    base = F.transform("base", lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"]))
    added = F.transform("added", lambda s: F.concat_ws(":", F.lit("other"), s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return facts.join(selected(facts), "row_key", "left").select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(RULES)],
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", base, added).alias("spans"),
    )

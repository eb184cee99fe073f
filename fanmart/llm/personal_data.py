"""Finding and redacting personal data with patterns and boosted trees.

Strict patterns with checks (address parts, Luhn digit, number of digits) find
what is certainly an email or IP address, a card or a phone number.  Looser
patterns propose further spans.  Gradient-boosted trees, trained on the
corpus itself with the strict finds as examples, score each proposal by the
way it is written and by what stands around it, not by the checks; proposals
above their kind's calibrated threshold are added.

Texts are handled row by row in DataFrame expressions.  The trees are fitted
by Spark ML on the proposals of all texts and then written out as an expression,
so applying them needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int>>"
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
#: Possessive loops and the look-behinds keep long runs of one kind of character linear; `\G` lets a match start
#: right behind the one before.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[]?(?:@|at)[)\]]?\x20?[A-Za-z0-9-]++"
             r"(?:\x20?[(\[]?(?:\.|dot)[)\]]?\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}+(?![0-9])",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,40}+(?![0-9A-Za-z])",
}
#: What a text must hold for a pattern to have a chance, which spares most texts the patterns.
NEEDS = {"email": "@|[(\\[]at[)\\]]|\\x20at\\x20", "ip": "[0-9][.(\\[]", "card": "[0-9]", "phone": r"\+[0-9]", "number": "[0-9]"}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled and summed digit by digit, end in 0."""
    backwards = F.reverse(digits)
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda total, at: total + F.when(
        at % 2 == 1, F.substring(backwards, at, F.lit(1)).cast("int")).otherwise(
        F.substring(F.translate(backwards, "0123456789", "0246813579"), at, F.lit(1)).cast("int")))
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"),
        "card": F.length(digits).between(16, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _located(text: Column, pattern: str, needs: str) -> Column:
    """Every match of a pattern from left to right as (start, end, value), in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), F.length)  # the text between matches, one more than there are matches
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    empty = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), match["value"].alias("value")))).alias("found"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("value")), lambda pair: pair["value"].isNotNull())
    return F.when(text.rlike(needs), F.aggregate(pairs, empty, step, lambda state: state["found"])).otherwise(none)


def strict_spans(text: Column) -> Column:
    """Certain finds: leftmost matches of each kind that pass its checks, ordered by kind and start."""
    found = []
    for kind in KINDS:
        valid = F.filter(_located(text, STRICT[kind], NEEDS[kind]), lambda m: _is_valid(kind, m["value"]))
        found.append(F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))))
    return F.concat(*found)


def proposals(text: Column) -> Column:
    """Loose finds with their kind and the features that the trees see; they may overlap each other."""
    found = []
    for name, pattern in LOOSE.items():
        def describe(m: Column) -> Column:
            value, size = m["value"], F.length(_digits(m["value"]))
            before = F.substring(text, F.greatest(m["start"] - 11, F.lit(1)), F.least(m["start"], F.lit(12)))
            after = F.substring(text, m["end"] + 1, F.lit(2))
            kind = F.when(size >= 13, "card").otherwise("phone") if name == "number" else F.lit(name)
            counted = lambda characters: (F.length(value) - F.length(F.translate(value, characters, ""))).cast("double")
            features = [size.cast("double"), F.length(value).cast("double"), counted("-"), counted("."), counted("()[]"),
                        counted(" "), F.substring(_digits(value), 1, 1).try_cast("double"),
                        F.lower(before).rlike(r"(?:mail|tel|phone|call|card|fax|mobile|addr|ip)[^a-z]*\z").cast("double"),
                        before.rlike(r"[\x20\n]\z").cast("double"), after.rlike(r"\A(?:[\x20\n.,;]|\z)").cast("double")]
            return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            F.array(*[F.coalesce(f, F.lit(-1.0)) for f in features]).alias("features"))
        found.append(F.transform(_located(text, pattern, NEEDS[name]), describe))
    return F.concat(*found)


N_FEATURES = 10


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


@dataclass(frozen=True)
class SpanModel:
    """Trees as (weight, root); a node is a number, or (feature, threshold, left, right).  Thresholds are on the sum."""

    trees: tuple[tuple[float, object], ...]
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        def walk(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, walk(left)).otherwise(walk(right))

        return reduce(lambda total, tree: total + tree[0] * walk(tree[1]), self.trees, F.lit(0.0))


def _tree(node) -> object:
    """A fitted tree of Spark ML as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _fit_trees(examples: DataFrame) -> SpanModel | None:
    """Trees without thresholds; None if there is no positive or no negative example to learn from."""
    if examples.select("label").distinct().count() < 2:
        return None
    columns = [f"f{i}" for i in range(N_FEATURES)]
    assembled = VectorAssembler(inputCols=columns, outputCol="vector").transform(
        examples.select("label", "n", *[F.col("features")[i].alias(c) for i, c in enumerate(columns)]))
    fitted = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=10, maxDepth=3, seed=7).fit(assembled)
    return SpanModel(tuple((float(weight), _tree(tree._call_java("rootNode")))
                           for weight, tree in zip(fitted.treeWeights, fitted.trees)), {})


def fit_span_model(docs: DataFrame, key: str = "doc_id", text: str = "text", precision: float = 0.95) -> SpanModel | None:
    """Train on the proposals in all documents.

    A proposal that overlaps a strict find of its kind is a positive example,
    any other a negative one.  The trees learn from all of them.  Thresholds
    count all of them too: documents are dealt into two halves by a hash of
    their key and text, and each half is scored by trees that learned from the
    other.  A kind's threshold is the lowest score from which on at least
    `precision` of the proposals are positive; a kind without one adds nothing.
    A half whose other half has only one sort of example is scored by the trees
    learned from both.  None if there is no positive or no negative example.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # proposals that look alike are one example with their number as its weight, so the trees read a small table
    examples = (docs.select(F.pmod(F.xxhash64(key, text), F.lit(2)).alias("half"), body.alias("body"))
                .withColumn("strict", strict_spans(F.col("body")))
                .select("half", "strict", F.explode(proposals(F.col("body"))).alias("span"))
                .select("half", "span.kind", "span.features", _overlaps(F.col("span"), F.filter(
                    "strict", lambda s: s["kind"] == F.col("span.kind"))).cast("double").alias("label"))
                .groupBy("half", "kind", "features", "label").agg(F.count("*").cast("double").alias("n")).persist())
    model = _fit_trees(examples)
    if model is None:
        examples.unpersist()
        return None
    first, second = [_fit_trees(examples.where(F.col("half") == half)) or model for half in (0, 1)]
    score = F.when(F.col("half") == 0, second.score(F.col("features"))).otherwise(first.score(F.col("features")))
    scored = (examples.groupBy("kind", F.round(score, 3).alias("score"))
              .agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).orderBy("kind", F.desc("score")).collect())
    examples.unpersist()
    thresholds: dict[str, float] = {}
    for kind in KINDS:
        hits = seen = 0
        for row in (r for r in scored if r.kind == kind):
            hits, seen = hits + row.hits, seen + row.n
            if hits >= precision * seen:
                thresholds[kind] = row.score
    return SpanModel(model.trees, thresholds)


def with_personal_data(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """Add `strict_spans` and `spans`, arrays of (kind, start, end) ordered by kind and start, to every row.

    `spans` holds the strict finds and what the model adds to them.  Positions
    are code points, ends are exclusive.  Null texts have no spans.
    """
    found = docs.withColumn("_body", F.coalesce(F.col(text), F.lit(""))).withColumn("strict_spans", strict_spans(F.col("_body")))
    added = F.array().cast(SPANS)
    if model and model.thresholds:
        limits = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
        new = F.filter(proposals(F.col("_body")), lambda p: ~_overlaps(p, F.col("strict_spans")) & F.coalesce(
            F.round(model.score(p["features"]), 3) >= F.element_at(limits, p["kind"]), F.lit(False)))
        added = F.transform(new, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    by_kind = lambda spans: F.concat(*[F.array_sort(F.filter(spans, lambda s: s["kind"] == kind)) for kind in KINDS])
    return (found.withColumn("_added", added)
            .withColumn("spans", F.when(F.size("_added") == 0, F.col("strict_spans"))
                        .otherwise(by_kind(F.concat("strict_spans", "_added")))).drop("_body", "_added"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, label))).otherwise(state["parts"]).alias("parts"))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, empty, step, rest)).otherwise(text)

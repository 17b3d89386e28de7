"""Finding personal data in text with exact formats and a learned judge of what only looks like them.

Formats that can be checked (email, IP address, card and phone number) are always found.  Generators
with loose patterns propose further spans, which may overlap: numbers without a leading plus, addresses
written to mislead robots.  Boosted trees judge each proposal by its format and what stands around it.
They learn from the proposals that an exact format confirms, but never see what settles that format (the plus
sign, the @, the check digit), so they also recognise data without it.  A proposal is taken if its score passes a
threshold.  All proposals of all texts teach the trees and set the thresholds; those that look alike are counted, so
that trees grow from the few different ones.

Everything is a SQL function on the text's own row, trees included, so texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.sources.tables import TableStore

# A span may only start where a run of such characters starts or the last match ended.  This changes no
# match, but keeps long texts without any from being searched again from every character.
EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
FORMATS = {
    "email": EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "address": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[\[({]at[\])}]) ?[A-Za-z0-9-]++(?: ?(?:\.|[\[({]dot[\])}]) ?[A-Za-z0-9-]++)++",
    # Calendar dates are no proposals.
    "number": r"(?<![0-9])(?![0-9]{4}-[0-9]{2}-[0-9]{2})\(?[0-9](?:[ ().-]{0,3}[0-9]){8,18}+(?![0-9])",
}
KINDS = [*FORMATS, *GENERATORS]
# Words before a span that announce personal data.
CUES = r"(?i)\b(call|card|contact|e-?mail|fax|ip|mobile|phone|tel|write)\b"
CONTEXT = 24

IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPANS = "array<struct<kind:int,start:int,end:int>>"
PROPOSALS = "array<struct<kind:int,start:int,end:int,features:array<double>>>"

TREES, DEPTH = 20, 3
# More than any feature has values as a rule, so that trees may split at each of them.
BINS = 1024
# Share of right proposals among those above a threshold, and how many must lie there.
PRECISION, LEAST_EXAMPLES = 0.95, 20


def running_totals(values: Column) -> Column:
    """Sums of the first 1, 2, ... values, taken in blocks so that long arrays are copied seldom."""
    block = 256
    state = lambda total, sums: F.struct(total.alias("total"), sums.alias("sums"))
    none = F.array().cast("array<int>")

    def add(so_far: Column, value: Column) -> Column:
        return state(so_far["total"] + value, F.array_append(so_far["sums"], so_far["total"] + value))

    def add_block(so_far: Column, i: Column) -> Column:
        return F.aggregate(F.slice(values, i * block + 1, F.lit(block)), state(so_far["total"], none), add,
                           lambda new: state(new["total"], F.concat(so_far["sums"], new["sums"])))

    blocks = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
    return F.aggregate(blocks, state(F.lit(0), none), add_block, lambda done: done["sums"])


def find_matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as (start, end, body, before, after), in characters; the last two hold what surrounds them."""
    # Arrays of one element make Spark work out what is used several times only once.
    parts = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("bodies")))
    sized = F.transform(parts, lambda part: F.struct(part["gaps"].alias("gaps"), part["bodies"].alias("bodies"), F.transform(
        part["bodies"], lambda body, i: F.length(F.get(part["gaps"], i)) + F.length(body)).alias("sizes")))
    ended = F.transform(sized, lambda part: F.struct(
        part["gaps"].alias("gaps"), part["bodies"].alias("bodies"), running_totals(part["sizes"]).alias("ends")))
    return F.transform(ended, lambda part: F.transform(part["bodies"], lambda body, i: F.struct(
        (F.get(part["ends"], i) - F.length(body)).alias("start"), F.get(part["ends"], i).alias("end"), body.alias("body"),
        F.right(F.get(part["gaps"], i), F.lit(CONTEXT)).alias("before"),
        F.left(F.get(part["gaps"], i + 1), F.lit(CONTEXT)).alias("after"))))[0]


def count_digits(body: Column) -> Column:
    return F.length(F.regexp_replace(body, "[^0-9]", ""))


def passes_check(kind: str, body: Column) -> Column:
    """Whether a match of a format holds what its pattern alone can't tell."""
    if kind == "ip":
        return F.regexp_like(body, F.lit(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
    if kind == "card":
        return count_digits(body).between(12, 19) & F.call_function("luhn_check", F.regexp_replace(body, "[ -]", ""))
    return count_digits(body).between(9, 15) if kind == "phone" else F.lit(True)


def possible(kind: str, text: Column) -> Column:
    """A quick test that most texts without a match fail."""
    if kind == "email":
        return F.contains(text, F.lit("@"))
    if kind == "address":
        return F.regexp_like(text, F.lit(r"@|[\[({]at[\])}]"))
    return F.contains(text, F.lit("+")) if kind == "phone" else F.regexp_like(text, F.lit("[0-9][0-9 ().-]{5}"))


def find_formats(text: Column) -> Column:
    """Spans of all exact formats as (kind, start, end), kind by kind."""
    def find(number: int, kind: str, pattern: str) -> Column:
        right = F.filter(find_matches(text, pattern), lambda match: passes_check(kind, match["body"]))
        spans = F.transform(right, lambda match: F.struct(
            F.lit(number).alias("kind"), match["start"].alias("start"), match["end"].alias("end")))
        return F.when(possible(kind, text), spans).otherwise(F.array().cast(SPANS))

    return F.concat(*(find(number, *one) for number, one in enumerate(FORMATS.items())))


def features(kind: Column, match: Column) -> Column:
    """What the trees see of a proposal: its format and context, without what settles an exact format."""
    body, before = match["body"], match["before"]
    is_so = lambda column, pattern: F.regexp_like(column, F.lit(pattern)).cast("double")
    number = lambda column: column.cast("double")
    return F.array(
        number(kind), number(F.length(body)), number(count_digits(body)),
        number(F.regexp_count(body, F.lit("[0-9]+"))), number(F.regexp_count(body, F.lit(r"\."))),
        number(F.length(F.regexp_extract(body, "^[^0-9]*([0-9]*)", 1))), is_so(body, r"\("), is_so(body, "-"),
        is_so(before, r"[\w=/#$-]$"), is_so(match["after"], r"^[\w=/#$-]"), is_so(before, r"[:=]\s*\W?$"), is_so(before, CUES))


def propose(text: Column) -> Column:
    """Proposed spans of all generators as (kind, start, end, features)."""
    def find(number: int, kind: str, pattern: str) -> Column:
        spans = F.transform(find_matches(text, pattern), lambda match: F.struct(
            F.lit(number).alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
            features(F.lit(number), match).alias("features")))
        return F.when(possible(kind, text), spans).otherwise(F.array().cast(PROPOSALS))

    return F.concat(*(find(number, *one) for number, one in enumerate(GENERATORS.items(), len(FORMATS))))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))


def tree_score(lines: Iterator[str]) -> Callable[[Column], Column]:
    """A regression tree, from its printed form, as an expression over an array of features."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return lambda values: F.lit(float(leaf[1]))
    feature, bound = re.search(r"feature (\d+) <= ([^)]+)", line).groups()
    low = tree_score(lines)
    next(lines)
    high = tree_score(lines)
    return lambda values: F.when(values[int(feature)] <= float(bound), low(values)).otherwise(high(values))


def count_examples(found: DataFrame) -> DataFrame:
    """All proposals as ``kind``, ``features``, ``label`` (an exact format confirms it) and their number ``n``.

    ``half_0`` and ``half_1`` share out that number evenly.
    """
    examples = (found.select("_exact", F.explode("_proposed").alias("one"))
                .groupBy("one.kind", "one.features", overlaps(F.col("one"), F.col("_exact")).cast("int").alias("label"))
                .agg(F.count(F.lit(1)).alias("n")))
    odd_one = F.pmod(F.xxhash64("features", "label"), F.lit(2))
    return (examples.withColumn("half_0", F.shiftright(F.col("n") + odd_one, 1))
            .withColumn("half_1", F.col("n") - F.col("half_0")))


def train_judge(examples: DataFrame, number: str = "n", seed: int = 1) -> Callable[[Column], Column] | None:
    """A score from 0 to 1 for an array of features, learned from examples that each count ``number`` times.

    None if there are not both right and wrong ones.
    """
    examples = examples.where(F.col(number) > 0)
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    trees = GBTClassifier(labelCol="label", weightCol=number, maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, seed=seed,
                          cacheNodeIds=False)
    model = trees.fit(examples.select("label", number, array_to_vector("features").alias("features")))
    parts = [(weight, tree_score(iter(tree.toDebugString.splitlines()[1:])))
             for weight, tree in zip(model.treeWeights, model.trees)]
    return lambda values: 1 / (1 + F.exp(-2 * sum(weight * score(values) for weight, score in parts)))


def set_thresholds(examples: DataFrame) -> dict[int, float]:
    """For each kind the lowest score above which enough proposals are right; kinds without one are left out.

    Each half of the examples is scored by trees that learned from the other half.
    """
    judges = train_judge(examples, "half_1"), train_judge(examples, "half_0")
    if None in judges:
        return {}
    scored = examples.select("kind", "label", F.explode(F.array(*(
        F.struct(judge(F.col("features")).alias("score"), F.col(f"half_{i}").alias("n"))
        for i, judge in enumerate(judges)))).alias("one")).where("one.n > 0")
    bins = (scored.groupBy("kind", F.floor(F.col("one.score") * 100).alias("bin"))
            .agg(F.sum("one.n").alias("n"), F.sum(F.col("one.n") * F.col("label")).alias("right"))
            .orderBy("kind", F.desc("bin")).collect())
    thresholds, seen = {}, {}
    for row in bins:
        n, right = (a + b for a, b in zip(seen.get(row.kind, (0, 0)), (row.n, row.right)))
        seen[row.kind] = n, right
        if n >= LEAST_EXAMPLES and right >= PRECISION * n:
            thresholds[row.kind] = row.bin / 100
    return thresholds


def find_personal_data(docs: DataFrame, *, text: str = "text", spans: str = "spans",
                       keep_text: bool = True) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, score) by start, then kind, in characters, ends exclusive.

    Spans of the exact formats (``FORMATS``) score 1.  Others carry their generator's name as kind and touch none
    of an exact format.  A null or empty text has no spans; repeated rows are treated alike.
    If all proposals are right or all wrong, or there are too few to set a threshold, only exact formats are found.
    A column named ``spans`` is replaced.  ``keep_text=False`` leaves the text out of the result.
    """
    store = TableStore.for_job(docs.sparkSession, "personal")
    # Written once, so that patterns are searched for once, not again for training.
    columns = [name for name in docs.columns if name != spans and (keep_text or name != text)]
    found = docs.withColumns({"_exact": find_formats(F.col(text)), "_proposed": propose(F.col(text))})
    found = store.overwrite(found.select(*columns, "_exact", "_proposed"), "steps", "proposals")

    examples = store.overwrite(count_examples(found), "steps", "examples").coalesce(4)
    thresholds = set_thresholds(examples)
    judge = train_judge(examples) if thresholds else None

    span = lambda one, score: F.struct(one["kind"].alias("kind"), one["start"].alias("start"), one["end"].alias("end"),
                                       score.alias("score"))
    taken = F.transform("_exact", lambda one: span(one, F.lit(1.0)))
    if thresholds:
        least = F.create_map(*(F.lit(value) for pair in thresholds.items() for value in pair))
        judged = F.transform(F.filter("_proposed", lambda one: ~overlaps(one, F.col("_exact"))),
                             lambda one: span(one, judge(one["features"])))
        taken = F.concat(taken, F.filter(judged, lambda one: one["score"] >= least[one["kind"]]))
    in_order = F.array_sort(F.transform(taken, lambda one: F.struct(one["start"], one["kind"], one["end"], one["score"])))
    names = F.array(*map(F.lit, KINDS))
    return found.select(*columns, F.coalesce(F.transform(in_order, lambda one: F.struct(
        F.get(names, one["kind"]).alias("kind"), one["start"].alias("start"), one["end"].alias("end"),
        one["score"].alias("score"))), F.array()).alias(spans))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span, as ``find_personal_data`` gives them, replaced by its kind in brackets."""
    state = lambda at, kept: F.struct(at.alias("at"), kept.alias("kept"))
    gap = lambda done, end: F.substring(text, done["at"] + 1, end - done["at"])
    # Of overlapping spans the first gives the name.
    return F.aggregate(
        spans, state(F.lit(0), F.lit("")), lambda done, span: F.when(span["start"] >= done["at"], state(
            span["end"], F.concat(done["kept"], gap(done, span["start"]), F.lit("["), span["kind"], F.lit("]"))))
        .otherwise(state(F.greatest(done["at"], span["end"]), done["kept"])),
        lambda done: F.concat(done["kept"], gap(done, F.length(text))))

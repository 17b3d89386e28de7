"""Mixing sources to target weights by apportioning the words of the mix.

Sainte-Laguë's method deals them out: the next word goes to the source with the highest
quotient of its target and twice its words so far plus one.  Only the last few words of
each source are in question, so only those are dealt one by one.  Each source then gives
its words from its documents in a seeded order, starting again at the front when they run
out and cutting the last document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import TOKEN_PATTERN
from tripflow.operators.dims import bounded_broadcast
from tripflow.sources.tables import TableStore

# Most copies of its own text that a source gives.
MAX_REPEATS = 3
# Stretches into which the seeded order of a source is parted.
STRETCHES = 4_096

EVERYTHING = (Window.unboundedPreceding, Window.unboundedFollowing)


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code
    point order, null last, take the weights in turn, again and again.  All sizes are
    shared out by weight, but no target exceeds ``max_repeats`` times its source's
    size; what is above goes to the others by weight.  Adds ``weight``, ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # Sources reach their limits in the order of limit per weight.  With the first
    # ones at their limits, the others share what is left; the highest such share is
    # the one at which everything is dealt out.
    full = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    left = (F.sum("source_size").over(full.rowsBetween(*EVERYTHING))
            - F.coalesce(F.sum(cap).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    share = left / F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight).withColumn("_share", share)
            .withColumn("_share", F.max("_share").over(full.rowsBetween(*EVERYTHING)))
            .withColumn("target", F.least(F.col("_share") * F.col("weight"), cap)).drop("_share"))


def source_quotas(targets: DataFrame) -> DataFrame:
    """Deal all words of the mix to the sources by highest quotients.

    Returns ``source`` and ``words``, without sources that get none.
    """
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("target").over(everything)
    # With rounding that suits it worst or best, a source's quota is off by this share and a word.
    share = F.count(F.lit(1)).over(everything) / (2 * F.greatest(total, F.lit(1.0)))
    sure = F.greatest(F.floor(F.col("target") * (1 - share)) - 2, F.lit(0)).cast("long")
    most = F.ceil(F.col("target") * (1 + share)).cast("long") + 1
    quotients = (targets.where("target > 0").withColumn("_sure", sure).withColumn("_most", most)
                 .withColumn("_open", F.round(total).cast("long") - F.sum("_sure").over(everything))
                 .select("source", "target", "_open", F.explode(F.sequence("_sure", "_most")).alias("_held"))
                 .withColumn("_quotient", F.col("target") / (2 * F.col("_held") + 1)))
    turn = F.row_number().over(Window.orderBy(F.desc("_quotient"), F.col("source").asc_nulls_last()))
    return (quotients.withColumn("_turn", turn).where(F.col("_turn") <= F.col("_open"))
            .groupBy("source").agg((F.max("_held") + 1).alias("words")))


def mix_sources(docs: DataFrame, weights: Sequence[float], seed: int = 0, *, size: str = "size",
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes from each document.

    ``docs`` has ``doc_id``, ``source`` and the number of words in ``size`` (not
    null).  Adds ``source_size``, ``target`` (of the document's source) and ``taken``
    (words taken, repeats counted, at most ``max_repeats`` times the size), replacing
    columns of those names.  A source's words taken differ from its target by about a
    word, however small the source.  Null is a source like any other.  Empty documents give nothing, repeated
    rows count each, an empty table stays empty.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    hashed = docs.select(*kept, F.xxhash64(F.lit(seed), "doc_id").alias("_hash"))
    rows = hashed.withColumn("_stretch", F.pmod("_hash", F.lit(STRETCHES)).cast("int"))
    store = TableStore.for_job(docs.sparkSession, "mix")
    lengths = store.overwrite(rows.groupBy("source", "_stretch").agg(F.sum(size).alias("_words")),
                              "steps", "stretches")
    targets = store.overwrite(
        source_targets(lengths.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats),
        "steps", "targets")
    given = source_quotas(targets).withColumnRenamed("source", "_source")
    wanted = (targets.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
              .withColumn("_wanted", F.least(F.coalesce("words", F.lit(0)), F.col("source_size") * max_repeats))
              .withColumn("_rounds", F.expr("coalesce(_wanted div nullif(source_size, 0), 0)"))
              .withColumn("_rest", F.col("_wanted") - F.col("_rounds") * F.col("source_size"))
              .select("source", "source_size", "target", "_rounds", "_rest"))
    # The stretch of the seeded order in which the last, incomplete round ends.
    before = Window.partitionBy("source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    edges = (lengths.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
             .withColumnRenamed("source", "_source")
             .join(wanted, F.col("source").eqNullSafe(F.col("_source")))
             .where(F.col("_before") <= F.col("_rest"))
             .groupBy("source", "source_size", "target", "_rounds", "_rest")
             .agg(F.max(F.struct("_stretch", "_before")).alias("_edge"))
             .select(F.col("source").alias("_source"), "source_size", "target", "_rounds",
                     F.col("_edge._stretch").alias("_edge"),
                     (F.col("_rest") - F.col("_edge._before")).alias("_rest")))
    edges = bounded_broadcast(store.overwrite(edges, "steps", "edges"))
    placed = rows.join(edges, F.col("source").eqNullSafe(F.col("_source")))
    whole = (placed.where("_stretch <> _edge")
             .withColumn("taken", F.col(size) * (F.col("_rounds") + (F.col("_stretch") < F.col("_edge")).cast("long"))))
    order = (Window.partitionBy("source", "_stretch").orderBy("_hash", "doc_id", size)
             .rowsBetween(Window.unboundedPreceding, -1))
    cut = (placed.where("_stretch = _edge")
           .withColumn("_rest", F.col("_rest") - F.coalesce(F.sum(size).over(order), F.lit(0)))
           .withColumn("taken", F.col(size) * F.col("_rounds")
                       + F.greatest(F.lit(0), F.least(F.col(size), F.col("_rest")))))
    columns = [*kept, "source_size", "target", "taken"]
    return whole.select(columns).unionByName(cut.select(columns))


def write_mix(docs: DataFrame, weights: Sequence[float], seed: int = 0, *, text: str = "text", **options) -> DataFrame:
    """The documents of the mix, repeated or cut as ``mix_sources`` says.

    Returns the columns of ``docs``.  A document that gives more words than it has
    comes several times; at the end of a source's share one document is cut after a
    word.  Documents that give nothing are left out.
    """
    mixed = mix_sources(docs.withColumn("_size", word_count(text)), weights, seed, size="_size", **options)
    copies = mixed.where("taken > 0").withColumn(
        "_words", F.explode(F.expr("transform(sequence(0, cast((taken - 1) div greatest(_size, 1) as int)),"
                                   " i -> least(_size, taken - i * _size))")))
    # Java's split keeps the white space with the word before it.
    first = F.array_join(F.slice(F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"), 1,
                                 F.col("_words").cast("int") + F.col(text).rlike(r"^[\x20\x09-\x0D]").cast("int")), "")
    cut = copies.withColumn(text, F.when(F.col("_words") < F.col("_size"), first).otherwise(F.col(text)))
    return cut.select(docs.columns)

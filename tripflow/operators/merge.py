"""Insert-only merge by a composite key, in place and as a set computation.

The loads merge upload batches into bronze keyed by (pickup, dropoff)
timestamps: a batch row is appended when its key is not yet in the target;
target rows are never updated or deleted, and rows of one batch that share a
new key are all appended.  Applying batches k = 1..n in order is therefore
equivalent to one set computation: a row of batch k is inserted iff its key
is absent from the starting target and from every batch j < k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unmatched_rows(source: DataFrame, target_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key has no match in ``target_keys`` (a left anti join).

    The target's keys are made distinct first: a key repeated in a third of
    the target collapses map-side to one row, so no join task receives it
    whole, and the join reuses that key partitioning without another shuffle.
    """
    return source.join(target_keys.select(*keys).distinct(), keys, "left_anti")


def scope_to_seconds(history: DataFrame, batches: DataFrame, ts_col: str, inside: bool = True) -> DataFrame:
    """History rows in those seconds of the calendar in which ``batches[ts_col]`` has rows.

    With ``inside`` false, all other history rows instead, also those without a time.

    Exact for merges whose key contains ``ts_col``: a history row in another
    second cannot match.  The seconds are kept as one number of 60 bits for each minute,
    so a month of batches takes about 1 MB however many rows it has.  They are sent to
    all tasks, and the history is filtered where it is read instead of being shuffled whole;
    a few late rows on every date no longer bring in all trips of those dates.
    """
    def minute(ts: Column) -> Column:
        return F.unix_date(F.to_date(ts)).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.second(ts_col))
    seconds = batches.groupBy(minute(F.col(ts_col)).alias("_minute")).agg(F.bit_or(bit).alias("_seconds"))
    ts = F.col(ts_col)
    return history.join(F.broadcast(seconds), (minute(ts) == F.col("_minute"))
                        & (F.getbit("_seconds", F.second(ts)) == 1), "left_semi" if inside else "left_anti")


def insertable_rows(staged: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
    """Staged rows whose key is not ``held``; the same rows as ``unmatched_rows`` gives.

    Most of an upload is newer than all history.  Only staged rows in seconds with held keys are
    joined by key; the others go in as they are read, so a join too large for a broadcast does
    not shuffle the whole upload.  ``held`` is read several times and is best a stored table.
    """
    return scope_to_seconds(staged, held, keys[0], inside=False).unionByName(
        unmatched_rows(scope_to_seconds(staged, held, keys[0]), held, keys))


def flag_first_inserts(history: DataFrame, batches: DataFrame, keys: list[str],
                       batch_col: str = "upload_id") -> DataFrame:
    """Flag each batch row with ``inserted``: whether the ordered merge appends it.

    Adds ``inserted`` (boolean).  The earliest batch per key and the distinct
    history keys are combined map-side, so a hot key costs no more than others
    there.  The join back to the batch rows also compares a hash of the key:
    both of its sides are then shuffled for this join alone, which lets adaptive
    execution split the rows of a hot key over several tasks.
    """
    first = batches.groupBy(*keys).agg(F.min(batch_col).alias("_first_batch"))
    seen = (scope_to_seconds(history.select(*keys), batches, keys[0])
            .distinct().withColumn("_in_history", F.lit(True)))
    key_state = first.join(seen, keys, "left").withColumn("_key_hash", F.xxhash64(*keys))
    flagged = batches.withColumn("_key_hash", F.xxhash64(*keys)).join(key_state, [*keys, "_key_hash"], "inner")
    return (flagged.withColumn(
        "inserted",
        (F.col(batch_col) == F.col("_first_batch")) & F.col("_in_history").isNull())
        .drop("_first_batch", "_in_history", "_key_hash"))


def newest_versions(rows: DataFrame, identity: list[str], batch_col: str) -> DataFrame:
    """Rows of which no higher batch holds another version; NULLs of ``identity`` equal each other.

    Batches are compared per identity first, map-side.  Only identities found in several batches
    take part in the join, which Spark can split where one identity has very many rows.
    """
    resent = (rows.groupBy(*[F.col(c).alias(f"_{c}") for c in identity])
              .agg(F.min(batch_col).alias("_oldest"), F.max(batch_col).alias("_newest"))
              .where(F.col("_oldest") < F.col("_newest")))
    older = F.col(batch_col) < F.col("_newest")
    for c in identity:
        older &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(resent, older, "left_anti")

"""Chat formatting: one training example for each reply of an assistant.

An example holds the conversation up to and including one assistant turn, and only
that turn's text is to be learned.  Turns are marked with control strings; the same
strings inside texts are escaped by a backslash, so that no text can end its turn, and
``read_turns`` gets every text back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: backslash as ``\\s``, line feed as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_replies(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn`` (nulls last), ties by role and text; a null role or text counts as empty,
    and null is a conversation like any other.  Returns ``conv_id``, ``example`` (from
    0), ``text``, and ``loss_start`` and ``loss_end``, the characters of ``text`` to be
    learned (from 0, end exclusive).  What follows the last reply is not lost: it comes
    as a last example with the whole conversation and nothing to learn (nulls).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", role.alias("role"), text.alias("text"))
    talks = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("parts", F.transform("turns", lambda t: F.concat(
                 F.lit(TURN_START), escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(TURN_END)))))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    examples = talks.select("conv_id", "turns", "parts", F.posexplode(ends).alias("example", "end"))
    reply = F.element_at("turns", F.col("end"))
    end = F.when(reply["role"] == "assistant", F.length("text") - len(TURN_END))
    return (examples.withColumn("text", F.array_join(F.slice("parts", F.lit(1), F.col("end")), ""))
            .select("conv_id", "example", "text", (end - F.length(escape(reply["text"]))).alias("loss_start"),
                    end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    parts = F.split(text, TURN_END.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        unescape_role(F.substring_index(F.substr(part, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text")))


def read_loss() -> Column:
    """The text to be learned from each example; null if there is none."""
    return unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what the formatted examples hold.

    Everything is read back from the examples: the number of turns and a digest of
    their roles and texts, number of characters and digest of all text to be learned,
    and the number of characters written.
    """
    examples = format_replies(turns).withColumn("loss", read_loss())
    last = F.max(F.struct("example", "text"))["text"]
    talks = (examples.groupBy("conv_id")
             .agg(last.alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
                  F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"))
             .withColumn("turns", read_turns(F.col("text")))
             .withColumn("loss", F.array_join(F.transform("losses", lambda x: x["loss"]), "")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))

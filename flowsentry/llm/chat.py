"""Chat transcripts as training text, with a mask of what the model is to learn.

Everything happens in Spark expressions: the turns of a conversation are
collected and sorted, neighbouring turns of one role become one block, and the
blocks are joined. Control strings inside texts are escaped, so that the
turns can be read back exactly.

    <|user|>first<|more|>second<|end|>
    <|assistant|>answer<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MORE, END = "<|more|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash into everything that looks like the start of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id, segments, formatted``.

    ``turns`` needs ``conv_id, turn, role, text``; others are ignored. Turns are
    ordered by ``turn``, nulls first, then by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty. ``formatted`` is the
    transcript and ``segments`` the same in pieces, each with ``loss`` true
    where the model learns it: the texts of the assistant, without marks. A
    conversation is one row, so all of it meets in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A block begins where the role changes.
    index = F.sequence(F.lit(0), F.size("turns") - 1)
    role = lambda i: F.get("turns", i)["role"]
    chats = chats.withColumn("begins", F.filter(index, lambda i: (i == 0) | (role(i) != role(i - 1))))

    def block(begin: Column, k: Column) -> Column:
        end = F.coalesce(F.get("begins", k + 1), F.size("turns"))
        merged = F.slice("turns", begin + 1, end - begin)
        head = F.concat(F.lit("<|"), F.url_encode(role(begin)), F.lit("|>"))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        texts = F.transform(merged, lambda t, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit(MORE)), F.lit(False)),
            segment(escaped(t["text"]), t["role"] == LEARNED_ROLE),
        ))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    chats = chats.select("conv_id", F.flatten(F.transform("begins", block)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as an array of ``role, text``, as they were before formatting."""

    def turns(block: Column) -> Column:
        role = F.url_decode(F.regexp_extract(block, r"\A<\|([^|]*)\|>", 1))
        texts = F.split(F.regexp_replace(block, r"\A<\|[^|]*\|>", ""), r"<\|more\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back.

    One row for each: its number of turns, a digest of roles and texts, length
    and digest of what the model learns, and the transcript's length.
    """
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    chats = chats.withColumn("learned", F.array_join(learned, ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

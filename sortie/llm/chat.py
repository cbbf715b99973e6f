"""Chat conversations as training examples, one for every assistant reply.

An example is all turns up to the reply, and only the reply's text is trained on.
A turn is written ``<s>role``, a line break, its text and ``</s>``. Control
strings inside a text get a backslash, which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.llm.storage import stored

# Strings that mean something to chat models, the template's own included. A
# text may already hold an escaped one; it gets one backslash more.
_CONTROL = r"(</?|\[/?|<\|)(\\*)(s>|INST\]|im_start\|>|im_end\|>|endoftext\|>)"
_ESCAPED = r"(</?|\[/?|<\|)\\(\\*)(s>|INST\]|im_start\|>|im_end\|>|endoftext\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): ``conv_id``,
    ``n_turns`` (turns in the example), ``formatted``, and the trained part as
    ``loss_start`` (characters before it) and ``loss_length``.

    Turns are ordered by number, equal numbers by role and text, so repeated rows
    stay repeated turns. A null role or text is empty. Turns after the last reply
    come as one more example without a trained part, so no turn is lost.
    """
    one = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    head = lambda t: F.concat(F.lit("<s>"), escape(F.regexp_replace(F.regexp_replace(t["role"], r"\\", r"\\\\"), "\n", r"\\n")), F.lit("\n"))
    written = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), F.length(head(t)).alias("head"), F.concat(head(t), escape(t["text"]), F.lit("</s>")).alias("turn")))
    written = whole.select("conv_id", written.alias("turns"))
    until = F.explode(F.expr("filter(sequence(1, size(turns)), i -> turns[i - 1].role = 'assistant' or i = size(turns))"))
    examples = written.select("conv_id", "turns", until.alias("n_turns"))
    last = F.expr("turns[n_turns - 1]")
    trained = last["role"] == "assistant"
    formatted = F.expr("array_join(transform(slice(turns, 1, n_turns), t -> t.turn), '')")
    return examples.select("conv_id", "n_turns", formatted.alias("formatted"), last["head"].alias("head"), F.length(last["turn"]).alias("size"), trained.alias("trained")).select(
        "conv_id", "n_turns", "formatted",
        F.when(F.col("trained"), F.length("formatted") - F.col("size") + F.col("head")).alias("loss_start"),
        F.when(F.col("trained"), F.col("size") - F.col("head") - len("</s>")).otherwise(0).alias("loss_length"),
    )


def read_conversations(examples: DataFrame) -> DataFrame:
    """Turns and trained replies read back from formatted examples: ``conv_id``,
    ``turns`` (role, text), ``replies`` in order and ``formatted_chars``."""
    reply = F.when(F.col("loss_start").isNotNull(), unescape(F.expr("substring(formatted, loss_start + 1, loss_length)")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("formatted"),
        F.sort_array(F.collect_list(F.when(reply.isNotNull(), F.struct("n_turns", reply.alias("text"))))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    parts = F.expr("transform(filter(split(formatted, '</s>', -1), (t, i) -> t != ''), t -> substring(t, 4))")
    role = lambda t: F.regexp_replace(F.regexp_replace(unescape(F.substring_index(t, "\n", 1)), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    turn = lambda t: F.struct(role(t).alias("role"), unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text"))
    return read.select("conv_id", F.transform(parts, turn).alias("turns"), F.expr("transform(replies, r -> r.text)").alias("replies"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text), reads the examples back
    and returns digests of their turns and trained replies."""
    read = read_conversations(stored(format_conversations(turns), "chat"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars",
    )

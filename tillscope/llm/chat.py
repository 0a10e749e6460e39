"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all preceding turns are its
context and only that reply is trainable. An example is its ``context`` followed
by its ``text``, which holds the turns since the reply before and the reply. As
each example repeats the turns before it, a conversation's examples grow with the
square of its turns.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break.
Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no
text can end its turn or start another, and the original can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def training_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn: ``reply`` (from 0), ``context_chars``, ``text``, ``loss_start``, ``loss_end``, ``context``.

    ``context`` holds all turns up to the reply before, ``text`` holds the turns since the reply before; the loss span, in characters
    of ``text``, covers the reply's words alone. Turns after the last reply form
    one more row without a loss span. Turns are taken in order of number, then of role
    and text; repeated turns stay; a missing role or text is empty.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), escape(F.coalesce(F.col(text), F.lit(""))).alias("said"))
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "said")
    is_reply = F.col("role") == "assistant"
    placed = said.select(
        "conversation", F.row_number().over(in_order).alias("place"), is_reply.alias("trained"), F.length("said").alias("chars"),
        F.coalesce(F.sum(is_reply.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("reply"),
        F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR), F.col("said"), F.lit(END + "\n")).alias("written"))
    grouped = placed.groupBy("conversation", "reply").agg(
        F.sort_array(F.collect_list(F.struct("place", "written"))).alias("parts"),
        F.max(F.when(F.col("trained"), F.col("chars"))).alias("chars"))  # only a group's last turn is a reply
    whole = grouped.select("conversation", "reply", "chars", F.array_join("parts.written", "").alias("text"))
    end = F.when(F.col("chars").isNotNull(), F.length("text") - len(END) - 1)
    before = Window.partitionBy("conversation").orderBy("reply").rowsBetween(Window.unboundedPreceding, -1)
    return whole.select(
        F.col("conversation").alias(conversation), F.col("reply").cast("int").alias("reply"),
        F.coalesce(F.sum(F.length("text").cast("long")).over(before), F.lit(0)).alias("context_chars"),
        "text", (end - F.col("chars")).alias("loss_start"), end.alias("loss_end"),
        F.array_join(F.collect_list("text").over(before), "").alias("context"))


def read_conversations(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Restore each conversation from its examples: ``turns`` (role, text), the trained texts, and the formatted size."""
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy(conversation).agg(
        F.max_by(F.concat("context", "text"), "reply").alias("written"),  # the last example holds every turn
        F.sort_array(F.collect_list(F.when(F.col("loss_end").isNotNull(), F.struct("reply", reply.alias("said"))))).alias("replies"))
    written = F.split("written", r"<\|im_start\|>")
    turns = F.transform(F.slice(written, 2, F.size(written)), lambda turn: F.split(turn, r"<\|im_sep\|>|<\|im_end\|>"))
    return whole.select(
        conversation, F.transform(turns, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text"))).alias("turns"),
        F.col("replies.said").alias("trained"), F.length("written").cast("long").alias("formatted_chars"))


def conversation_digests(spark: SparkSession, turns: DataFrame, folder: str) -> DataFrame:
    """Write ``turns`` as training examples to the new ``folder`` and digest each conversation as read back."""
    training_examples(turns).write.parquet(folder)
    restored = read_conversations(spark.read.parquet(folder))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return restored.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")

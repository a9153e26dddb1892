"""Chat transcripts as training examples.

Every reply of the assistant becomes an example of its own: all turns before it are
context, and the reply alone is trainable.  Turns after the last reply (or a
conversation without one) close with one more example that has no trainable text, so
that the last example of a conversation always holds all of it.

A turn is written ``<|turn|>role<|says|>text<|end|>``.  Control strings inside roles
and texts, of this template and of other common ones (``</s>``, ``[INST]``, ...), get a
backslash behind their first character, so that no text can pose as a turn;
``unescaped`` takes exactly that backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_TAIL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``text``, ``loss_start``, ``loss_chars``.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; other columns are left out.
    Turns are taken in the order of ``turn``, nulls first, ties by role and text; repeated
    rows stay.  A null role or text is empty; null conversation ids form one conversation.
    The trainable part is ``loss_chars`` characters from ``loss_start`` (from 0) on; an
    example without one has 0 of both.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("plain"),
                    F.concat(F.lit(TURN), role, F.lit(SAYS), text, F.lit(END)).alias("written"),
                    F.length(text).alias("chars"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    last = F.size("said")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda n: (F.get("said", n - 1)["role"] == "assistant") | (n == last))
    examples = whole.select("conv_id", F.col("said.written").alias("written"), "said", F.posexplode(ends).alias("example", "n"))
    reply = F.get("said", F.col("n") - 1)
    text = F.concat_ws("", F.slice("written", 1, F.col("n")))
    trainable = reply["role"] == "assistant"
    return (examples.select("conv_id", "example", text.alias("text"), trainable.alias("_on"), reply["chars"].alias("_chars"))
            .select("conv_id", "example", "text",
                    F.when(F.col("_on"), F.length("text") - F.col("_chars") - len(END)).otherwise(0).alias("loss_start"),
                    F.when(F.col("_on"), F.col("_chars")).otherwise(0).alias("loss_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """What a conversation's examples say, read from their text alone.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of each
    turn), ``loss_chars`` and ``loss_sha256`` (all trainable text in order, unescaped) and
    ``formatted_chars`` (length of all examples together).
    """
    trained = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    per = examples.withColumn("_trained", trained).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("_all"),
        F.sort_array(F.collect_list(F.struct("example", "_trained"))).alias("_loss"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.regexp_count("_all", F.lit(r"<\|turn\|>"))
    # Outside the markers nothing looks like one, so each can be replaced by the line feed it stands for.
    plain = unescaped(F.regexp_replace(F.regexp_replace("_all", r"<\|turn\|>", ""), r"<\|(says|end)\|>", "\n"))
    loss = F.concat_ws("", F.col("_loss._trained"))
    return per.select("conv_id", turns.cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
                      F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                      F.col("formatted_chars").cast("long").alias("formatted_chars"))

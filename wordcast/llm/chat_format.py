r"""Format conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its text is trained
on. Turns look like ``<|im_start|>role\ntext<|im_end|>\n``. Strings that steer this or other common templates are
escaped inside texts by a backslash after their first character, and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings by their first character and the rest: <|im_start|> <|im_end|> <s> </s> <<SYS>> <</SYS>> [INST] [/INST]
FIRST = r"([<\[])"
REST = r"(\|im_start\|>|\|im_end\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, whether it has some already or not."""
    return F.regexp_replace(text, FIRST + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, FIRST + r"\\(\\*)" + REST, "$1$2$3")


def _role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_from, loss_chars)`` from ``turns (conv_id, turn, role, text)``.

    ``text`` is the formatted example; the ``loss_chars`` characters after the first ``loss_from`` are the reply,
    the only part to train on. Null roles and texts are empty; equal turn numbers go by role, then text; repeated
    rows are turns of their own. Turns after the last reply, or all if there is none, come as a last example with
    nothing to train on, so that no text is lost. Rows with a null conv_id are one conversation."""
    empty = F.lit("")
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            )
        ).alias("turns")
    )
    head = lambda t: F.concat(F.lit(BEGIN), _role(t["role"]), F.lit("\n"))
    places = F.sequence(F.lit(1), F.size("turns"))
    replies = F.filter(
        places, lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))
    )
    context = F.array_join(F.slice("marked", 1, F.col("example") - 1), "")
    last = F.element_at("turns", F.col("example"))
    return (
        whole.withColumn("marked", F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END))))
        .withColumn("example", F.explode(replies))
        .select(
            "conv_id",
            "example",
            F.concat(context, F.element_at("marked", F.col("example"))).alias("text"),
            (F.char_length(context) + F.char_length(head(last))).alias("loss_from"),
            F.when(last["role"] == "assistant", F.char_length(escape(last["text"]))).otherwise(0).alias("loss_chars"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of ``(role, text)``, restored exactly."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    cut = lambda p: F.instr(p, "\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            _plain_role(F.substring(p, F.lit(len(BEGIN) + 1), cut(p) - len(BEGIN) - 1)).alias("role"),
            unescape(F.substring(p, cut(p) + 1, F.char_length(p))).alias("text"),
        ),
    )


def summarize_examples(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each from what can be read back out of its examples.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the turns of the longest
    example, the trained texts of all in order, and the characters of all examples together."""
    reply = unescape(F.substring(F.col("text"), F.col("loss_from") + 1, F.col("loss_chars")))
    found = (
        prefix_examples(turns)
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("longest"),
            F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
            F.sum(F.char_length("text")).alias("formatted_chars"),
        )
        .withColumn("read", read_turns(F.col("longest")))
        .withColumn("trained", F.array_join(F.transform("replies", lambda r: r["reply"]), ""))
    )
    line = F.lit("\n")
    listed = F.array_join(F.transform("read", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return found.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )

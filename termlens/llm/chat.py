r"""Conversations as training text, and the way back.

A conversation is written as its messages in turn order. Neighbouring turns of
one role form one message::

    <|turn|>user<|text|>first question<|next|>an afterthought<|end|>

Every control string here begins with ``<|``. Inside roles and texts, control
strings of this template and of other common ones get a backslash after their
first character, and one more where backslashes stood there already. So no text
can imitate a marker, and dropping one backslash restores each text exactly.

The loss mask says which parts of the formatted string a model learns to write:
the texts of one role, ``assistant`` by default, without any marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

#: What follows the first character in "<|...", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>" and "<</SYS>>".
_CONTROL_TAIL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with one backslash put into every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, "$1$2$3")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, parts``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``parts`` cuts ``formatted`` into pieces ``(text, learn)``: joined, they are
    the formatted string, and ``learn`` is the loss mask.

    A null role or text counts as empty. Rows of the same turn are ordered by
    role, then text, and repeated rows are all kept. Turns without a number come
    first. Turns without a ``conv_id`` form one conversation of their own.

    A conversation is one value of the result, so its turns do meet in one row;
    the escaping, which is the costly part, is done before that.
    """
    rows = turns.select(
        "conv_id",
        F.struct("turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("row"),
    )
    sorted_rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    begins = sorted_rows.withColumn(
        "begins", F.expr("filter(sequence(0, size(rows) - 1), i -> i = 0 or rows[i].role <> rows[i - 1].role)")
    )
    messages = begins.select(
        "conv_id",
        F.expr("""transform(begins, (b, k) -> struct(
            rows[b].role as role,
            slice(rows, b + 1, coalesce(get(begins, k + 1), size(rows)) - b).text as texts))""").alias("messages"),
    )

    def part(text: str, learn: str = "false") -> str:
        return f"struct({text} as text, {learn} as learn)"

    parts = messages.select(
        "conv_id",
        F.expr(f"""flatten(transform(messages, m -> concat(
            array({part(f"concat('{TURN}', m.role, '{TEXT}')")}),
            flatten(transform(m.texts, (t, k) -> if(k = 0,
                array({part("t", f"m.role = '{learn_role}'")}),
                array({part(f"'{NEXT}'")}, {part("t", f"m.role = '{learn_role}'")})))),
            array({part(f"'{END}'")}))))""").alias("parts"),
    )
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as an array of ``(role, text)``, unescaped."""
    messages = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)

    def turns(message: Column) -> Column:
        role = unescaped(F.substring_index(message, TEXT, 1))
        body = F.substring_index(F.substring_index(message, TEXT, -1), END, 1)
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_learned(parts: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    learned = F.filter(parts, lambda p: p["learn"])
    return F.array_join(F.transform(learned, lambda p: unescaped(p["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of what was read."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("parts")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

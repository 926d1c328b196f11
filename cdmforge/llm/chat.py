r"""Render conversations as training text, with a loss mask, using DataFrame functions only.

A turn is written as::

    ### role:
    text
    </turn>

The text is first written as it is and read back with the grammar. If a control string inside it changes
what is read, as ``</turn>`` would, each control string in the text gets one more backslash in front, which
reading removes; such a text always reads back unchanged. Other texts keep their form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A control string with the backslashes in front of it.
CONTROL = r"(\\*+)(###|</turn>)"
#: Matching begins at the first backslash of a run, so that a long run is read once.
RUN_START = r"(?<!\\)"
#: The end of a turn. In an escaped text a backslash separates the line end from the control string.
END = "\n</turn>\n"
ROLE_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), (":", "\\c"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, RUN_START + CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, RUN_START + r"\\" + CONTROL, "$1$2")


def _write_role(role: Column) -> Column:
    for plain, written in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(written))
    return role


def _read_role(role: Column) -> Column:
    # "\\" is set apart first, so that "\\n" is read as a backslash and an n.
    parts = F.split(role, r"\\\\")
    return F.array_join(F.transform(parts, lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\c"), F.lit(":"))), "\\")


def parse_turns(formatted: Column) -> Column:
    """Turns in a rendered conversation, as an array of ``role`` and ``text``."""
    turns = F.split(formatted, END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        _read_role(F.regexp_extract(turn, r"\A### ([^\n]*):\n", 1)).alias("role"),
        unescape(F.regexp_replace(turn, r"\A### [^\n]*:\n", "")).alias("text")))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: the id, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the ``start`` and ``length``, in characters of ``formatted``, of the texts that a model
    is trained to produce, those of ``learned_role``.

    A null text or role is written as an empty one. Turns are ordered by turn number, null first; turns that
    tie, by role and text. Repeated rows stay repeated turns. Rows without an id form one conversation.
    Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    written = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    header = F.concat(F.lit("### "), _write_role(F.col("role")), F.lit(":\n"))
    plain = F.concat(header, "text", F.lit(END))
    # A control string may also be seen as one by a model, so it must not stand in the text unescaped.
    unchanged = (~F.col("text").rlike("###|</turn>")
                 & (parse_turns(plain) == F.array(F.struct("role", "text"))))
    written = (written.withColumn("body", F.when(unchanged, F.col("text")).otherwise(escape(F.col("text"))))
               .withColumn("header", header)
               .withColumn("length", F.char_length("header") + F.char_length("body") + len(END)))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = (written.withColumn("place", F.row_number().over(order))
              .withColumn("end", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.struct((F.col("end") - len(END) - F.char_length("body")).cast("long").alias("start"),
                    F.char_length("body").cast("long").alias("length"))
    parts = F.array_sort(F.collect_list(F.struct(
        "place", F.concat("header", "body", F.lit(END)).alias("written"),
        F.when(F.col("role") == learned_role, span).alias("span"))))
    return (placed.groupBy("id").agg(parts.alias("parts")).select(
        F.col("id").alias(id_col), F.size("parts").cast("long").alias("n_turns"),
        F.array_join(F.col("parts.written"), "").alias("formatted"),
        F.filter(F.col("parts.span"), lambda s: s.isNotNull()).alias("loss_spans")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")

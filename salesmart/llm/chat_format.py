"""Render conversations as training text that parses back to the same turns.

A turn is written ``[INST]role[/INST]text</s>``. The parser cuts the text at
``</s>`` and each part at its first ``[/INST]``. A role or text that does not
survive this round trip holds a control string; it is escaped by a backslash
after the string's first character, one more than it already has, and read back
again. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)(/?INST\]|/s>)", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)(/?INST\]|/s>)", r"$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, with escapes undone."""
    parts = F.split(formatted, r"\Q" + END + r"\E", -1)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substr(part, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
            unescape(F.substr(part, F.locate(CLOSE, part) + len(CLOSE))).alias("text")))


def _safe(value: Column, turn: Callable[[Column], tuple[Column, Column]]) -> Column:
    """``value`` as it is if the (role, text) of ``turn`` reads back unchanged, else escaped."""
    role, text = turn(value)
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def survives(candidate: Column) -> Column:
        return parse(render_turn(*turn(candidate))) == source
    return F.when(survives(value), value).when(survives(escape(value)), escape(value)).otherwise(
        F.raise_error(F.lit("a turn cannot be written so that it reads back unchanged")).cast("string"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 0) and length
    in ``formatted`` of every text the model is trained on, the assistant's. Turns
    are ordered by number, then role and text, with nulls first; repeated rows are
    turns of their own. Null roles and texts count as empty, null conversation ids
    as one conversation. Other columns are ignored.
    """
    rendered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select("conv_id", "turn", "role", "text",
             _safe(F.col("role"), lambda role: (role, F.lit(""))).alias("safe_role"),
             _safe(F.col("text"), lambda text: (F.lit("user"), text)).alias("safe_text"))
    length = F.char_length("safe_text")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rendered.select(
        "conv_id", F.row_number().over(order).alias("position"), "role", length.alias("length"),
        render_turn(F.col("safe_role"), F.col("safe_text")).alias("piece"),
        F.sum(F.char_length("safe_role") + length + len(OPEN + CLOSE + END)).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("end"))
    span = F.struct((F.col("end") - len(END) - F.col("length")).alias("start"),
                    F.col("length").cast("long").alias("length"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "piece")))
    spans = F.array_sort(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span)))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(ordered, lambda t: t["piece"]), "").alias("formatted"),
        spans.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of what the formatted text says: its turns and its text under the loss mask."""
    turns = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``conversations`` table as training text with its loss spans."""
    return format_conversations(spark.read.parquet(f"{source_dir}/conversations.parquet"))

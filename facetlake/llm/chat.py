"""Conversations rebuilt from event logs and rendered for training, with the spans that carry the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that steer models or templates. Inside texts a backslash breaks them up after their first
#: character; one that has backslashes there already gets one more, so every text can be restored.
CONTROL = r"(/?s>|/?INST\]|<?/?SYS>>|\|[A-Za-z_]+\|>)"
_BARE, _ESCAPED = rf"([<\[])(\\*){CONTROL}", rf"([<\[])\\(\\*){CONTROL}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _BARE, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    """Roles stand on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log of events (conv_id, seq, message_id, kind, role, text).

    ``message`` begins a message, ``delta`` adds to its end, ``edit`` replaces what it says so far and
    ``regenerate`` starts it afresh; events count in order of seq, equal ones in order of kind and text. Returns conv_id,
    seq (of the message's first event), role and text. Null texts count as empty, and an event delivered again counts once.
    """
    resets = F.when(F.col("kind") != "delta", F.struct("seq", "kind", "text"))
    event = F.struct("seq", "kind", "text")
    folded = events.withColumn("text", F.coalesce("text", F.lit(""))).groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("seq"), F.min_by("role", F.struct("seq", "kind", "text")).alias("role"),
        F.max(resets).alias("reset"), F.sort_array(F.collect_set(event)).alias("events"),
    )
    last = F.filter("events", lambda e: F.col("reset").isNull() | (e >= F.col("reset")))
    return folded.select("conv_id", "seq", "role", F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One training text for each conversation of ``messages`` (conv_id, seq, role, text).

    Returns conv_id, formatted and loss_spans, the code points (start, end exclusive) of what assistants say. Messages
    follow their seq, equal ones their role and text; null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    parts = messages.select("conv_id", "seq", role.alias("role"), text.alias("text")).select(
        "*", F.concat(F.lit(OPEN), _escape_role(F.col("role")), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body")
    )
    order = Window.partitionBy("conv_id").orderBy("seq", "role", "text")
    turn = F.length("head") + F.length("body") + len(CLOSE)
    placed = parts.withColumns({"at": F.row_number().over(order), "end": F.sum(turn).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)})
    span = F.when(F.col("role") == "assistant", F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end")))
    entry = F.struct("at", F.concat("head", "body", F.lit(CLOSE)).alias("turn"), span.alias("span"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda t: t != "")

    def turn(part: Column) -> Column:
        body = F.substring(part, len(OPEN) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text that carries the loss, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")

"""Chat logs to training text: events folded into messages, messages rendered with turn marks.

A chat log is a list of events per conversation. Sorted by sequence number they
say how every message came to be: it is opened by a role, grows by streamed
pieces, may be replaced by an edit, or emptied by a regeneration whose pieces
follow. Folding keeps what each message finally said.

The template writes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed for each turn. Control strings inside roles and texts are
escaped, so a rendered conversation reads back to exactly its messages. The
loss mask lists the places of all assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Stands for a line feed inside a role, whose line ends the turn's head.
ROLE_LINE_FEED = "<|nl|>"


def escape(text: Column) -> Column:
    """Adds a backslash to every ``<|``, ``<\\|``, ``<\\\\|`` ..., so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Takes back :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation from its events.

    ``events`` has ``conv_id, seq, message, kind, role, text``: ``message``
    numbers the messages in order, ``seq`` the events. ``open`` names the role and
    may bring a first text, ``delta`` appends, ``edit`` replaces the text, and
    ``regenerate`` empties it. Returns ``conv_id, turns``, an array of ``message,
    role, text`` in order.

    Defined cases: a null text is an empty one and a null role an empty role. A
    message without an ``open`` event has an empty role. Events repeated exactly
    count once. Events of equal ``seq`` apply in the order of kind, role and text.
    """
    once = events.select("conv_id", "message", "seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    ordered = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    messages = once.groupBy("conv_id", "message").agg(ordered.alias("events"))
    # What counts is the last event that sets the text, and all that follow it.
    last_set = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] != DELTA, i).otherwise(0)))
    kept = F.slice("events", last_set + 1, F.size("events"))
    opened = F.filter("events", lambda e: e["kind"] == OPEN)
    folded = messages.select(
        "conv_id", "message", F.coalesce(F.get(opened, F.size(opened) - 1)["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: F.when(e["kind"] == REGENERATE, "").otherwise(e["text"])),
                     "").alias("text"))
    return folded.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: the training text and where the assistant's texts lie in it.

    ``loss`` holds ``start, length`` in characters, in order; marks are never
    part of it. An empty conversation gives an empty text.
    """
    head = lambda t: F.concat(F.lit(TURN_START), F.regexp_replace(escape(t["role"]), "\n", ROLE_LINE_FEED), F.lit("\n"))
    parts = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    marked = conversations.select("conv_id", parts.alias("parts"))
    tail = f"{TURN_END}\n"
    place = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.char_length(p["head"]) + F.char_length(p["text"]) + len(tail)).alias("at"),
            F.when(p["learn"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.char_length(p["head"])).alias("start"), F.char_length(p["text"]).alias("length")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")
    return marked.select("conv_id", text.alias("formatted"), place.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The messages of a rendered conversation again: an array of ``role, text``."""
    bodies = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(bodies, lambda part: F.struct(
        unescape(F.replace(F.substring_index(part, "\n", 1), F.lit(ROLE_LINE_FEED), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)\A[^\n]*+\n(.*)<\|im_end\|>\n\z", 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, one piece for each span."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered training texts from an event log: :func:`fold_events`, then :func:`render`."""
    return render(fold_events(events))

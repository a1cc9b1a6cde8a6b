"""Training text of conversations, rebuilt from the log of what happened in them.

A log row streams a piece of a message, replaces a message or asks for it anew.
The rows of a conversation are put in sequence and folded into the messages that
stood at its end; these are rendered with marks around every turn and split into
segments, so that a trainer knows which text counts for its loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates after their first character.
CONTROL = r"(?=\|[^|<>]*\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Control strings get a backslash after their first character, and those
    that have some already get one more, so that ``unescape`` restores any text."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + CONTROL, "$1$2")


def final_messages(log: DataFrame) -> DataFrame:
    """Messages as they stood at the end: ``conv_id``, ``message``, ``role`` and
    ``text``.

    ``log`` has ``conv_id``, ``seq`` (order of events), ``message`` (place in the
    conversation), ``kind``, ``role`` and ``text``.  Kind ``delta``, or null, adds
    text to a message; ``edit`` replaces its text; ``regenerate`` drops the message
    and all later ones, to be written anew.  The role is that of the latest event
    that names one.  Null texts are empty, a null ``seq`` comes first, as does a
    null ``message``; events of equal ``seq`` follow each other by message, kind
    and text.  A message without an event left is gone; other columns are ignored."""
    place = F.coalesce(F.col("message").cast("bigint"), F.lit(-2**63))
    events = log.select("conv_id", "seq", place.alias("message"), F.coalesce("kind", F.lit("delta")).alias("kind"),
                        "role", F.coalesce("text", F.lit("")).alias("text"))
    backwards = Window.partitionBy("conv_id").orderBy(*[F.desc(c) for c in ("seq", "message", "kind", "text")])
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    alive = (events.withColumn("dropped_from", F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later))
                   .withColumn("at", -F.row_number().over(backwards))
                   .where("kind <> 'regenerate' and (dropped_from is null or message < dropped_from)"))
    folded = alive.groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).alias("role"),
        F.max(F.when(F.col("kind") == "edit", F.col("at"))).alias("edited"),
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"))
    left = F.filter("parts", lambda p: F.col("edited").isNull() | (p["at"] >= F.col("edited")))
    return folded.select("conv_id", "message", "role",
                         F.array_join(F.transform(left, lambda p: p["text"]), "").alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, whose texts joined
    give the training text; ``in_loss`` marks what an assistant said.

    Control strings inside texts are escaped.  A null role is empty, and a line
    break in a role becomes a space.  A conversation is one row, so it must fit in
    the memory of a task."""
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.struct("message", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    quiet = F.lit(False)
    parts = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN_START), escape(t["role"]), F.lit("\n")), quiet),
        segment(t["text"], t["role"] == "assistant"),
        segment(F.lit(TURN_END), quiet)))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                    .select("conv_id", F.flatten(parts).alias("segments")))


def chat_text(segments: str = "segments") -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def chat_turns(text: Column) -> Column:
    """Roles and texts read back from a training text, each as role, line break,
    text."""
    turns = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1),
                       lambda t: unescape(F.substring(t, len(TURN_START) + 1, 2**31 - 1)))


def chat_digests(log: DataFrame) -> DataFrame:
    """Figures and digests of the training text of every conversation, read back
    from it, to compare runs and to prove that nothing is lost: turns, text that
    counts for the loss, and length."""
    chats = render_chats(final_messages(log)).select(
        "conv_id", chat_text().alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]),
                                 lambda s: unescape(s["text"])), "").alias("loss"))
    turns = chat_turns(F.col("formatted"))
    return chats.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))

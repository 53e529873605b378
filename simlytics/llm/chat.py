"""Chat transcripts rebuilt from event logs and rendered for training.

A chat application logs events: pieces of a message as they stream in, edits
that replace a message, and regenerations that discard what it had so far.  The
log is folded into final messages and these into one text per conversation,
with a mask of the parts to learn from.

Each turn is rendered as ``<|role|>``, a newline, the text, ``<|end|>`` and a
newline.  Control strings of this and other common templates inside a text get
a backslash after their first character, which ``read_turns`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
#: An opening character, backslashes if any, and the rest of a control string.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into messages: conv_id, first_seq, message, role, text.

    ``events`` holds conv_id, message, seq, kind, role and text.  A ``delta``
    appends its text to the message, an ``edit`` replaces the message with its
    text, a ``regenerate`` clears it for what follows.  Equal seq within a message are
    taken in order of kind and text.  NULL text counts as empty; the role is that
    of the message's first event that names one.
    """
    resets = F.col("kind").isin("edit", "regenerate")
    step = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("first_seq"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.max(F.when(resets, step)).alias("reset"), F.array_sort(F.collect_list(step)).alias("steps"))
    live = F.filter("steps", lambda s: F.col("reset").isNull() | (s >= F.col("reset")))
    text = F.array_join(F.transform(live, lambda s: F.when(s["kind"] == "regenerate", "").otherwise(s["text"])), "")
    return folded.select("conv_id", "first_seq", "message", F.col("role.role").alias("role"), text.alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and segments, in order (text, learn).

    The segments' texts joined are the transcript; ``learn`` marks the texts of
    the role to learn from, without the marks of their turns.  A message without
    role has the empty role.  A conversation is one row, as large as its text.
    """
    turn = F.struct("first_seq", "message", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit("<|"), F.url_encode(t["role"]), F.lit("|>\n"))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_from).alias("learn")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))

    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def transcript(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a rendered transcript."""
    turns = F.split(text, r"<\|end\|>\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def read(turn: Column) -> Column:
        role_end = F.instr(turn, "|>\n")
        return F.struct(F.url_decode(F.substring(turn, F.lit(3), role_end - 3)).alias("role"),
                        unescape(F.substring(turn, role_end + 3, F.length(turn))).alias("text"))

    return F.transform(turns, read)


def transcript_digests(events: DataFrame) -> DataFrame:
    """Digests of every rendered conversation, read back from its transcript.

    conv_id, n_turns, turns_sha256 (over role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of the unescaped text to learn from) and
    formatted_chars.
    """
    rendered = render(final_messages(events)).select("conv_id", "segments", transcript(F.col("segments")).alias("text"))
    turns = rendered.select("conv_id", "segments", "text", read_turns(F.col("text")).alias("turns"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (turns.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars")))

"""Chat conversations rendered as training text, checked by reading them back.

Each turn is rendered between the control strings of its role. A deterministic
parser, written with the same SQL functions, splits the rendered text into turns
again. Where a text holds control strings of its own, the parse differs from the
source; its conflicting content is then escaped, and the text is parsed again
and must be identical. The training targets (loss mask) are the assistant texts
as the parser finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Before and after a turn's text; roles without an entry are named in the opening string.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER_OPEN, OTHER_NAMED, OTHER_CLOSE = "<<ROLE>>", "<<TEXT>>", "<</ROLE>>"

# A control string inside a text carries backslashes after its first character:
# one more when it is escaped, one less when it is read back.
_CONTROL = r"(/?INST\]|/?s>|</?SYS>>|</?ROLE>>|<TEXT>>)"
_CONFLICT = r"([\[<])(\\*)" + _CONTROL
_ESCAPED = r"([\[<])\\(\\*)" + _CONTROL
_TURN = (
    r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|<<ROLE>>.*?<</ROLE>>"
)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONFLICT, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render(turns: Column) -> Column:
    def one(turn: Column) -> Column:
        marks = F.concat(F.lit(OTHER_OPEN), _escape(turn.role), F.lit(OTHER_NAMED), turn.text, F.lit(OTHER_CLOSE))
        for role, (before, after) in MARKS.items():
            marks = F.when(turn.role == role, F.concat(F.lit(before), turn.text, F.lit(after))).otherwise(marks)
        return marks

    return F.array_join(F.transform(turns, one), "")


def _parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: role and text, unescaped."""

    def one(turn: Column) -> Column:
        inner = lambda before, after: F.substring(turn, len(before) + 1, F.length(turn) - len(before) - len(after))
        named = inner(OTHER_OPEN, OTHER_CLOSE)
        name = F.substring_index(named, OTHER_NAMED, 1)
        read = F.struct(_unescape(name).alias("role"), _unescape(F.substring(named, F.length(name) + len(OTHER_NAMED) + 1, F.length(named))).alias("text"))
        for role, (before, after) in MARKS.items():
            read = F.when(F.startswith(turn, F.lit(before)), F.struct(F.lit(role).alias("role"), _unescape(inner(before, after)).alias("text"))).otherwise(read)
        return read

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), one)


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns`` and ``targets``.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns follow ``turn``, ties by role and text; repeated
    rows stay. A null role or text counts as empty. ``turns`` (role, text) is
    read back from ``formatted``, and ``targets`` holds the assistant texts in
    order. Should a conversation not read back identically, the job stops.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = F.transform(F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text")))), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    chats = conversations.groupBy("conv_id").agg(turns.alias("source"))

    plain = chats.withColumn("formatted", _render(F.col("source")))
    # Read back before anything is escaped: only conversations that differ are changed.
    conflict = _parse(F.col("formatted")) != F.col("source")
    escaped = F.transform("source", lambda t: F.struct(t.role.alias("role"), _escape(t.text).alias("text")))
    checked = plain.withColumn("formatted", F.when(conflict, _render(escaped)).otherwise(F.col("formatted"))).withColumn("turns", _parse(F.col("formatted")))
    same = F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(F.raise_error(F.concat(F.lit("not reversible: conversation "), F.col("conv_id").cast("string"))))
    targets = F.transform(F.filter("turns", lambda t: t.role == "assistant"), lambda t: t.text)
    return checked.withColumn("turns", same).select("conv_id", "formatted", "turns", targets.alias("targets"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, from what was read back."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return format_chats(conversations).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

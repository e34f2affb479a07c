"""Chat formatting whose output can be parsed back to exactly the same turns.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Each turn is first written as it is and parsed
again.  Where that does not return the same role and text, because they hold
control strings, the turn is written with these escaped.  All steps are
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A control string with any number of backslashes; escaping adds one, reading removes one.
ESCAPABLE = r"<(\\*)\|(im_start|im_end)\|>"
ESCAPED = r"<\\(\\*)\|(im_start|im_end)\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"<$1\\|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"<$1|$2|>")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text).

    A piece that does not begin as a turn, or holds a further control string that
    is not escaped, becomes a turn of nulls.
    """
    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        right = piece.startswith(START) & body.contains("\n") & ~body.contains(START) & ~body.contains(END)
        return F.struct(F.when(right, _unescape_role(role)).alias("role"),
                        F.when(right, unescape(F.substr(body, F.char_length(role) + 2))).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(F.when(F.element_at(pieces, -1) == "", whole).otherwise(pieces), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its text, and the same text cut where the loss mask changes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are put in
    order of ``turn``, equal ones by role and text, and repeated rows stay.  Null
    roles and texts are empty; rows without ``conv_id`` form one conversation.
    ``segments`` joined give ``formatted``; those with ``loss`` hold the texts of
    ``trained_role``.  A conversation that doesn't survive the round trip stops the job.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    def written(role: Column, text: Column) -> Column:
        return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))

    source = F.array(F.struct("role", "text"))
    plain = parse_turns(written(F.col("role"), F.col("text"))) == source
    head = F.when(plain, F.col("role")).otherwise(_escape_role(F.col("role")))
    body = F.when(plain, F.col("text")).otherwise(escape(F.col("text")))
    ready = rows.select("conv_id", F.struct(
        "turn", "role", "text", head.alias("head"), body.alias("body")).alias("t"))
    grouped = ready.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(START), t["head"], F.lit("\n")), F.lit(False)),
                       piece(t["body"], t["role"] == trained_role),
                       piece(F.lit(f"{END}\n"), F.lit(False)))

    formatted = F.array_join(F.transform("turns", lambda t: written(t["head"], t["body"])), "")
    same = parse_turns(F.col("formatted")) == F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (grouped.withColumn("formatted", formatted)
            .select("conv_id",
                    F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit(
                        "a formatted conversation does not parse back to its turns"))).alias("formatted"),
                    F.flatten(F.transform("turns", segments)).alias("segments")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, taken from the written text alone."""
    turns = parse_turns(F.col("formatted"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", turns.alias("turns"), loss.alias("loss"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

"""Chat formatting with a grammar round trip, in DataFrame functions only.

A turn is written as ``<s>role[INST] text [/INST]</s>``.  Reading splits the output at these control
strings alone, so it is deterministic.  Each written turn is read again and compared with its source;
where they differ, the control strings of role and text are escaped: a backslash goes in after the
first character of each, and of each that already has some there.  Reading takes one backslash away
again.  The escaped turn is read and compared too, and a difference left then is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CONTROL = r"(</?s>|\[/?INST\])"
_CONFLICT = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
TRAINED_ROLE = "assistant"
#: Put before each cut, so that a text's own U+FEFF at its start isn't taken for a byte-order mark.
_BYTE_ORDER = b"\x00\x00\xfe\xff"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONFLICT, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>"), role, F.lit("[INST] "), text, F.lit(" [/INST]</s>"))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def read_turns(written: Column) -> Column:
    """The turns of a written conversation, as an array of (role, text); null where one isn't well formed."""
    def read(parts: Column) -> Column:  # role, blank text blank, nothing
        text = F.get(parts, F.lit(1))
        return F.when(F.size(parts) == 3, F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(F.substring(text, F.lit(2), F.char_length(text) - 2)).alias("text")))

    return F.transform(F.regexp_extract_all(written, F.lit("(?s)<s>(.*?)</s>"), F.lit(1)), lambda turn: _with(F.split(turn, CONTROL, -1), read))


def read_spans(written: Column, spans: Column) -> Column:
    """The text at ``spans`` (start from 1, length), end to end.

    Four bytes for each character make every place known, so that no span is searched for from the start.
    """
    def read(wide: Column) -> Column:
        cut = lambda s: F.substring(wide, (4 * s["start"] - 3).cast("int"), (4 * s["length"]).cast("int"))
        return F.concat_ws("", F.transform(spans, lambda s: unescape(F.decode(F.concat(F.lit(_BYTE_ORDER), cut(s)), "UTF-32"))))

    return _with(F.encode(written, "UTF-32"), read)


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans of each conversation in ``rows`` (conv_id, turn, role, text).

    loss_spans holds where the assistant's texts lie in ``formatted``: (start from 1, length).  Turns go
    by number, null first, and equal numbers by role and text; repeated rows are turns of their own.  Null
    roles and texts count as empty, and rows without conv_id make one conversation.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    turns = turns.withColumn("same", read_turns(write_turn(F.col("role"), F.col("text"))).eqNullSafe(source))
    turns = turns.withColumn("role_out", F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))))
    turns = turns.withColumn("text_out", F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))))
    turns = turns.withColumn("written", write_turn(F.col("role_out"), F.col("text_out")))
    turns = turns.withColumn("written", F.when(F.col("same") | read_turns(F.col("written")).eqNullSafe(source), F.col("written"))
                             .otherwise(F.raise_error(F.lit("a turn does not read back as it was"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(
        "conv_id", "role", "written", F.row_number().over(order).alias("at"),
        (F.sum(F.char_length("written")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.char_length("written")
         + F.char_length("role_out") + len("<s>[INST] ") + 1).alias("start"),
        F.char_length("text_out").cast("long").alias("length"))
    spans = F.filter("turns", lambda t: t["role"] == TRAINED_ROLE)
    return (placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "role", "written", "start", "length"))).alias("turns"))
            .select("conv_id", F.concat_ws("", "turns.written").alias("formatted"), F.transform(spans, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans")))


def check_formatting(formatted: DataFrame) -> DataFrame:
    """What ``formatted`` says when it is read back: turns, their checksum and the text under the loss mask."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", read_spans(F.col("formatted"), F.col("loss_spans")))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

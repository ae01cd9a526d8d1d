"""Chat conversations as training text, with a loss mask and typed attachments.

A turn holds typed content parts: text, image, audio or document. Parts are flattened in
order. Text is escaped and kept; an attachment becomes a placeholder, and its reference and
the number of tokens it will expand to are recorded beside the text.

The template writes ``<|turn|>role<|text|>content<|end|>`` per turn. Control strings inside
texts get a backslash after their first character, and backslashes are doubled, so the
output splits into turns in one way only and every text can be read back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that common chat templates treat as control tokens; all are escaped inside texts.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART_TYPE = "array<struct<type:string,text:string,uri:string,units:int>>"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + "\\" + c[1:])), CONTROL_STRINGS, text)


def unescape(text: Column) -> Column:
    text = reduce(lambda t, c: F.replace(t, F.lit(c[0] + "\\" + c[1:]), F.lit(c)), CONTROL_STRINGS, text)
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("int").alias("units"))).cast(PART_TYPE)


def _visit(part: Column) -> Column:
    """The written form of one part: escaped text or a placeholder such as ``<|image|>``."""
    return F.when(part.type == "text", escape(F.coalesce(part.text, F.lit("")))) \
            .otherwise(F.concat(F.lit("<|"), part.type, F.lit("|>")))


def _expanded_tokens(part: Column) -> Column:
    per_unit = reduce(lambda w, kv: w.when(part.type == kv[0], kv[1]), TOKENS_PER_UNIT.items(), F.when(F.lit(False), 0))
    return F.coalesce(per_unit, F.lit(0)) * F.coalesce(part.units, F.lit(1))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments) from (conv_id, turn, role, parts).

    ``loss_spans`` are (start, length) in characters of ``formatted`` over the texts of
    ``loss_role``. ``attachments`` lists (turn, type, uri, tokens) in placeholder order.
    Turns are ordered by ``turn``, equal ones by role and content; repeated rows are turns
    of their own. Null roles are empty, null parts are no content, and rows with a null
    ``conv_id`` form one conversation. A conversation is one row, as it is one example.
    """
    parts = F.coalesce("parts", F.array().cast(PART_TYPE))
    written = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, lambda p: p.type != "text"), lambda p: F.struct(
            p.type.alias("type"), p.uri.alias("uri"), _expanded_tokens(p).alias("tokens"))).alias("files"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    placed = (written.withColumns({"head": head, "place": F.row_number().over(order)})
              .withColumn("whole", F.concat("head", "content", F.lit(END))))
    # "place" makes the order total, so sums and lists agree on it.
    before = F.sum(F.length("whole").cast("long")).over(
        Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    spanned = placed.select(
        "conv_id", "place", "turn", "whole", "files",
        F.when(F.col("role") == loss_role, F.struct(
            (F.coalesce(before, F.lit(0)) + F.length("head")).alias("start"),
            F.length("content").cast("long").alias("length"))).alias("span"))
    listed = F.array_sort(F.collect_list(F.struct("place", "turn", "whole", "files", "span")))
    joined = spanned.groupBy("conv_id").agg(listed.alias("turns"))
    return joined.select(
        "conv_id", F.array_join("turns.whole", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: F.transform(t.files, lambda f: F.struct(
            t.turn.alias("turn"), f.type.alias("type"), f.uri.alias("uri"), f.tokens.alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text): the turns of a formatted conversation, unescaped."""
    whole = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(whole, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2147483647), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the output."""
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int")))), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (formatted.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain text turns (conv_id, turn, role, text) and digest the result."""
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return digest_formatted(format_conversations(turns))

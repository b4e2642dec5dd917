"""Format conversations as training text, with a loss mask and placeholders for attachments.

A turn is written as ``<|turn|>role<|text|>content<|end|>`` and a line break.
Content is a list of typed parts. A visitor flattens them in order: text is
escaped, and an image, audio clip or document becomes a placeholder such as
``<|image|>``, while its reference and the number of tokens that it expands to
are recorded in the same order. Parts of any other kind become ``<|other|>``.

Control strings inside texts and roles, of this template and of other common
ones, get a backslash after their first character, and backslashes are
doubled, so a text can never open or close a turn and is read back exactly.

Turns are ordered by their number, those without one last, ties by role and
text. Null roles and texts are empty; repeated rows are repeated turns; an empty
table gives no conversations. A formatted conversation is one string, so it has
to fit in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
CONTROLS = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# Tokens per unit: per image tile, per second of audio, per document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:double>>"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROLS, doubled)


def unescaped(text: Column) -> Column:
    opened = reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), CONTROLS, text)
    return F.replace(opened, F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")
    ))


def flattened(parts: Column) -> Column:
    """Content parts as one string of escaped text and placeholders, in order.

    Neighbouring texts are joined before they are escaped, so no sequence of them can make up a control string.
    """
    def visit(read: Column, part: Column) -> Column:
        known = F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise("other")
        is_text = part["kind"].eqNullSafe(F.lit("text"))
        placed = F.concat(read["done"], escaped(read["text"]), F.lit("<|"), known, F.lit("|>"))
        return F.struct(
            F.when(is_text, read["done"]).otherwise(placed).alias("done"),
            F.when(is_text, F.concat(read["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"),
        )

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.coalesce(F.aggregate(parts, nothing, visit, lambda read: F.concat(read["done"], escaped(read["text"]))), F.lit(""))


def attachments(parts: Column) -> Column:
    """Kind, reference and expanded token count of every part that is not text, in order."""
    def recorded(part: Column) -> Column:
        rate = reduce(lambda w, kv: w.when(part["kind"] == kv[0], kv[1]), TOKENS_PER_UNIT.items(), F.when(F.lit(False), 0)).otherwise(0)
        return F.struct(
            part["kind"].alias("kind"), part["ref"].alias("ref"),
            F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("bigint").alias("tokens"),
        )

    others = F.filter(parts, lambda part: ~part["kind"].eqNullSafe(F.lit("text")))
    return F.coalesce(F.transform(others, recorded), F.from_json(F.lit("[]"), "array<struct<kind:string,ref:string,tokens:bigint>>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from columns ``conv_id``, ``turn``, ``role`` and ``parts``.

    Columns: ``conv_id``, ``formatted``, ``loss_spans`` (start and length, in code points of
    ``formatted``, of each assistant content), ``attachments`` and ``attachment_tokens``.
    """
    written = turns.select(
        "conv_id", F.col("role").eqNullSafe(F.lit("assistant")).alias("learned"),
        F.struct(F.col("turn").isNull(), "turn", "role", flattened(F.col("parts")).alias("content")).alias("place"),
        F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)).alias("head"), flattened(F.col("parts")).alias("content"),
        attachments(F.col("parts")).alias("attached"),
    )
    own = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("content") + len(END)
    placed = written.withColumns({"nth": F.count("*").over(own), "stop": F.sum(size).over(own)})
    start = F.col("stop") - len(END) - F.length("content")
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "nth", F.concat("head", "content", F.lit(END)).alias("written"), "learned",
        F.struct(start.alias("start"), F.length("content").cast("bigint").alias("length")).alias("span"), "attached",
    ))).alias("turns"))
    return gathered.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text; placeholders stay in the text."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescaped(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"),
    ))


def read_learned(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(spans, lambda span: unescaped(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations and state what reads back from the result, for comparison with the source.

    Digests are SHA-256: of role, line break, text, line break per turn, and of all text under the loss mask.
    """
    done = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns, learned = read_turns(F.col("formatted")), F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "attachment_tokens",
    )

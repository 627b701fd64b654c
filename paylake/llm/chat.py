"""Write conversations as one marked text each, and read them back.

A message is a list of typed parts. Visiting them in order gives its text, with a
placeholder for every image, audio clip or document, and a list of attachments
with the number of tokens that each will take. The marks cannot occur inside a
message: where a text holds a control string, a backslash breaks it up, and
reading takes that backslash out again. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"
#: Tokens per unit of an attachment: a tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

#: Control strings of this template (<|...|>) and of common others (<s>, </s>, [INST], [/INST]).
_TAIL = r"(\||/?s>|/?INST\])"
_CONTROL = rf"(<|\[)(\\*){_TAIL}"
_ESCAPED = rf"(<|\[)\\(\\*){_TAIL}"


def escape(text: Column) -> Column:
    """Break up control strings: ``<|`` becomes ``<\\|``, ``<\\|`` one backslash more."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """One text as a list of parts."""
    nothing = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.alias("reference"),
                            F.lit(0).alias("units")))


def _flatten(parts: Column) -> Column:
    """Escaped texts and placeholders in order; a part of unknown kind or null gives nothing."""
    def visit(part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return (F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
                .when(part["kind"].isin(*TOKENS_PER_UNIT), placeholder).otherwise(""))

    return F.array_join(F.transform(F.coalesce(parts, F.array()), visit), "")


def _attachments(parts: Column, message: Column) -> Column:
    """What the placeholders of a message stand for, in the same order."""
    rates = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))

    def visit(part: Column) -> Column:
        tokens = (F.coalesce(part["units"], F.lit(1)) * rates[part["kind"]]).cast("long")
        return F.struct(message.alias("message"), part["kind"].alias("kind"),
                        part["reference"].alias("reference"), tokens.alias("tokens"))

    return F.transform(F.filter(F.coalesce(parts, F.array()), lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), visit)


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its text, what to learn from it, and its attachments.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, a list of
    (kind, text, reference, units). Turns are put in order of ``turn``, null first;
    those with an equal turn in order of role and text, and repeated rows stay.
    A null role counts as empty, as do null parts and texts. Returns ``conv_id``,
    ``formatted``, ``loss`` (place and length, in characters, of each text by
    ``trained_role``), ``attachments`` (message, kind, reference, tokens) and
    ``attached_tokens``. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    flat = messages.select("conv_id", "turn", role.alias("role"), "parts", _flatten(F.col("parts")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("parts"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY))
    piece = F.concat(head, F.col("body"), F.lit(END))
    placed = (flat.withColumn("n", F.row_number().over(order)).withColumn("piece", piece)
              .withColumn("upto", F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    begin = F.col("upto") - F.length("piece") + F.length(head)
    span = F.when(F.col("role") == trained_role, F.struct(begin.alias("at"), F.length("body").alias("length")))
    turns = placed.select("conv_id", F.struct("n", "piece", span.alias("span"),
                                              _attachments(F.col("parts"), F.col("n")).alias("files")).alias("turn"))
    found = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    files = F.flatten(F.col("turns.files"))
    return found.select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss"), files.alias("attachments"),
                        F.aggregate(files, F.lit(0).cast("long"), lambda n, f: n + f["tokens"]).alias("attached_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation; placeholders stay in the text."""
    def one(turn: Column) -> Column:
        halves = F.split(turn, r"<\|body\|>", 2)
        body = F.substring(halves[1], F.lit(1), F.length(halves[1]) - len(END))
        return F.struct(unescape(halves[0]).alias("role"), unescape(body).alias("text"))

    pieces = F.split(formatted, r"<\|start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), one)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, (s["at"] + 1).cast("int"), s["length"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation of (conv_id, turn, role, text), read it back and give digests of what was read."""
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(messages).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

"""Chat formatting with typed content parts.

A turn's content is a text, or a list of typed parts: text, image, audio or
document.  A visitor flattens the parts in order: texts are escaped, other
parts become placeholders such as ``<|image|>``, and each attachment's
reference and expanded token count are recorded.  The turns of a conversation
are then joined with the template's markers into one string, together with
the spans of the turns' bodies and which of them count for the loss.

No text can imitate a marker: in texts and roles ``<|`` always gets a
backslash (``<\\|``, and one more where there are some already), which
``read_turns`` takes out again, so every text is read back exactly.

All of it is built-in functions: one shuffle by conversation.  A
conversation becomes one string, so it must fit in a row, as its result does.

* A null role or text counts as an empty one, null parts as no content.
* Turns with the same number are ordered by role, then content; repeated rows stay.
* An unknown kind of part becomes ``<|file|>`` with no tokens.
* An empty table gives an empty result.  Columns that aren't named are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

#: The type of a list of content parts.  Each kind uses the fields that it needs.
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


@dataclass(frozen=True)
class AttachmentTokens:
    """How many tokens an attachment expands to once a model has encoded it."""

    image_patch: int = 28
    audio_per_second: int = 25
    document_per_page: int = 700


def escape(text: Column) -> Column:
    """The text with every ``<|`` made harmless; ``unescape`` is its exact inverse."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on the marker's line, so its line breaks are written as %0A."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _visitors(costs: AttachmentTokens) -> dict[str, Callable[[Column], Column]]:
    """The expanded token count of each kind of attachment."""
    patches = lambda side: F.ceil(F.coalesce(side, F.lit(0)) / costs.image_patch)
    return {
        "image": lambda p: patches(p.width) * patches(p.height),
        "audio": lambda p: F.ceil(F.coalesce(p.seconds, F.lit(0.0)) * costs.audio_per_second),
        "document": lambda p: F.coalesce(p.pages, F.lit(0)) * costs.document_per_page,
    }


def flatten_parts(parts: Column, costs: AttachmentTokens = AttachmentTokens()) -> tuple[Column, Column]:
    """The parts' text with placeholders, a line each, and the attachments in order."""
    known = _visitors(costs)

    def piece(part: Column) -> Column:
        text = F.when(part.kind == "text", escape(F.coalesce(part.text, F.lit(""))))
        for kind in known:
            text = text.when(part.kind == kind, F.lit(f"<|{kind}|>"))
        return text.otherwise(F.lit("<|file|>"))

    def attachment(part: Column) -> Column:
        tokens = F.lit(None).cast("long")
        for kind, count in known.items():
            tokens = F.when(part.kind == kind, count(part).cast("long")).otherwise(tokens)
        return F.struct(part.kind.alias("kind"), part.ref.alias("ref"), F.coalesce(tokens, F.lit(0)).alias("tokens"))

    parts = F.filter(F.coalesce(parts, F.array().cast(PARTS_TYPE)), lambda p: p.isNotNull())
    attached = F.filter(parts, lambda p: ~p.kind.eqNullSafe("text"))
    return F.array_join(F.transform(parts, piece), "\n"), F.transform(attached, attachment)


def format_conversations(
    turns: DataFrame,
    parts: str | None = None,
    text: str = "text",
    trained_role: str = "assistant",
    costs: AttachmentTokens = AttachmentTokens(),
) -> DataFrame:
    """One row per conversation of the columns ``conv_id``, ``turn`` and ``role``.

    ``formatted`` is the whole string.  ``bodies`` has for each turn where its
    text begins and how long it is there, in code points, and ``loss``: whether
    it belongs to the loss mask.  ``attachments`` lists kind, ref and tokens.
    The content comes from the column ``parts`` if one is named, else from ``text``.
    """
    if parts:
        body, attachments = flatten_parts(F.col(parts), costs)
    else:
        body = escape(F.coalesce(F.col(text), F.lit("")))
        attachments = F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>")
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit(TURN_START), _escape_role(role), F.lit("\n")).alias("head"),
        body.alias("body"),
        attachments.alias("attachments"),
        (role == trained_role).alias("loss"),
    )
    length = F.char_length("head") + F.char_length("body") + len(TURN_END) + 1
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "body", "attachments")
    placed = rows.select("*", (F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length).alias("at"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "head", "body", "loss", "attachments"))).alias("turns")
    )
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(TURN_END + "\n"))), "").alias("formatted"),
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["at"] + F.char_length(t.head)).alias("start"),
                F.char_length(t.body).cast("long").alias("length"),
                t.loss.alias("loss"),
            ),
        ).alias("bodies"),
        F.flatten(F.transform("turns", lambda t: t.attachments)).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The role and text of each turn of a formatted conversation, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    cut = len(TURN_END) + 1

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.char_length(role) + 2, F.char_length(piece) - F.char_length(role) - 1 - cut)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted string.

    Each text is formatted as a message of one part.  The trained text is what
    the loss mask's spans cut out of the string.
    """
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"), *(F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")))
    messages = turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS_TYPE).alias("parts"))
    read = format_conversations(messages, parts="parts").withColumn("turns", read_turns(F.col("formatted")))
    cut = lambda span: unescape(F.substring("formatted", span.start + 1, span["length"]))
    trained = F.transform(F.filter("bodies", lambda span: span.loss), cut)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.withColumn("loss_text", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        digest(F.col("loss_text")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

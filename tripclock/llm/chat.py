"""From a chat service's event log to training text with a loss mask, in built-in functions only.

An event is (``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role``, ``text``). ``turn``
is the message's position in its conversation, ``message_id`` tells messages of one turn apart, and
``seq`` orders the events of a conversation. The kinds are:

- ``message`` and ``edit`` set a message's text;
- ``delta`` appends to it;
- ``regenerate`` sets it too, and abandons all that was written before at this and later turns;
- ``delete`` removes the message, until its text is set again.

Conversations are partitioned into parts of ``TURNS_PER_PART`` turns, so that one without end is
still folded and rendered by many tasks. A usual conversation is a single part.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURNS_PER_PART = 1024
EVENT_KINDS = ("message", "edit", "delta", "regenerate", "delete")

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_INHERITED_KIND = "inherited"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, and which other strings a tokenizer would take for control tokens.

    Inside roles and texts, a backslash is put after the first character of each marker and reserved
    string, and backslashes are doubled. No content can then pose as a turn, and none is lost.
    """

    turn_start: str = "<|start_header_id|>"
    role_end: str = "<|end_header_id|>\n\n"
    turn_end: str = "<|eot_id|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that are escaped."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """``text`` with no control string left in it."""
        controls = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)(?=\\|{controls})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _string_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Finished (``conv_id``, ``turn``, ``role``, ``text``) rows as one ``message`` event each.

    Rows that share a turn, equal or not, all stay.
    """
    return turns.select(
        "conv_id",
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def _with_inherited_regenerations(events: DataFrame) -> DataFrame:
    """Open each of several parts with a marker that carries the earlier ones' last regeneration."""
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    markers = (
        events.groupBy("conv_id", "part")
        .agg(F.max("regenerated").alias("regenerated"))
        .withColumn("regenerated", F.max("regenerated").over(earlier))
        .withColumn("n_parts", count("*").over(conversation))
        .filter(col("n_parts") > 1)
        .withColumns(
            {"turn": lit(_EARLIEST), "seq": lit(0), "kind": lit(_INHERITED_KIND)}
        )
    )
    return events.unionByName(markers, allowMissingColumns=True)


def resolve_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The final messages, with their ``part`` and the ``seq`` at which each was ``written``.

    ``is_whole`` says that all events of the conversation lie in this part.

    Events may come in any order, and one that is delivered twice counts once. A message's role is
    the last one given. Null texts and roles are empty, a null turn comes last, a null ``seq``
    first, and null ids are ids like any other; an event of no known kind is ignored. At equal
    ``seq`` a deletion wins, then the greatest text, and deltas follow in order of text. No events
    give no messages, and other columns are ignored.
    """
    kind = col("kind")
    seq = coalesce(col("seq").cast("long"), lit(_EARLIEST))
    events = events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_LATEST)).alias("turn"),
        "message_id",
        seq.alias("seq"),
        when(kind == "regenerate", seq).alias("regenerated"),
        "kind",
        "role",
        _string_or_empty("text").alias("text"),
    )
    events = events.withColumn("part", expr(f"turn div {int(turns_per_part)}"))
    keys = ["conv_id", "part", "turn", "message_id"]
    message = Window.partitionBy(*keys).orderBy("seq", "role")
    message = message.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up_to_turn = Window.partitionBy("conv_id", "part").orderBy("turn")
    history = {
        "last_set": F.max(when(kind != "delta", col("seq"))).over(message),
        "role": last("role", ignorenulls=True).over(message),
        "abandoned_before": coalesce(
            F.max("regenerated").over(up_to_turn), lit(_EARLIEST)
        ),
        "is_whole": F.max("n_parts").over(up_to_turn).isNull(),
    }
    current = (
        _with_inherited_regenerations(events)
        .repartition("conv_id", "part")
        .withColumns(history)
        .filter(col("last_set").isNull() | (col("seq") >= col("last_set")))
    )
    deltas = array_sort(collect_set(when(kind == "delta", struct("seq", "text"))))
    base = F.max(when(kind != "delta", col("text")))
    folded = current.groupBy(*keys).agg(
        F.max(_string_or_empty("role")).alias("role"),
        concat_ws("", base, deltas["text"]).alias("text"),
        F.min("seq").alias("written"),
        bool_or(kind.isin("delete", _INHERITED_KIND)).alias("gone"),
        F.max("abandoned_before").alias("abandoned_before"),
        bool_and("is_whole").alias("is_whole"),
    )
    alive = ~col("gone") & (col("written") >= col("abandoned_before"))
    return folded.filter(alive).select(*keys, "is_whole", "written", "role", "text")


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per ``conv_id`` and ``part``: ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    A span is the ``start``, from 0, and the ``length`` in code points of one text of the trained
    role, without its markers. A conversation's text is that of its parts in ascending order.
    Messages of one turn come in the order in which they were written, then by role and text.
    """
    head = concat(
        lit(template.turn_start), template.escape("role"), lit(template.role_end)
    )
    size = length("head") + length("body") + len(template.turn_end)
    so_far = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "written", "role", "text"
    )
    turns = messages.withColumns(
        {"head": head, "body": template.escape("text")}
    ).withColumn(
        "offset",
        F.sum(size).over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - size,
    )
    rendered = struct(
        "offset", concat("head", "body", lit(template.turn_end)).alias("text")
    )
    span = struct(
        (col("offset") + length("head")).alias("start"), length("body").alias("length")
    )
    trained = when(col("role") == template.trained_role, span)
    return turns.groupBy("conv_id", "part").agg(
        bool_and("is_whole").alias("is_whole"),
        count("*").alias("n_turns"),
        array_join(array_sort(collect_list(rendered))["text"], "").alias("formatted"),
        array_sort(collect_list(trained)).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``fold_events``, then ``render_messages``; the texts are shuffled once for both."""
    return render_messages(resolve_messages(events, turns_per_part), template)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (``role``, ``text``) of each turn, recovered from formatted text alone."""

    def parse(turn: Column) -> Column:
        header = substring_index(turn, template.role_end, 1)
        role = template.unescape(substr(header, lit(len(template.turn_start) + 1)))
        text = template.unescape(substring_index(turn, template.role_end, -1))
        return struct(role.alias("role"), text.alias("text"))

    turns = split(formatted, re.escape(template.turn_end))
    return transform(F.filter(turns, lambda turn: turn != ""), parse)


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    masked = transform(
        spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return template.unescape(array_join(masked, ""))


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """For audits, per conversation: counts and SHA-256 digests of what ``format_chats`` wrote.

    ``turns_sha256`` covers role, newline, text, newline of each parsed turn. A digest cannot be
    made in pieces, so this, unlike the formatting, gathers a conversation of several parts into one
    row. The text of all others stays where it is.
    """
    turns = parse_turns(col("formatted"), template)
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss = extract_loss_text(col("formatted"), col("loss_spans"), template)
    read_back = chats.withColumns({"lines": lines, "loss": loss})
    whole = col("is_whole")
    part = struct("part", "lines", "loss")
    gathered = read_back.groupBy("conv_id").agg(
        F.max(when(whole, _digest_struct(col("lines"), col("loss")))).alias("digests"),
        array_sort(collect_list(when(~whole, part))).alias("parts"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    of_parts = _digest_struct(flatten("parts.lines"), array_join("parts.loss", ""))
    digested = gathered.withColumn("digests", coalesce("digests", of_parts))
    return digested.select("conv_id", "digests.*", "formatted_chars")


def _digest_struct(lines: Column, loss: Column) -> Column:
    return struct(
        F.size(lines).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
    )

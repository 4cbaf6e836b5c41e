"""Turning threads whose messages quote each other into clean chats, with built-in functions only.

Quoted passages are normalised, hashed and joined to the messages that first said them. That tells
which message each one answers. The chat then lists every message, without its quotes, followed by
the replies to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import (
    add_row_index,
    null_to_empty,
    repartition_if_small,
    tokenize_words,
)
from footfall.storage import broadcast_if_small, materialize

# The ChatML layout of a message, given its role and its text.
CHAT_ML = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
_ATTRIBUTION_PATTERN = r"\b(wrote|writes|said):\s*\z"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_MESSAGE_KEY = ["thread", "message"]


def link_replies(messages: DataFrame) -> DataFrame:
    """``conv_id, position, turn, role, text, reply_to, depth`` for ``conv_id, turn, role, text``.

    A line that starts with ``>`` is a quote, one level deeper for each mark, unless it is in a code
    fence. ``text`` is what remains without quotes and the "X wrote:" lines before them. A message
    answers the earlier one of its conversation that it quotes at the shallowest level; of several,
    the one it quotes most of, then the latest. Whole sentences or lines are recognised, whatever
    their case, punctuation and wrapping. ``reply_to`` is that message's turn, and ``depth`` counts
    such steps back to a message that answers none. ``position`` counts from 0 through each message
    and then its replies, in order of their turns. No conversation has to fit into one task.

    Repeated rows count once. A null text is empty and a null role is ``unknown``. Null turns come
    last, and equal turns are ordered by role and a hash of the text. Rows without ``conv_id`` form
    one conversation. An empty table gives no rows, and other columns are ignored.
    """
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    text = null_to_empty("text")
    parsed = _parse_lines(
        repartition_if_small(messages).select(
            F.struct("conv_id").alias("thread"),
            F.struct(
                F.isnull("turn").alias("undated"),
                "turn",
                role,
                F.xxhash64(text).alias("hash"),
            ).alias("message"),
            text.alias("text"),
        )
    )
    tree = (
        parsed.select(_MESSAGE_KEY)
        .distinct()
        .join(_find_parents(parsed), _MESSAGE_KEY, "left")
    )
    own = F.array_join(F.filter("lines", lambda line: line.level == 0).body, "\n")
    unquoted = F.when(
        F.array_max("lines.level") > 0, F.btrim(own, F.lit("\n"))
    ).otherwise(text)
    texts = parsed.select(*_MESSAGE_KEY, unquoted.alias("text")).dropDuplicates(
        _MESSAGE_KEY
    )
    return texts.join(_add_reply_order(tree), _MESSAGE_KEY).select(
        "thread.conv_id",
        "position",
        "message.turn",
        "message.role",
        "text",
        F.col("parent.turn").alias("reply_to"),
        "depth",
    )


def format_chats(
    messages: DataFrame, template: str = CHAT_ML, part_messages: int = 256
) -> DataFrame:
    """``conv_id, part, n_messages, n_replies, text``: the chats of :func:`link_replies`.

    A conversation of more than ``part_messages`` messages goes on in further parts, from 0.
    """
    rendered = F.struct(
        "position", F.format_string(template, "role", "text").alias("text")
    )
    return (
        link_replies(messages)
        .groupBy("conv_id", F.floor(F.col("position") / part_messages).alias("part"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("depth") > 0).alias("n_replies"),
            F.array_join(F.sort_array(F.collect_list(rendered)).text, "").alias("text"),
        )
    )


def _parse_lines(messages: DataFrame) -> DataFrame:
    """Add ``lines``: the quote ``level`` and ``body`` of each line but the attributions."""

    def parse(stretch: Column, place: Column) -> Column:
        def line(text: Column) -> Column:
            marks = F.when(
                place % 2 == 0, F.regexp_extract(text, _QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            level = F.length(F.translate(marks, " \t", ""))
            return F.struct(
                level.alias("level"), F.substr(text, F.length(marks) + 1).alias("body")
            )

        return F.transform(F.split(stretch, r"\r?\n"), line)

    def stays(line: Column, place: Column) -> Column:
        following = F.get(
            "raw", place + 1 + (F.get("raw", place + 1).body == "").cast("int")
        )
        deeper = (
            F.greatest(following.level, F.get("raw", place + 1).level, F.lit(0))
            > line.level
        )
        return (place > 0) & ~(deeper & line.body.rlike(_ATTRIBUTION_PATTERN))

    # Every second stretch is fenced code. The line put in front lets a text start with a fence.
    stretches = F.split(F.concat(F.lit("\n"), "text"), r"\r?\n(?=```)")
    return messages.withColumn("raw", F.flatten(F.transform(stretches, parse))).select(
        *messages.columns, F.filter("raw", stays).alias("lines")
    )


def _extract_passages(parsed: DataFrame) -> DataFrame:
    """A row for each sentence and line of a message: its ``level``, ``passage`` hash and length."""
    lines, ends = F.col("lines"), F.col("ends")

    def ends_paragraph(end: Column) -> Column:
        last = F.get(lines, end - 1)
        return ~last.level.eqNullSafe(F.get(lines, end).level) | (
            F.trim(last.body) == ""
        )

    def paragraph(end: Column, place: Column) -> Column:
        start = F.coalesce(F.get(ends, place - 1), F.lit(0))
        return F.slice(lines, start + 1, end - start)

    bodies = F.col("paragraph.body")
    sentences = F.split(F.array_join(bodies, " "), _SENTENCE_END_PATTERN)
    # Lines that consist of whole sentences need no hashes of their own.
    unwrapped = F.forall(bodies, lambda body: F.right(body, F.lit(1)).isin("", *".!?"))
    units = F.array_union(sentences, F.when(unwrapped, F.array()).otherwise(bodies))
    return (
        parsed.withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.size(lines)), ends_paragraph)
        )
        .select(
            *_MESSAGE_KEY, F.explode(F.transform(ends, paragraph)).alias("paragraph")
        )
        .select(
            *_MESSAGE_KEY, F.col("paragraph")[0].level.alias("level"), F.explode(units)
        )
        .withColumn("wording", F.array_join(tokenize_words("col"), " "))
        .select(
            *_MESSAGE_KEY,
            "level",
            F.xxhash64("wording").alias("passage"),
            F.length("wording").alias("length"),
        )
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """The ``parent`` of each message that quotes an earlier one."""
    passages = materialize(_extract_passages(parsed)).filter("length > 0")
    # With one original for a passage, a stock phrase cannot pair all messages with each other.
    originals = materialize(
        passages.filter("level = 0")
        .groupBy("thread", "passage")
        .agg(F.min("message").alias("parent"))
    )
    return (
        passages.filter("level > 0")
        .join(originals, ["thread", "passage"])
        .filter("parent < message")
        .groupBy(*_MESSAGE_KEY, "level", "parent")
        .agg(F.sum("length").alias("quoted"))
        .groupBy(_MESSAGE_KEY)
        .agg(
            F.max(F.struct(-F.col("level"), "quoted", "parent")).parent.alias("parent")
        )
    )


def _add_reply_order(tree: DataFrame) -> DataFrame:
    """Add ``position`` and ``depth`` to messages with a ``parent``, by ranking an Euler tour.

    The tour enters a message, visits its replies and leaves it. Every step knows the one
    ``before`` it, and doubling these pointers counts the entries and exits so far in
    logarithmically many joins, each of the steps that have not got back to their tour's start yet.
    No step is before two others, so the joins have no hot keys.
    """
    nodes = materialize(
        add_row_index(tree, ["thread", "parent"], ["message"], "rank").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    # A gap lies before, between or after the replies to a message. One step ends at each gap, and
    # the next starts there; the step that leaves a message starts at the gap after its last reply.
    reply_counts = nodes.groupBy("thread", F.col("parent").alias("message")).count()
    rank = F.col("rank")
    replies = F.coalesce("count", F.lit(0))

    def step(number: Column, start: tuple, end: tuple, entered: int) -> Column:
        start, end = (
            F.struct(F.col(of).alias("of"), at.alias("at")) for of, at in (start, end)
        )
        fields = (
            number,
            start,
            end,
            F.lit(entered).cast("long"),
            F.lit(1 - entered).cast("long"),
        )
        names = "step", "start", "end", "entries", "exits"
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    entering = step(2 * F.col("node"), ("parent", rank), ("message", rank * 0), 1)
    leaving = step(2 * F.col("node") + 1, ("message", replies), ("parent", rank + 1), 0)
    steps = nodes.join(reply_counts, _MESSAGE_KEY, "left").select(
        "thread", F.inline(F.array(entering, leaving))
    )
    arrivals = steps.selectExpr("thread", "end AS start", "step AS before")
    tour = materialize(
        steps.join(arrivals, ["thread", "start"], "left").drop("thread", "start", "end")
    )
    finished = tour.filter("before IS NULL")
    while count := (pending := tour.filter("before IS NOT NULL")).count():
        tour = materialize(
            broadcast_if_small(pending, count)
            .alias("near")
            .join(
                finished.union(pending).alias("far"), F.expr("near.before = far.step")
            )
            .selectExpr(
                "near.step",
                "near.entries + far.entries AS entries",
                "near.exits + far.exits AS exits",
                "far.before",
            )
        )
        finished = finished.union(tour.filter("before IS NULL"))
    return nodes.join(finished, 2 * F.col("node") == F.col("step")).selectExpr(
        *_MESSAGE_KEY,
        "parent",
        "entries - 1 AS position",
        "entries - exits - 1 AS depth",
    )

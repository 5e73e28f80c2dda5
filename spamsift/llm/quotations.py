"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.components import connected_components, saved

#: Ranges of message ids in which the holders of a passage are looked up, so that a frequent one is no single task.
RANGES = 200
_MARKS = r"^(?:> ?+)*+"


def _unquoted(lines: Column) -> Column:
    return F.filter(lines, lambda line: ~line.startswith(">"))


def _levels(lines: Column) -> Column:
    """Level of quotation (0: own text) and normal form of every line that is not blank."""
    def level(line):
        marks = F.regexp_extract(line, _MARKS, 0)
        text = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))
        return F.struct(F.length(F.translate(marks, " ", "")).alias("level"), text.alias("text"))

    return F.filter(F.transform(lines, level), lambda line: line["text"] != "")


def _answered(levels: Column) -> Column:
    """What is quoted, with one level of quotation taken off."""
    return F.transform(F.filter(levels, lambda line: line["level"] > 0),
                       lambda line: F.struct((line["level"] - 1).alias("level"), line["text"].alias("text")))


def _passages(levels: Column) -> Column:
    """Hashes of the text's own lines (``depth`` 0) and of its first 1, 2, ... levels together."""
    def text_at(level):
        return F.array_join(F.transform(F.filter(levels, lambda line: line["level"] == level), lambda line: line["text"]), "\n")

    def longer(chain, level):
        return F.concat(chain, F.array(F.xxhash64(F.get(chain, F.size(chain) - 1), level, text_at(level))))

    chain = F.aggregate(F.array_sort(F.array_distinct(F.transform(levels, lambda line: line["level"]))),
                        F.array().cast("array<long>"), longer)
    single = F.transform(F.filter(levels, lambda line: line["level"] == 0),
                         lambda line: F.struct(F.lit(0).alias("depth"), F.xxhash64(line["text"]).alias("hash")))
    whole = F.transform(chain, lambda hashed, i: F.struct((i + 1).alias("depth"), hashed.alias("hash")))
    return F.array_distinct(F.concat(single, whole))


def _latest_holders(parsed: DataFrame) -> DataFrame:
    """``message_id, depth, original, n``: the latest earlier message with each quoted passage, and how many have it."""
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = parsed.agg(F.percentile_approx("message_id", shares, 10_000)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<long>")
    ids = parsed.where("message_id is not null").withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("message_id"))))

    def passages(column, held):
        return (ids.select("message_id", "range", F.explode(column).alias("passage"))
                .select("message_id", "range", "passage.*", F.lit(held).alias("held")))

    places = passages("own", True).union(passages("quoted", False))
    holder = F.when(F.col("held"), F.col("message_id"))
    every = Window.partitionBy("hash")
    earlier = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (places.groupBy("hash", "range").agg(F.max(holder).alias("latest"), F.count(holder).alias("held_here"))
              .select("hash", "range", F.max("latest").over(earlier).alias("before"), F.sum("held_here").over(every).alias("n"))
              .where("n > 0"))
    so_far = Window.partitionBy("hash", "range").orderBy("message_id", "held").rowsBetween(Window.unboundedPreceding, 0)
    return (places.withColumn("near", F.last(holder, ignorenulls=True).over(so_far)).where(~F.col("held"))
            .join(ranges, ["hash", "range"]).select("message_id", "depth", F.coalesce("near", "before").alias("original"), "n")
            .where("original is not null"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Find what every message replies to and put conversations in order, without the quotations.

    Takes ``message_id`` (long, later messages have larger ids) and ``text``,
    in which lines that begin with ``>`` quote an earlier message, one more
    ``>`` for each level. Returns ``conversation_id`` (its first message),
    ``message_id``, ``reply_to`` (null: starts a conversation) and ``text``
    (null stays null), sorted by conversation and message, so that replies
    follow what they answer.

    Quoted passages are compared by hash, ignoring case and spacing. A message
    answers the latest earlier one that begins with all levels it quotes, or
    else with most of them, which tells apart equal texts in different
    conversations. If only parts are quoted, single lines decide: each stands
    for the latest earlier message that has it, and rare lines count more than
    common ones. A line in a million messages costs one row for each of them,
    not one for each pair. Rows without an id are returned as they are; rows
    that repeat an id count as one message.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    own_text = F.when(F.col("text").isNotNull(), F.btrim(F.array_join(_unquoted(lines), "\n"), F.lit("\n\r ")))
    levels = messages.select("message_id", own_text.alias("text"), _levels(lines).alias("levels"))
    parsed = saved(levels.withColumn("answered", _answered(F.col("levels"))).select(
        "message_id", "text", _passages(F.col("levels")).alias("own"), _passages(F.col("answered")).alias("quoted")), "messages")
    line_weight = F.when(F.col("depth") == 0, 1 / F.col("n")).otherwise(0.0)
    votes = (_latest_holders(parsed).groupBy("message_id", "original")
             .agg(F.max("depth").alias("depth"), F.sum(line_weight).alias("votes")))
    replies = saved(votes.groupBy("message_id").agg(F.max(F.struct("depth", "votes", "original")).alias("best"))
                    .select("message_id", F.col("best.original").alias("reply_to")), "replies")
    group = connected_components(replies.toDF("a", "b")).toDF("message_id", "conversation_id")
    return (parsed.join(replies, "message_id", "left").join(group, "message_id", "left")
            .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"), "message_id", "reply_to", "text")
            .orderBy("conversation_id", "message_id"))

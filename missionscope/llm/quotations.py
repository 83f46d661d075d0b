"""Conversations rebuilt from the quotations in their messages.

Lines that begin with ``>`` quote an earlier message, ``> >`` one that was quoted
there. Quoted passages are stripped of their markers, normalised and hashed, and
traced to the earlier messages of the thread that wrote them themselves. A passage
is a line, or a sentence of consecutive lines, so that a quote wrapped at another
width still finds its source. The
most recent message quoted at the first level is the one a message replies to; if
none is found there, as when that message had no text, the next level decides.
Messages linked by replies form a conversation, and the quotes are removed.

A line repeated in many messages, such as a signature, is traced to its first and
its latest writer before the quote, so common lines never multiply rows. A writer
counts only if no other one wrote the same quoted lines and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missionscope.session import shared_dir

MARKERS = r"^(?:[ \t]*>)+[ \t]?"
SENTENCE_END = r"(?<=[.!?…。！？])\s+"
# A line such as "On Monday Ann wrote:" just before a quote.
ATTRIBUTION = (
    r"(?m)^(?:(?:On|Am|Le|El|Il|Em|Op|\d)\b[^\n>]*|[^\n>]*@[^\n]*|(?:\p{Lu}[^\s>]* ){1,4})"
    r"(?:wrote|schrieb|a écrit|escribió|ha scritto|escreveu|schreef|написала?)[^\n:]{0,60}:[ \t]*\r?\n(?=(?:[ \t]*\r?\n)?[ \t]*>)"
)


def quote_level(line: Column) -> Column:
    """How many quote markers a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKERS, 0), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """A hash of a line without markers, letter case and extra white space; null if no letter or digit is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKERS, "")), r"\s+", " "))
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), F.xxhash64(plain))


def passages(body: Column) -> Column:
    """``array<struct<level, hash>>`` of the distinct lines, and sentences of consecutive lines of one level, in an array of lines."""
    marked = F.transform(body, lambda line: F.struct(quote_level(line).alias("level"), F.trim(F.regexp_replace(line, MARKERS, "")).alias("plain")))

    def continued(line: Column, place: Column) -> Column:
        before = F.get(marked, place - 1)
        same = (before["level"] == line["level"]) & (before["plain"] != "") & (line["plain"] != "")
        return F.concat(F.when(same, " ").otherwise(F.concat(F.lit("\n"), F.repeat(F.lit(">"), line["level"]), F.lit(" "))), line["plain"])

    def sentences(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, MARKERS, ""), SENTENCE_END)
        return F.transform(parts, lambda part: F.struct(quote_level(block).alias("level"), passage_hash(part).alias("hash")))

    blocks = F.split(F.array_join(F.transform(marked, continued), ""), "\n")
    lines = F.transform(body, lambda line: F.struct(quote_level(line).alias("level"), passage_hash(line).alias("hash")))
    return F.array_distinct(F.concat(lines, F.flatten(F.transform(blocks, sentences))))


def answered_messages(lines: DataFrame) -> DataFrame:
    """``(_key, reply_to)``: the message that each one answers, from ``lines(_key, _thread, _order, level, hash)``."""
    # Of lines at the same place in the order, quotes come first and so never find each other's messages.
    place = Window.partitionBy("_thread", "hash").orderBy("_order", F.col("level") == 0, "_key")
    place = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    writer = F.when(F.col("level") == 0, F.struct("_order", "_key"))
    writers = F.array(F.first(writer, ignorenulls=True).over(place), F.last(writer, ignorenulls=True).over(place))
    quoted = lines.select("_key", "level", "hash", writers.alias("writers")).where("level > 0 AND writers[0] IS NOT NULL")
    levels = quoted.groupBy("_key", "level").agg(
        F.collect_set("hash").alias("hashes"), F.array_distinct(F.flatten(F.collect_set("writers"))).alias("writers")
    )
    nearest = levels.groupBy("_key").agg(F.min_by(F.struct("hashes", "writers"), "level").alias("quote"))
    pairs = nearest.select("_key", "quote.hashes", F.explode("quote.writers").alias("writer"))
    own = lines.where("level = 0").groupBy(F.col("_key").alias("_writer")).agg(F.collect_set("hash").alias("written"))
    found = pairs.join(own, F.col("writer._key") == F.col("_writer"))
    found = found.select("_key", F.struct("writer", F.array_intersect("hashes", "written").alias("lines")).alias("source"))
    found = found.groupBy("_key").agg(F.collect_list("source").alias("sources"))

    def exceeded(one: Column) -> Column:
        def exceeds(other: Column) -> Column:
            return (F.size(other["lines"]) > F.size(one["lines"])) & (F.size(F.array_except(one["lines"], other["lines"])) == 0)

        return F.exists("sources", exceeds)

    whole = F.filter("sources", lambda source: ~exceeded(source))
    return found.select("_key", F.array_max(F.transform(whole, lambda source: source["writer"]))["_key"].alias("reply_to"))


def first_messages(replies: DataFrame) -> DataFrame:
    """``(_key, top)``: the message at which each chain of ``replies(_key, reply_to)`` begins.

    Every round doubles the distance that a message looks up its chain; messages
    that have reached the top take no further part.
    """
    open_ = replies.select("_key", F.col("reply_to").alias("top")).checkpoint()
    settled = open_.limit(0)
    while not open_.isEmpty():
        higher = settled.union(open_).select(F.col("_key").alias("top"), F.col("top").alias("higher"))
        moved = open_.join(higher, "top", "left").select("_key", "top", "higher").checkpoint()
        settled = settled.union(moved.where("higher IS NULL").select("_key", "top"))
        open_ = moved.where("higher IS NOT NULL").select("_key", F.col("higher").alias("top"))
    return settled


def link_quotations(messages: DataFrame, key: str, thread: str, order: str, text: str = "text") -> DataFrame:
    """``messages`` without quotes in ``text``, plus ``reply_to, n_quoted, conversation_id``.

    ``key`` (an integer, unique and not null) names a message and ``order``
    ranks the messages of a ``thread``. ``reply_to`` is the key of the message
    answered, null if none was found; ``n_quoted`` counts quoted lines; messages
    of one ``conversation_id`` (its first message's key) are read in ``order``. Null
    texts stay null and quote nothing. Lines that announce a quote go with it. Existing columns with these names are
    replaced.
    """
    shared_dir(messages.sparkSession)
    added = ("reply_to", "n_quoted", "conversation_id")
    kept = [c for c in messages.columns if c.lower() not in added]
    body = F.split(F.col(f"`{text}`"), "\r?\n", -1)
    lines = messages.select(
        F.col(key).cast("long").alias("_key"), F.col(thread).alias("_thread"), F.col(order).alias("_order"), F.explode(passages(body)).alias("passage")
    )
    lines = lines.select("_key", "_thread", "_order", "passage.level", "passage.hash")
    lines = lines.where(F.col("hash").isNotNull())
    parents = answered_messages(lines).checkpoint()
    linked = parents.join(first_messages(parents), "_key")
    # Qualified names keep the columns of ``messages`` apart from those found here.
    joined = messages.select(*[F.col(f"`{c}`") for c in kept]).alias("given").join(
        linked.alias("found"), F.col(f"given.`{key}`") == F.col("found._key"), "left"
    )
    body = F.split(F.col(f"given.`{text}`"), "\r?\n", -1)
    own = F.split(F.regexp_replace(F.col(f"given.`{text}`"), ATTRIBUTION, ""), "\r?\n", -1)
    answer = F.array_join(F.filter(own, lambda line: quote_level(line) == 0), "\n")
    clean = F.when(body.isNotNull(), F.trim(answer, F.lit(" \t\n")))
    return joined.select(
        *[clean.alias(text) if c == text else F.col(f"given.`{c}`") for c in kept],
        "found.reply_to",
        F.coalesce(F.size(F.filter(body, lambda line: quote_level(line) > 0)), F.lit(0)).cast("long").alias("n_quoted"),
        F.coalesce("found.top", F.col(f"given.`{key}`").cast("long")).alias("conversation_id"),
    )

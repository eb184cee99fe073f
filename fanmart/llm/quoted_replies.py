"""Conversations in reply order, rebuilt from the passages that messages quote.

Lines that start with `>` quote another message, one level deeper for every
`>`.  Each quoted line is hashed without case and spacing and joined to the
message of the same conversation that wrote it first.  The least nested quote
that finds its message tells what a message replies to.  Lines whose original
was found are then dropped, since it stands earlier in the thread; all other
lines stay as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanmart.operators.graph import components_of_links

_QUOTE = r"\A(?:[\x20\t]{0,3}>)++"


def _lines(text: Column) -> Column:
    """Lines of a text as (level, body, line): the number of `>` in front, the rest without its edge blanks, and all of it."""
    def read(line: Column) -> Column:
        mark = F.regexp_extract(line, _QUOTE, 0)
        return F.struct((F.length(mark) - F.length(F.translate(mark, ">", ""))).alias("level"),
                        F.btrim(F.substring(line, F.length(mark) + 1, F.length(line))).alias("body"), line.alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), read)


def _passage(body: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(body, r"\s+", " ")))


def reply_threads(messages: DataFrame, work_dir: str, conversation: str = "conv_id", position: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """Every message with its thread, what it replies to, and its text without the lines quoted from it.

    Returns the conversation, `thread` (position of the message that started
    it), the position, `reply_to` (null if nothing quoted is known), the role,
    the text and `formatted` (`role: text`).  Sorting a conversation by thread
    and position puts every reply behind what it answers.  A message quotes
    only earlier positions of its own conversation; of equal lines the first
    counts as the original.  Quotes of anything else stay; quote marks without
    text go with the quotes that are dropped.  Null texts are empty; messages without a
    conversation or position are their own thread; repeated rows are kept, and
    rows that share conversation and position are one message.
    """
    spark = messages.sparkSession
    rows = messages.select(F.col(conversation).alias("conv"), F.col(position).alias("at"), F.col(role).alias("role"),
                           _lines(F.col(text)).alias("lines"))
    lines = (rows.where("conv IS NOT NULL AND at IS NOT NULL").select("conv", "at", F.explode("lines").alias("line"))
             .select("conv", "at", "line.level", F.col("line.body").alias("body")).where("body <> ''")
             .select("conv", "at", "level", _passage(F.col("body")).alias("passage")))
    originals = lines.where("level = 0").groupBy("conv", "passage").agg(F.min("at").alias("original"))
    found = (lines.where("level > 0").join(originals, ["conv", "passage"]).where("original < at")
             .groupBy("conv", "at").agg(F.max_by("original", F.struct(-F.col("level"), "original")).alias("reply_to"),
                                        F.collect_set("passage").alias("quoted")))
    found.write.parquet(f"{work_dir}/replies")
    found = spark.read.parquet(f"{work_dir}/replies")
    message = lambda place: F.struct("conv", F.col(place).alias("at"))
    threads = components_of_links(found.select(message("at").alias("left"), message("reply_to").alias("right")), work_dir)
    threads = threads.select("node.conv", "node.at", F.col("component.at").alias("thread"))
    is_own = lambda line: (line["level"] == 0) | F.col("quoted").isNull() | (
        (line["body"] != "") & ~F.array_contains("quoted", _passage(line["body"])))
    own = F.array_join(F.transform(F.filter("lines", is_own), lambda line: line["line"]), "\n")
    # blank lines at the edges go, but not the indent of the first line
    own = F.regexp_replace(F.rtrim(own, F.lit(" \t\r\n")), r"\A(?:[ \t\r]*+\n)++", "")
    return (rows
            .join(found, ["conv", "at"], "left").join(threads, ["conv", "at"], "left").withColumn("text", own)
            .select(F.col("conv").alias(conversation), F.coalesce("thread", "at").alias("thread"),
                    F.col("at").alias(position), "reply_to", F.col("role").alias(role), F.col("text").alias(text),
                    F.concat_ws(": ", "role", "text").alias("formatted")))

"""Rebuild conversations from messages that quote each other, in built-in functions only.

A quoted line starts with one ``>`` for each level. Quoted and own passages are normalised and
hashed, and a quotation belongs to an earlier message that wrote the same words. If several did,
the one that itself answered what the quotation answers comes first, then the latest. The nearest
quotation makes that message the parent, and parents make conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.staging import discard, stage

_MARKS = r"^(?: ?>)+"
#: The line that mail programs put before a quotation.
_ATTRIBUTION = r"(?i)^(on|am|le|el) .*(wrote|schrieb|a écrit|escribió) ?:\s*$"
#: Words that a single sentence needs to identify the message it was taken from.
_SENTENCE_WORDS = 4


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def passages(body: Column) -> Column:
    """Runs of lines at one quotation level as ``struct<level, text>``; blank lines end a run."""
    def add(state: Column, line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        return _let(F.struct(
            F.length(F.translate(marks, " ", "")).alias("level"),
            F.trim(F.substring(line, F.length(marks) + 1, F.length(line)), F.lit(" \t\r")).alias("text")), lambda new: (
            F.when((new["text"] == "") | ((new["level"] == 0) & new["text"].rlike(_ATTRIBUTION)), F.struct(
                state["done"].alias("done"), F.lit(True).alias("open_new")))
            .when(~state["open_new"] & (F.element_at(state["done"], -1)["level"] == new["level"]), F.struct(
                F.concat(F.slice(state["done"], 1, F.size(state["done"]) - 1), F.array(F.struct(
                    new["level"].alias("level"),
                    F.concat_ws("\n", F.element_at(state["done"], -1)["text"], new["text"]).alias("text")))).alias("done"),
                F.lit(False).alias("open_new")))
            .otherwise(F.struct(F.concat(state["done"], F.array(new)).alias("done"), F.lit(False).alias("open_new")))))

    start = F.struct(F.array().cast("array<struct<level:int,text:string>>").alias("done"), F.lit(True).alias("open_new"))
    return F.aggregate(F.split(F.coalesce(body, F.lit("")), "\n"), start, add, lambda state: state["done"])


def normalised(text: Column) -> Column:
    """The words alone, in lower case, so that wrapped and respaced quotations agree."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _evidence(body: Column) -> Column:
    """What a message holds at each level, as hashes to be found at level 0 of others, with the weight of each.

    A passage weighs 2 together with the first or the last passage one level deeper, 1 alone, and its
    sentences weigh 0. Passages without words say nothing.
    """
    def weigh(level: Column, key: Column, size: Column, weight: int) -> Column:
        return F.struct(level.alias("level"), key.alias("key"), size.alias("size"), F.lit(weight).alias("weight"))

    def of_passage(p: Column, edges: Column) -> Column:
        deeper = F.filter(edges, lambda e: e["level"] == p["level"] + 1)
        both = F.flatten(F.transform(deeper, lambda e: F.array(e["first"], e["last"])))
        sentences = F.filter(F.transform(F.split(p["text"], r"(?<=[.!?])\s+"), normalised),
                             lambda s: (s != p["words"]) & (F.size(F.split(s, " ")) >= _SENTENCE_WORDS))
        return F.concat(
            F.array(weigh(p["level"], F.xxhash64(p["words"]), F.length(p["words"]), 1)),
            F.transform(F.array_distinct(both), lambda d: weigh(p["level"], F.xxhash64(p["words"], d), F.length(p["words"]), 2)),
            F.transform(F.array_distinct(sentences), lambda s: weigh(p["level"], F.xxhash64(s), F.length(s), 0)))

    def edges(found: Column) -> Column:
        def ends(level: Column) -> Column:
            return _let(F.filter(found, lambda p: p["level"] == level), lambda own: F.struct(
                level.alias("level"), own[0]["words"].alias("first"), F.element_at(own, -1)["words"].alias("last")))
        return F.transform(F.array_distinct(F.transform(found, lambda p: p["level"])), ends)

    worded = F.filter(F.transform(passages(body), lambda p: F.struct(
        p["level"].alias("level"), p["text"].alias("text"), normalised(p["text"]).alias("words"))), lambda p: p["words"] != "")
    return _let(worded, lambda found: _let(edges(found), lambda e: F.flatten(F.transform(found, lambda p: of_passage(p, e)))))


def _latest_origins(parts: DataFrame) -> DataFrame:
    """Quoted parts with ``origin``, the latest earlier message that wrote the same.

    Messages are dealt into slots of time. The latest author of each slot is carried on to the next
    ones, so that no task has to hold all uses of a common phrase.
    """
    key = ["scope", "key"]
    author = F.when(F.col("level") == 0, F.col("at"))
    slots = parts.groupBy(*key, "slot").agg(F.max(author).alias("newest"))
    before = Window.partitionBy(*key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = stage(slots.withColumn("carried", F.max("newest").over(before)).drop("newest"), "authors")
    # At equal times quotations come first: a message is not its own origin.
    within = Window.partitionBy(*key, "slot").orderBy("at", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("near", F.max(author).over(within)).where("level > 0").join(carried, [*key, "slot"])
            .withColumn("origin", F.coalesce("near", "carried")).where("origin is not null"))


def conversations(messages: DataFrame, *, message_id: str = "message_id", sent: str = "sent", body: str = "body",
                  scope: str | None = None) -> DataFrame:
    """``messages`` with ``text`` in place of the body, and ``parent_id``, ``thread_id`` and ``depth``.

    ``text`` is what the author wrote, without quotations. Sorted by ``sent`` within a
    ``thread_id``, every message follows the one that it answers. With ``scope``, quotations are
    looked up only among messages with an equal value there.

    A quotation counts only if an earlier message wrote it, or a whole sentence of it. The nearest
    level wins, then agreement with the deeper quotations, then the longest quotation and the latest
    message. Where two messages wrote the same in answer to the same, or a reply quotes nothing but the
    copied words, the later one is taken. Messages that quote nothing known start a thread.
    Messages without an id, or that share one with an earlier copy, keep their rows; ties in
    ``sent`` go by id. Null bodies are empty. Columns with the new names are replaced.
    """
    made = {"text", "parent_id", "thread_id", "depth"} - {message_id, sent}
    kept = [c for c in messages.columns if c not in made | {body}]
    own_scope = F.lit(0) if scope is None else F.col(f"`{scope}`")
    parts = messages.where(F.col(message_id).isNotNull()).select(
        own_scope.alias("scope"), F.struct(F.col(sent).alias("sent"), F.col(message_id).alias("id")).alias("at"),
        F.explode(_evidence(F.col(body))).alias("part")).select("scope", "at", "part.*")
    # Staged first, since finding the slots' bounds reads the passages once more.
    found = stage(parts, "passages")
    parts = stage(found.repartitionByRange("at").withColumn("slot", F.spark_partition_id()), "slots")
    discard(found)
    votes = _latest_origins(parts).groupBy("at.id", "level", "weight", "origin").agg(F.sum("size").alias("size"))
    parents = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "weight", "size", "origin")).alias("best"))
    ups = stage(parents.select("id", F.col("best.origin.id").alias("parent"), F.col("best.origin.id").alias("up"),
                               F.lit(1).alias("depth"), F.lit(True).alias("moved")), "parents")
    discard(parts)
    while not ups.where("moved").isEmpty():
        # Only messages whose thread may start further up take part in the next round.
        above = ups.select(F.col("id").alias("up"), F.col("up").alias("beyond"), F.col("depth").alias("more"))
        jumped = ups.where("moved").join(above, "up", "left").select(
            "id", "parent", F.coalesce("beyond", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("beyond").isNotNull().alias("moved"))
        higher = stage(ups.where("not moved").select("id", "parent", "up", "depth", "moved").union(jumped), "parents")
        discard(ups)
        ups = higher
    written = F.array_join(F.transform(F.filter(passages(F.col(body)), lambda p: p["level"] == 0), lambda p: p["text"]), "\n\n")
    found = ups.select(F.col("id").alias("_id"), "parent", "up", F.col("depth").alias("_depth"))
    return messages.select(*(F.col(f"`{c}`") for c in kept), written.alias("text")).join(
        found, F.col(message_id) == F.col("_id"), "left").select(
        *(F.col(f"`{c}`") for c in kept), "text", F.col("parent").alias("parent_id"),
        F.coalesce("up", message_id).alias("thread_id"), F.coalesce("_depth", F.lit(0)).alias("depth"))

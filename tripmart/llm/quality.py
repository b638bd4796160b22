"""Rules on text quality, in built-in functions only: measures of one text, and lines that recur across a host.

A line that many different texts of one host share is boilerplate. Such lines do not count as
content, and a document that has little else is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.staging import discard, stage

#: A line is boilerplate once it stands in this many texts of its host and in this share of them.
LEAST_TEXTS, LEAST_SHARE = 10, 0.05
#: A line in this many texts is boilerplate whatever its share, as hosts may have millions of texts.
SURE_TEXTS = 1000
#: A document is rejected if less than this share of its words is outside boilerplate lines.
LEAST_LEFT = 0.5

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a run of three words that occurs twice or more in the text."""
    def triples(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(
            F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("run"), i.alias("at")))
        return F.sort_array(F.slice(runs, 1, F.greatest(F.size(hashes) - 2, F.lit(0))))

    def places(runs: Column) -> Column:
        shared = F.filter(runs, lambda r, i: F.coalesce(r["run"] == F.get(runs, i - 1)["run"], F.lit(False))
                          | F.coalesce(r["run"] == F.get(runs, i + 1)["run"], F.lit(False)))
        return F.sort_array(F.transform(shared, lambda r: r["at"]))

    covered = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), triples), places)
    return F.aggregate(
        covered, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda sum_, at: F.struct((sum_["words"] + F.least(F.lit(3), at - sum_["last"])).alias("words"), at.alias("last")),
        lambda sum_: sum_["words"].cast("long"))


def text_measures(text: Column) -> Column:
    """Counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    return _let(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words")))


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with every run of white space as one blank and digits alike."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SPACE, " "), "[0-9]", "0")))


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose hash is in ``hashes``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, line_hash(line))), "\n")


def with_line_quality(docs: DataFrame, *, text: str = "text", host: str = "source", least_texts: int = LEAST_TEXTS,
                      least_share: float = LEAST_SHARE, sure_texts: int = SURE_TEXTS, least_left: float = LEAST_LEFT,
                      column: str = "quality") -> DataFrame:
    """``docs`` with ``column`` in place of the text: the text without boilerplate, its measures and the verdict.

    ``text`` is what is left without the boilerplate lines; the measures are those of the whole
    text. ``boilerplate`` holds the hashes of the lines removed (see ``without_lines``),
    ``boilerplate_words`` the words in them, and ``kept`` is false once too few other words are
    left. Equal texts of a host count as one text, so copies do not turn content into
    boilerplate. A null host is a host of its own. Null, empty and blank texts have no words and
    are not kept. A column already named ``column`` is replaced.

    Measures and line hashes are staged once for every different text of a host. The texts
    themselves are shuffled once, to meet their lines, and are never staged.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keys = F.xxhash64(F.col(host)).alias("host"), F.xxhash64(body).alias("body")
    found = F.transform(F.split(body, "\n"), lambda line: F.struct(
        line_hash(line).alias("hash"), F.size(F.array_remove(F.split(line, SPACE), "")).alias("words")))
    measured = docs.select(*keys, F.struct(
        text_measures(F.col(text)).alias("measures"), F.filter(found, lambda line: line["words"] > 0).alias("lines")).alias("text"))
    texts = stage(measured.groupBy("host", "body").agg(F.first("text").alias("text")).select("host", "body", "text.*"), "texts")

    sizes = texts.groupBy("host").agg(F.count("*").alias("texts"))
    frequent = stage(texts.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"]))).alias("hash"))
                     .groupBy("host", "hash").agg(F.count("*").alias("holders")).where(F.col("holders") >= least_texts)
                     .join(sizes, "host").where(F.col("holders") >= F.least(least_share * F.col("texts"), F.lit(sure_texts)))
                     .select("host", "hash"), "lines")
    marked = (texts.select("host", "body", F.explode("lines").alias("line")).select("host", "body", "line.hash", "line.words")
              .join(frequent, ["host", "hash"]).groupBy("host", "body")
              .agg(F.collect_set("hash").alias("boilerplate"), F.sum("words").alias("words")))
    words = F.coalesce("words", F.lit(0))
    total = F.col("measures.n_words")
    rated = stage(texts.join(marked, ["host", "body"], "left").select(
        "host", "body", "measures", "boilerplate", words.alias("words"),
        ((total > 0) & (total - words >= least_left * total)).alias("kept")), "rated")
    discard(texts)
    discard(frequent)

    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (text, column))).alias("rest")
    left = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("boilerplate")))
    return docs.select(rest, *keys, F.col(text).alias("text")).join(rated, ["host", "body"]).select(
        "rest.*", F.struct(left.alias("text"), "measures.*", F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"),
                           F.col("words").alias("boilerplate_words"), "kept").alias(column))

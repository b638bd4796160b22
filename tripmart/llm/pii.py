"""Find personal data and secrets in text with weak supervision, in built-in functions only.

Patterns find e-mail addresses, IP addresses, card numbers and international phone numbers.
Beyond these, looser candidates (spelled-out addresses, local phone numbers, names, keys) are judged by
three labelers: a pattern for the strict form, a gazetteer, and the words before the span.
Expectation-maximisation over the counts of their vote patterns estimates how reliable each
labeler is. The resulting soft labels train a classifier on the span's shape and surroundings,
which then decides alone.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.staging import discard, stage

SPAN = "struct<kind:string,start:int,end:int>"

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: A whole run of digits with single separators; shorter and longer runs are no cards.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: First names that mark a capitalised pair of words as a person.
FIRST_NAMES = (
    "Alice Anna Antonio Carlos Carmen Charles Christine Claire David Elena Elizabeth Emma Francois Hans Isabel "
    "James Jean John Jorge Jose Juan Julia Karl Klaus Laura Linda Luis Maria Marie Martin Mary Michael Michel "
    "Monika Patricia Paul Peter Petra Pierre Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
#: Mail providers that mark a spelled-out address.
PROVIDERS = "gmail googlemail yahoo hotmail outlook icloud gmx web proton protonmail aol orange free example".split()
#: Words that announce personal data, in English, German, French and Spanish.
CUES = ("name contact call phone telephone tel mobile fax mail email e-mail write reach address signed dear mr mrs ms dr "
        "kontakt telefon handy anruf herr frau nom appelez monsieur madame nombre llame correo senor senora").split()

#: Words that announce a key or password, and beginnings of keys that services hand out.
SECRET_CUES = "token secret key apikey api_key password passwd pwd credential auth bearer".split()
SECRET_STARTS = "AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- eyJ AIza".split()

#: Looser forms: a pattern for candidates, the strict form, and the gazetteer's pattern. Lengths are those that
#: addresses and numbers may have; names are taken up to 21 letters a word.
CANDIDATES = {
    "email": (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}+)++",
              r"[\])] ?[A-Za-z0-9-]+(\.| ?[(\[]dot[)\]] ?)[a-z]{2,4}$", rf"(?i)\b({'|'.join(PROVIDERS)})\b"),
    "phone": (r"(?<![0-9A-Za-z+().-])(?<![+)][ ])\(?0?[0-9]{2,5}\)?[ /-][0-9]{3,4}(?:[ -][0-9]{3,5})?(?![0-9A-Za-z-])",
              r"^\(?0?[0-9]{2,3}\)?[ /-][0-9]{3,4}[ -][0-9]{4}$", r"^\(?(0[1-9]|[2-9][0-9]{2}\)?[ -]555)"),
    "name": (rf"\b(?!(?i:{'|'.join(CUES)})\b)\p{{Lu}}\p{{Ll}}{{1,20}}+ \p{{Lu}}\p{{Ll}}{{1,20}}+\b", r"^\p{Lu}\p{Ll}{2,10} \p{Lu}\p{Ll}{3,14}$",
             rf"^({'|'.join(FIRST_NAMES)}) "),
    "secret": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+", r"^[A-Za-z0-9+/_-]{32,}$",
               rf"^({'|'.join(SECRET_STARTS)}|[0-9a-f]{{32,}}$|[0-9A-F]{{32,}}$)"),
}
#: What the labelers vote on, in the order of their bits.
LABELERS = ("form", "gazetteer", "context")
_CONTEXT = rf"(?i)\b({'|'.join(CUES + SECRET_CUES)})\b[^\p{{L}}]{{0,5}}$"
#: Characters on either side of a candidate that count as its surroundings.
REACH = 24
#: Values that each feature of a candidate is hashed to.
_VALUES = 1024


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


#: Matches whose lengths are summed up together, so that the time for long lists stays close to linear.
_BLOCK = 128


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with code-point positions and the text on both sides up to other matches."""
    def place(found: Column, gaps: Column) -> Column:
        total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda a, b: a + b)

        def with_sums(sizes: Column) -> Column:
            blocks = F.transform(F.sequence(F.lit(0), F.size(sizes) - 1, F.lit(_BLOCK)), lambda at: total(F.slice(sizes, at + 1, _BLOCK)))
            before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
            return _let(before, lambda sums: F.transform(found, lambda m, i: F.struct(
                m.alias("found"),
                (F.get(sums, F.floor(i / _BLOCK).cast("int")) + total(F.slice(sizes, i - i % _BLOCK + 1, i % _BLOCK))
                 + F.length(F.get(gaps, i))).alias("start"),
                F.right(F.get(gaps, i), F.lit(REACH)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(REACH)).alias("after"))))

        return _let(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)), with_sums)

    none = F.array().cast("array<struct<found:string,start:int,before:string,after:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _let(F.split(text, pattern, -1), lambda gaps: place(found, gaps))).otherwise(none))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    found = _matches(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda m: valid(m["found"]))
    return F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["found"])).alias("end")))


def pattern_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, by kind (email, ip, card, phone) and start."""
    text = F.coalesce(text, F.lit(""))
    size = lambda found: F.length(_digits(found))
    none = F.array().cast(f"array<{SPAN}>")
    part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _spans(text, "email", EMAIL)).otherwise(none),
        _spans(text, "ip", IP, lambda m: m.rlike(rf"^{part}\.{part}\.{part}\.{part}$")),
        _spans(text, "card", CARD, lambda m: _luhn(_digits(m))),
        F.when(F.contains(text, F.lit("+")), _spans(text, "phone", PHONE, lambda m: size(m).between(8, 15))).otherwise(none),
    )


def _features(m: Column) -> Column:
    """What the classifier sees: the span's shape, length and beginning, and the words and characters around it."""
    squeezed = F.regexp_replace(F.regexp_replace(F.regexp_replace(m["found"], r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), "[0-9]+", "9")
    seen = (F.left(squeezed, F.lit(12)), F.floor(F.length(m["found"]) / 4).cast("string"), F.lower(F.left(m["found"], F.lit(3))),
            F.lower(F.regexp_extract(m["before"], r"(\p{L}+)[^\p{L}]*$", 1)), F.right(m["before"], F.lit(1)), F.left(m["after"], F.lit(1)))
    return F.array(*(F.pmod(F.xxhash64(value), F.lit(_VALUES)).cast("int") + k * _VALUES for k, value in enumerate(seen)))


def _judged(text: Column, kind: str) -> Column:
    """Candidates of one kind with the votes of the labelers as bits."""
    pattern, form, gazetteer = CANDIDATES[kind]

    def judge(m: Column) -> Column:
        votes = m["found"].rlike(form), m["found"].rlike(gazetteer), m["before"].rlike(_CONTEXT)
        return F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["found"])).alias("end"),
            sum((vote.cast("int") * 2**j for j, vote in enumerate(votes)), F.lit(0)).alias("votes"), _features(m).alias("features"))

    return F.transform(_matches(text, pattern), judge)


def _candidates(text: Column) -> Column:
    return _let(F.coalesce(text, F.lit("")), lambda whole: F.concat(*(_judged(whole, kind) for kind in CANDIDATES)))


@dataclass(frozen=True)
class SpanClassifier:
    """For each kind an offset and the weight of every feature value, and what the labelers were found to be worth."""

    offsets: dict[str, float]
    weights: dict[str, list[float]]
    reliabilities: dict[str, tuple[tuple[float, float], ...]]

    def accepts(self, candidate: Column) -> Column:
        """Whether the evidence for a candidate outweighs the evidence against it."""
        chosen = F.lit(False)
        for kind, weights in self.weights.items():
            table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
            score = F.aggregate(candidate["features"], F.lit(self.offsets[kind]), lambda sum_, f: sum_ + F.get(table, f))
            chosen = F.when(candidate["kind"] == kind, score > 0).otherwise(chosen)
        return chosen


def _estimate(counts: dict[int, int], agree: int, rounds: int = 50) -> tuple[dict[int, float], list[tuple[float, float]]]:
    """How likely each vote pattern marks a true span, and each labeler's rate of votes on true and on other spans."""
    share, rates = 0.1, [(0.8, 0.1)] * len(LABELERS)
    total, soft = sum(counts.values()), {}
    for _ in range(rounds):
        soft = {v: _posterior(v, share, rates) if v.bit_count() >= agree else 0.0 for v in counts}
        true = sum(n * soft[v] for v, n in counts.items())
        share = (true + 1) / (total + 10)
        rates = [((sum(n * soft[v] for v, n in counts.items() if v >> j & 1) + 8) / (true + 10),
                  (sum(n * (1 - soft[v]) for v, n in counts.items() if v >> j & 1) + 1) / (total - true + 10))
                 for j in range(len(LABELERS))]
    return soft, rates


def _posterior(votes: int, share: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(share / (1 - share))
    for j, (true, false) in enumerate(rates):
        odds += math.log(true / false) if votes >> j & 1 else math.log((1 - true) / (1 - false))
    return 1 / (1 + math.exp(-odds))


def train(docs: DataFrame, *, text: str = "text", accept: float = 0.9, agree: int = 2) -> SpanClassifier:
    """Learn from all candidates in ``docs`` what personal data looks like.

    While labels are estimated, spans with fewer than ``agree`` votes count as none. The classifier
    does not see votes: it adds up, for every feature value, the log odds of the soft labels of the
    candidates that share it, and accepts spans it takes for true with probability ``accept``. Only counts of
    vote patterns and of hashed feature values reach the driver, a few thousand numbers for each kind.
    A kind with hardly any true candidates (under 5) accepts nothing.
    """
    found = stage(docs.select(F.explode(_candidates(F.col(text))).alias("c")).select("c.kind", "c.votes", "c.features"), "candidates")
    rows = found.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect()
    offsets, weights, reliabilities, label = {}, {}, {}, F.lit(0.0)
    totals = {}
    for kind in CANDIDATES:
        counts = {r.votes: r.n for r in rows if r.kind == kind}
        soft, rates = _estimate(counts, agree)
        reliabilities[kind] = tuple(rates)
        totals[kind] = (sum(n * soft[v] for v, n in counts.items()), sum(counts.values()))
        for votes, value in soft.items():
            label = F.when((F.col("kind") == kind) & (F.col("votes") == votes), value).otherwise(label)
    seen = (found.select("kind", label.alias("label"), F.explode("features").alias("feature"))
            .groupBy("kind", "feature").agg(F.sum("label").alias("true"), F.count("*").alias("n")).collect())
    discard(found)
    for kind, (true, total) in totals.items():
        if true < 5:
            continue
        other = total - true
        odds = lambda a, n: math.log((a + 0.5) / (true + 1)) - math.log((n - a + 0.5) / (other + 1))
        table = [0.0] * (6 * _VALUES)
        for r in seen:
            if r.kind == kind:
                table[r.feature] = round(odds(r.true, r.n), 3)
        weights[kind] = table
        offsets[kind] = math.log((true + 1) / (other + 1)) - math.log(accept / (1 - accept))
    return SpanClassifier(offsets, weights, reliabilities)


def with_pii(docs: DataFrame, model: SpanClassifier, *, text: str = "text", column: str = "pii") -> DataFrame:
    """``docs`` with ``column``: ``base`` spans from the fixed patterns, and ``added`` ones from the classifier.

    Positions count code points and ends are exclusive. Added spans do not overlap base ones.
    Null and empty texts have no spans. A column already named ``column`` is replaced.
    """
    def added(base: Column) -> Column:
        free = lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        chosen = F.filter(_candidates(F.col(text)), lambda c: F.when(model.accepts(c), free(c)).otherwise(False))
        return F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))

    none = F.array().cast(f"array<{SPAN}>")
    return docs.withColumn(column, _let(pattern_spans(F.col(text)), lambda base: F.struct(
        base.alias("base"), (added(base) if model.weights else none).alias("added"))))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(spans, lambda a, b: F.coalesce(
        F.nullif(a["start"] - b["start"], F.lit(0)), F.nullif(b["end"] - a["end"], F.lit(0)), F.lit(0)))

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) == 0) | (s["start"] >= last["end"]), F.concat(done, F.array(s))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))

    def hide(apart: Column) -> Column:
        """Cut the text at every ``_BLOCK``-th span, and each part at its own spans, so that long texts are not scanned for each."""
        def part(first: Column) -> Column:
            begin = F.when(first == 0, 0).otherwise(F.get(apart, first)["start"])
            end = F.coalesce(F.get(apart, first + _BLOCK)["start"], F.length(text))
            return F.struct(begin.alias("begin"), F.substring(text, begin + 1, end - begin).alias("text"), F.slice(apart, first + 1, _BLOCK).alias("spans"))

        def replace(p: Column) -> Column:
            def piece(s: Column, i: Column) -> Column:
                at = F.when(i == 0, p["begin"]).otherwise(F.get(p["spans"], i - 1)["end"])
                return F.concat(F.substring(p["text"], at - p["begin"] + 1, s["start"] - at), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            tail = F.element_at(p["spans"], -1)["end"] - p["begin"]
            return F.concat(F.array_join(F.transform(p["spans"], piece), ""), F.substring(p["text"], tail + 1, F.length(p["text"])))

        return F.array_join(F.transform(F.transform(F.sequence(F.lit(0), F.size(apart) - 1, F.lit(_BLOCK)), part), replace), "")

    def apart(sorted_: Column) -> Column:
        """The spans with overlapping ones merged; most lists have none."""
        clash = F.exists(F.transform(sorted_, lambda s, i: F.get(sorted_, i - 1)["end"] > s["start"]), lambda x: F.coalesce(x, F.lit(False)))
        return F.when(clash, F.aggregate(sorted_, F.array().cast(f"array<{SPAN}>"), merge)).otherwise(sorted_)

    return F.when(F.size(spans) > 0, _let(_let(ordered, apart), hide)).otherwise(text)

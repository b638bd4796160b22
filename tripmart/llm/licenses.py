"""Find license texts and notices in documents.

Every template is reduced to winnowed fingerprints, the smallest word-run hash in each window, and
an inverted index from fingerprint to template picks candidates. A banded alignment of the words
then tells how much of the template a document holds, and where.

The words that tell a license from its neighbours, such as its name and version, stand between double
braces in a template. They must follow each other in the text as they do there, with nothing between
them: "CC BY-ND 4.0" is not "CC BY 4.0".
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import hashing

#: Words of a run, and runs of a window that keeps one fingerprint; short templates keep every run.
GRAM, WINDOW = 3, 4
#: Words that the alignment may drift from the diagonal, for insertions and deletions; long templates allow
#: as many as a match may lack.
BAND = 8
#: Least share of a template's words that a match must cover.
COVERAGE = 0.8

MATCH = "array<struct<license:string,coverage:double,start:int,end:int>>"
_MATCH = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def templates() -> dict[str, str]:
    """The templates that come with the library, each named ``license.form``, with ``_`` for dots in the license."""
    found = re.split(r"^== (.+)$\n", files("tripmart.llm").joinpath("licenses.txt").read_text(), flags=re.M)
    return {name: text.strip() for name, text in zip(found[1::2], found[2::2])}


def _winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every window, the rightmost of equal ones; all of a shorter list."""
    if len(hashes) <= window:
        return np.arange(len(hashes))
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(axis=1))


class TemplateIndex:
    """Templates as word hashes, and where each fingerprint stands in them."""

    def __init__(self, texts: Mapping[str, str]):
        self.names = list(texts)
        parts = [re.split(r"\{\{|\}\}", texts[n]) for n in self.names]
        words = hashing.words(pa.array([" ".join(p) for p in parts], pa.string()), hashing.ALPHANUMERIC)
        self.words = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        #: First word and end of each marked part, by template.
        self.marked: list[list[tuple[int, int]]] = []
        for own in parts:
            ends = np.cumsum(hashing.words(pa.array(own, pa.string()), hashing.ALPHANUMERIC).counts()).tolist()
            self.marked.append(list(zip(ends[::2], ends[1::2])))
        self.posts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        runs = words.rolling(GRAM)
        for t, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            own = runs[a:max(a, b - GRAM + 1)]
            for at in _winnowed(own, WINDOW if len(own) > 4 * WINDOW else 1):
                self.posts[int(own[at])].append((t, int(at)))
        self.marks = np.sort(np.array(list(self.posts), np.uint64))

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The matches of every text, by position."""
        words = hashing.words(texts, hashing.ALPHANUMERIC)
        starts = words.starts(GRAM)
        hashes = words.hash_at(starts, GRAM)
        hit = np.flatnonzero(np.searchsorted(self.marks, hashes, "right") > np.searchsorted(self.marks, hashes))
        owner = words.texts()[starts[hit]]
        anchors: dict[tuple[int, int], list[int]] = defaultdict(list)
        for text, at, mark in zip(owner.tolist(), starts[hit].tolist(), hashes[hit].tolist()):
            for template, place in self.posts[mark]:
                anchors[text, template].append(at - int(words.bounds[text]) - place)
        bands: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for (text, template), offsets in anchors.items():
            bands[text] += ((template, *ends) for ends in self._bands(template, sorted(offsets)))
        return [self._matches(words.hashes[words.bounds[t]:words.bounds[t + 1]], bands[t]) if t in bands else []
                for t in range(len(texts))]

    def _bands(self, template: int, offsets: list[int]) -> Iterator[tuple[int, int]]:
        """First and last diagonal around each run of anchors whose offsets drift by no more than the band."""
        band, first = max(BAND, int((1 - COVERAGE) * len(self.words[template]))), 0
        for k in range(1, len(offsets) + 1):
            if k == len(offsets) or offsets[k] - offsets[k - 1] > band:
                yield offsets[first] - band, offsets[k - 1] + band
                first = k

    def _matches(self, text: np.ndarray, bands: list[tuple[int, int, int]]) -> list[dict]:
        """Matches that do not claim the same words, those with the most matched words first, in order of position.

        A notice claims only its marked words, since "Licensed under MIT or Apache 2.0" states two
        licenses with one verb. A match ends the search only for its own words: the template is
        aligned again on the text before and after them, or before and after the better match that
        already holds them.
        """
        kept: list[dict] = []
        queue: list[tuple] = []
        held = {t: [(a, b, _places(text, self.words[t][a:b])) for a, b in self.marked[t]] for t in {t for t, _, _ in bands}}

        def search(template: int, low: int, high: int, since: int, until: int) -> None:
            match = self._aligned(text, template, low, high, since, until, held[template])
            if match and not all(((match["start"] <= at) & (at + b - a <= match["end"])).any() for a, b, at in held[template]):
                search(template, low, high, since, match["start"])
                search(template, low, high, match["end"], until)
            elif match:
                match["claim"] = match["start"], match["end"]
                if held[template] and len(self.words[template]) <= 4 * WINDOW:
                    last = [(int(at[at + b - a <= match["end"]][-1]), b - a) for a, b, at in held[template]]
                    match["claim"] = min(at for at, _ in last), max(at + size for at, size in last)
                rank = -match["matched"], -match["coverage"], match["end"] - match["start"], match["start"], match["license"]
                heapq.heappush(queue, (*rank, next(order), match, (template, low, high), since, until))

        order = itertools.count()
        for band in bands:
            search(*band, 0, len(text))
        while queue:
            *_, match, band, since, until = heapq.heappop(queue)
            start, end = match["start"], match["end"]
            claimed = [k["claim"] for k in kept if _overlap(k["claim"], match["claim"])]
            claimed += [(k["start"], k["end"]) for k in kept
                        if k["license"] == match["license"] and _overlap((k["start"], k["end"]), (start, end))]
            if claimed:
                start, end = claimed[0]
            else:
                kept.append(match)
            search(*band, since, start)
            search(*band, end, until)
        return sorted(kept, key=lambda m: (m["start"], m["end"]))

    def _aligned(self, text: np.ndarray, template: int, low: int, high: int, since: int, until: int,
                 held: list[tuple[int, int, np.ndarray]]) -> dict | None:
        """The best alignment of a template within a band and words ``since`` to ``until``, if it covers enough."""
        whole = self.words[template]
        low, high = max(low, since - len(whole)), min(high, until)
        if min(until, high + len(whole)) - max(since, low) < COVERAGE * len(whole):
            return None
        inside = [(a, b, at[(since <= at) & (at + b - a <= until)] - since) for a, b, at in held]
        if not all(((low <= at + since - a) & (at + since - a <= high)).any() for a, _, at in inside):
            return None
        matched, start, end = _align(whole, text[since:until], low - since, high - since, inside)
        if matched < COVERAGE * len(whole):
            return None
        return {"license": self.names[template].split(".")[0].replace("_", "."), "coverage": matched / len(whole),
                "matched": matched, "start": start + since, "end": end + since}


def _overlap(a: tuple[int, int], b: tuple[int, int]) -> bool:
    return a[0] < b[1] and b[0] < a[1]


def _places(text: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where the words of ``part`` follow each other in the text."""
    at = np.flatnonzero(text[:max(0, len(text) - len(part) + 1)] == part[0])
    for k in range(1, len(part)):
        at = at[text[at + k] == part[k]]
    return at


def _align(template: np.ndarray, text: np.ndarray, low: int, high: int,
           held: list[tuple[int, int, np.ndarray]]) -> tuple[int, int, int]:
    """Longest common subsequence of words within a band of diagonals: its length and span in the text.

    Cell ``d`` of a row stands for text position ``row + low + d``. Rows go over the template.
    Template words ``a`` to ``b`` of each ``held`` match only where all of them stand together.
    """
    together = {}
    for a, b, at in held:
        for row in range(a, b):
            together[row] = np.zeros(len(text), bool)
            together[row][at + row - a] = True
    width = high - low + 1
    best = np.zeros(width + 1, np.int64)
    begin = np.full(width + 1, len(text), np.int64)
    finish = np.zeros(width + 1, np.int64)
    for row, word in enumerate(template):
        places = np.arange(row + low, row + low + width)
        inside = (places >= 0) & (places < len(text))
        same = np.zeros(width, bool)
        same[inside] = together[row][places[inside]] if row in together else text[places[inside]] == word
        # From the row above: the same diagonal is a step on both sides, the next one skips a template word.
        score, start, end = best[:-1] + same, begin[:-1].copy(), finish[:-1].copy()
        start[same] = np.minimum(start[same], places[same])
        end[same] = places[same] + 1
        skip = best[1:] > score
        score, start, end = (np.where(skip, up[1:], own) for up, own in ((best, score), (begin, start), (finish, end)))
        # Skipping text words carries the best cell to the right.
        lead = np.maximum.accumulate(score)
        source = np.maximum.accumulate(np.where(score == lead, np.arange(width), 0))
        best[:-1], begin[:-1], finish[:-1] = lead, start[source], end[source]
    # Of several equal matches the middle one, so that searching on both sides of it halves the text.
    equal = np.flatnonzero(best[:-1] == best[:-1].max())
    at = int(equal[len(equal) // 2])
    return int(best[at]), int(begin[at]), int(finish[at])


def with_licenses(docs: DataFrame, known: Mapping[str, str] | None = None, *, text: str = "text",
                  column: str = "licenses") -> DataFrame:
    """``docs`` with ``column``: the licenses found, how much of each template, and its span in words.

    ``known`` maps license names to template texts (see ``templates``). Words are runs of letters
    and digits in any case; those between ``{{`` and ``}}`` must stand together. Templates of fewer than three words find nothing. Null and empty texts
    hold no license. A column already named ``column`` is replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates() if known is None else known))

    @F.arrow_udf(MATCH)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([m for part in hashing.slices(texts) for m in index.value.find(part)], _MATCH)

    return docs.withColumn(column, find(F.col(text)))

"""Operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripmart.llm import archives, bpe, licenses, packing, pii, quality, queries, quotations, toxicity
from tripmart.llm.contamination import with_overlap
from tripmart.llm.repeats import without_repeats
from tripmart.llm.similar import Overlap, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few distinct words: copies, near copies, shared passages and odd characters."""
    rnd = random.Random(3)
    made = [None, "", " \n ", "One", "ONE", "a😀b é\x0bc"]
    for _ in range(40):
        base = [rnd.choice(["a", "B", "c", "dé", "e", "f#", "g", "hi", "j\n", "\nk"]) for _ in range(rnd.randint(0, 90))]
        for _ in range(6):
            own = list(base)
            for _ in range(rnd.randint(0, 2)):
                if own:
                    own[rnd.randrange(len(own))] = rnd.choice(["x", "y", "z"])
            made.append(" ".join(own))
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).cache()


def _groups(texts, size, percent):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, texts, monkeypatch, size, percent):
    monkeypatch.setattr(packing, "BUCKET_BYTES", 9_000)
    monkeypatch.setattr(packing, "CHUNK_BYTES", 5_000)
    monkeypatch.setattr("tripmart.llm.similar._CELL", 400)
    found = similar_groups(docs, words=size, percent=percent).collect()
    assert {(r.doc_id, r.n_grams, r.group_id) for r in found} == _groups(texts, size, percent)
    assert Counter(r.group_id for r in found if r.first) == Counter({r.group_id for r in found})


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_enumerated_subsets_mean_similarity(percent):
    overlap = Overlap(percent)
    for n in range(1, overlap.boundary + 1):
        for m in overlap.partners(n):
            assert all((100 * common >= percent * (n + m - common)) == (common >= overlap.least(n, m))
                       for common in range(min(n, m) + 1))


def test_repeated_passages(docs, texts, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_BYTES", 9_000)
    monkeypatch.setattr(packing, "CHUNK_BYTES", 5_000)
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for k, own in enumerate(words):
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    found = {r.doc_id: (r.kept.n_words, r.kept.n_removed, r.kept.text) for r in without_repeats(docs).collect()}
    assert found == expected and any(gone for _, gone, _ in expected.values())


def test_contamination_in_one_and_many_blocks(docs, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(f"i{k}", " ".join(split(texts[k])[5:5 + k % 17])) for k in range(10, 80, 3)] + [("none", None)]
    frame = docs.sparkSession.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        words = split(text)
        for i in range(max(0, len(words) - 10) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(name)
    expected = {}
    for k, text in enumerate(texts):
        words, hit, named = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named |= names
        expected[k] = (len(words), len(hit), sorted(named))
    for block in (10**6, 400):
        found = with_overlap(docs, frame, block_chars=block).collect()
        assert {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap.items) for r in found} == expected


def test_text_measures(docs, texts):
    def measure(text):
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""),
                len(lines) - len(set(lines)), len(again))

    found = docs.select("doc_id", quality.text_measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in found} == {k: measure(t) for k, t in enumerate(texts)}


def test_boilerplate_lines_go_and_copies_do_not_count(spark):
    banner = "Subscribe  to our newsletter"
    rows = [(i, f"own text number {'x' * (i + 1)}\n{banner}", "a") for i in range(30)]
    rows += [(100 + i, "the same article again and again", "a") for i in range(30)] + [(200, banner.upper(), "a"), (201, banner, "b")]
    rated = quality.with_line_quality(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    kept = {r.doc_id: r.quality.kept for r in rated}
    assert not kept.pop(200) and all(kept.values())
    texts = {r.doc_id: r.quality.text for r in rated}
    assert (texts[3], texts[100], texts[200], texts[201]) == ("own text number xxxx", "the same article again and again", "", banner)
    lines = next(r.quality.boilerplate for r in rated if r.doc_id == 3)
    left = spark.createDataFrame([(rows[3][1], lines)], "text string, lines array<long>")
    assert left.select(quality.without_lines(F.col("text"), F.col("lines"))).first()[0] == "own text number xxxx"


def test_lines_of_many_texts_are_boilerplate_on_a_large_host(spark):
    """A made-up host of 30,000 texts, 1,200 of which (4 %) share a banner; 600 share another line."""
    own = F.concat(F.lit("own text number "), F.col("id"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
    line = F.when(F.col("id") < 1200, "subscribe to our newsletter now and here").when(F.col("id") < 1800, "see also the other pages of ours")
    docs = spark.range(30_000).select("id", F.concat_ws("\n", own, line).alias("text"), F.lit("a").alias("source"))
    rated = quality.with_line_quality(docs)
    assert rated.where("quality.boilerplate_words > 0").agg(F.count("*"), F.max("id")).first() == (1200, 1199)
    assert rated.where("not quality.kept").count() == 1200


def _pii(text):
    """Base spans as plain regular expressions find them."""
    def luhn(digits):
        each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in each) % 10 == 0

    def spans(kind, pattern, valid=lambda m: True):
        return [(kind, *m.span()) for m in re.finditer(pattern, text or "") if valid(m[0])]

    digits = lambda m: re.sub("[^0-9]", "", m)
    return (spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
            + spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split(".")))
            + spans("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
            + spans("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))


def test_personal_data_patterns(spark):
    """Random strings of the characters that matter, made up for the test, beside hand-made cases."""
    rnd = random.Random(5)
    parts = ["1", "2", "4", "0", " ", "-", ".", "+", "@", "a", "b_", "é", "😀", "(", ")", "1111", "16.7", "\n"]
    made = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 120))) for _ in range(1500)]
    made += [None, "", "a@b.cd_x@y.z a@b", "4111 1111 1111 1111 4111-1111-1111-1111", "1.2.3.4.5.6.7.8 256.1.1.1"]
    frame = spark.createDataFrame(list(enumerate(made)), "k int, text string")
    found = frame.select("k", pii.pattern_spans(F.col("text")).alias("spans")).collect()
    assert {r.k: [tuple(s) for s in r.spans] for r in found} == {k: _pii(t) for k, t in enumerate(made)}


def test_weak_labels_add_likely_spans_and_redaction_covers_them(spark):
    """Made-up people and numbers."""
    rows = [f"Call me at 020 555-{1000 + i} now, signed Maria Lopez{'x' * (i % 5)}" for i in range(60)]
    rows += [f"The Quick Brown fox {i} sat 12 345 678" for i in range(300)]
    docs = spark.createDataFrame([(r,) for r in rows], "text string")
    found = pii.with_pii(docs, pii.train(docs))
    hidden = [r[0] for r in found.select(pii.redacted(F.col("text"), F.concat("pii.base", "pii.added"))).collect()]
    assert all(h.startswith("Call me at <PHONE> now, signed <NAME>") for h in hidden[:60])
    assert hidden[60:] == rows[60:]


def test_tokens_equal_the_reference_encoder_and_decode_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    odd = ["".join(chr(rnd.choice([rnd.randrange(32, 0x250), 0x2003, 0x4E00, 0x1F600, 10, 32])) for _ in range(60)) for _ in range(300)]
    every = [*texts, *odd, "<|endoftext|> isn't   special\n\n", "a" * 5_000]
    frame = spark.createDataFrame(list(enumerate(every)), "k int, text string")
    found = bpe.with_decoded(bpe.with_tokens(frame, path), path).collect()
    assert len(found) == len(every)
    for r in found:
        assert np.frombuffer(r.tokens, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", None, "", "same", "same", "same"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", h) for i, h in enumerate(html)] + [(3, None, "other")],
                                  "page_id int, url string, html string")
    archives.write_archives(pages, str(tmp_path / "warc"), captures_per_file=2)
    records = archives.read_archives(spark, str(tmp_path / "warc"))
    found = [(int(archives_id(r.capture)), r.response.record_type, archives_id(r.response.refers_to), r.response.payload_bytes,
              r.response.payload_digest) for r in archives.captures(records).collect()]
    rows = [(0, "response", None), (1, "revisit", "2"), (2, "response", None), (3, "revisit", "5"), (4, "revisit", "5"),
            (5, "response", None), (3, "response", None)]
    bodies = [(h or "").encode() for h in [*html, "other"]]
    assert sorted(found, key=str) == sorted(
        ((*row, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for row, b in zip(rows, bodies)), key=str)
    whole = records.where("record_type = 'response'").select("payload").collect()
    assert Counter(bytes(r.payload) for r in whole) == Counter([bodies[0], b"", b"same", b"other"])


def archives_id(record_id):
    return record_id and re.match("<urn:capture:([^:]*):", record_id)[1]


def test_conversations_follow_quotations(spark):
    """A made-up exchange with a wrapped quotation, a deeper one and an unknown one."""
    rows = [(1, 1, "Hello there\nfriend\n\nBye"), (2, 2, "On Monday Ann wrote:\n> Hello   there friend\nI agree"),
            (3, 3, "yes\n>> Hello there\n>> friend\n> I agree"), (4, 4, "> never said\nown"), (5, 5, "> yes\nlast"),
            (6, 6, "Hello there friend")]
    found = quotations.conversations(spark.createDataFrame(rows, "message_id int, sent int, body string")).collect()
    assert {r.message_id: (r.parent_id, r.thread_id, r.depth, r.text) for r in found} == {
        1: (None, 1, 0, "Hello there\nfriend\n\nBye"), 2: (1, 1, 1, "I agree"), 3: (2, 1, 2, "yes"), 4: (None, 4, 0, "own"),
        5: (3, 1, 3, "last"), 6: (None, 6, 0, "Hello there friend")}


def test_copied_words_are_told_apart_by_what_they_answer(spark):
    """Two made-up exchanges with the same reply in both, a quoted sentence, marks without words, and odd rows."""
    rows = [(1, 1, "Where is the red car?"), (2, 2, "Where is the blue boat?"), (3, 3, "> Where is the red car?\nNo idea"),
            (4, 4, "> Where is the blue boat?\nNo idea"), (5, 5, "> No idea\n>> Where is the red car?\nAsk him"),
            (6, 6, "> No idea\nonly the copied words"), (7, 7, "It rains a lot here. The sun is out now. Good."),
            (8, 8, "> The sun is\n> out now.\nyes"), (9, 9, "***"), (10, 10, "> ---\nmarks"), (11, 11, None), (11, 11, ""),
            (None, 12, "> No idea"), (13, None, "> It rains a lot here."), (14, 14, "> " + "long words " * 20_000)]
    docs = spark.createDataFrame(rows, "message_id int, sent int, body string").withColumn("key", F.lit(1)).withColumn("level", F.lit(0))
    found = quotations.conversations(docs).collect()
    parents = {r.message_id: r.parent_id for r in found if r.parent_id}
    assert parents == {3: 1, 4: 2, 5: 3, 6: 4, 8: 7} and len(found) == len(rows)
    assert {r.thread_id for r in found if r.message_id in (1, 3, 5)} == {1} and all((r.key, r.level) == (1, 0) for r in found)


def _parent(message, others):
    """The parent by trying every earlier message: quotation, what it answers, time."""
    def answers(text, level):
        return [re.sub(r"\W+", " ", line[level:]).strip().lower() for line in text.split("\n") if re.match(r"^>*", line)[0] == ">" * level]

    own, deeper = answers(message[2], 1), answers(message[2], 2)
    found = [(bool(set(deeper) & set(answers(o[2], 1))), o[1], o[0]) for o in others if o[1] < message[1] and set(own) & set(answers(o[2], 0))]
    return max(found)[2] if found else None


def test_parents_equal_a_search_of_all_messages(spark):
    """Made-up one-line messages of few words, so that most are copied; each quotes one earlier message as it stands."""
    rnd, rows = random.Random(6), []
    for i in range(400):
        body = rnd.choice("abcdefgh") + rnd.choice("xyz")
        if i and rnd.random() < 0.8:
            quoted = rnd.choice(rows[-60:])[2].split("\n")
            body += "".join(f"\n>{line}" for line in quoted if not line.startswith(">>"))
        rows.append((i, i, body))
    found = quotations.conversations(spark.createDataFrame(rows, "message_id int, sent int, body string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {r[0]: _parent(r, rows) for r in rows}


def test_licenses_are_found_with_edits(spark):
    known = licenses.templates()
    grant = known["MIT.text"].split()
    edited = " ".join(["intro", *grant[:20], "really", *grant[20:40], *grant[43:], "outro"])
    rows = [(edited,), ("Foo. licensed under CC BY-NC 4.0. bar",), ("This general license of work is public",), (None,)]
    found = [r.licenses for r in licenses.with_licenses(spark.createDataFrame(rows, "text string")).collect()]
    assert [[m.license for m in f] for f in found] == [["MIT"], ["CC-BY-NC-4.0"], [], []]
    assert 0.9 < found[0][0].coverage < 1 and (found[1][0].start, found[1][0].end) == (1, 8)


GPL = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
       "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


def _licenses(*texts):
    """The licenses of every text, in order of position."""
    index = licenses.TemplateIndex(licenses.templates())
    return [[m["license"] for m in found] for found in index.find(pa.array(texts, pa.string()))]


def test_licenses_are_told_from_their_neighbours():
    """Notices that differ from a neighbour's in one or two words."""
    assert "GPL-3.0" not in sum(_licenses(
        "This work is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        GPL.format("General", 2), GPL.format("Lesser General", 3)), [])
    assert not {"CC-BY-4.0", "CC-BY-SA-4.0"} & set(sum(_licenses("Licensed under CC BY-ND 4.0.", "Licensed under CC BY 3.0."), []))
    assert _licenses(GPL.format("General", 3), "Licensed under CC BY 4.0.") == [["GPL-3.0"], ["CC-BY-4.0"]]


def test_every_template_finds_its_own_license():
    known = {name: re.sub(r"\{\{|\}\}", "", text) for name, text in licenses.templates().items()}
    found = _licenses(*known.values())
    assert {n: f for n, f in zip(known, found) if f != [n.split(".")[0].replace("_", ".")]} == {}
    assert {"MPL-2.0", "EPL-2.0", "AGPL-3.0", "Unlicense", "CC0-1.0", "Zlib", "GPL-2.0", "LGPL-2.1"} <= set(sum(found, []))


def test_adjacent_notices_are_all_found():
    """A made-up list of notices that follow each other closely."""
    names = ["CC BY-SA 4.0", "CC BY 4.0", "CC BY 4.0", "CC BY-NC 4.0"] * 50
    assert _licenses("Released under the MIT License. Released under the MIT License.",
                     "Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0.",
                     "Licensed under CC BY 4.0. Released under the MIT License. " * 20,
                     "Licensed under the MIT License or Apache License 2.0.",
                     " ".join(f"Licensed under {n}." for n in names)) == [
        ["MIT", "MIT"], ["CC-BY-SA-4.0", "CC-BY-4.0"], ["CC-BY-4.0", "MIT"] * 20, ["MIT", "Apache-2.0"],
        [n.replace("CC BY", "CC-BY").replace(" 4", "-4") for n in names]]


def test_toxicity_on_texts_kept_out_of_training(spark):
    """Made-up insults in two languages mark the toxic texts."""
    rnd = random.Random(9)
    rows = []
    for i in range(900):
        lang = rnd.choice(["en", "de"])
        words = [f"{lang}{rnd.randrange(300)}" for _ in range(rnd.randint(5, 60))]
        if i % 4 == 0:
            words.insert(rnd.randrange(len(words)), rnd.choice({"en": ["slurry", "bleep"], "de": ["mistig"]}[lang]).upper())
        rows.append((i, " ".join(words), lang, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    model = toxicity.train(docs.where("doc_id < 600"))
    found = toxicity.with_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity.score >= 0.5) == r.toxic for r in found]) > 0.97
    assert np.mean([r.toxicity.toxic == r.toxic for r in found]) > 0.97 and all(0 <= r.toxicity.score <= 1 for r in found)


def test_boilerplate_rejects_long_documents(spark, tmp_path):
    """A made-up host whose pages of 60 own words repeat the same 80 words of terms, and two pages with little of their own."""
    rnd = random.Random(8)
    own = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=7)) for _ in range(n))
    terms = "\n".join(own(20) for _ in range(4))
    texts = [f"{own(90)}\n{terms}" for _ in range(30)] + [f"{terms}\n{own(70)}", f"{terms}\n{own(90)}", own(60), own(40)]
    rows = [(i, "a", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.text_quality(spark, str(tmp_path)).collect()}
    assert sorted(i for i, r in found.items() if not r.kept) == [30, 33]
    assert not found[30].base_failed and found[33].base_failed and found[30].n_words == 150
    for i, t in enumerate(texts):
        kept = "\n".join(line for line in t.split("\n") if line not in terms.split("\n"))
        assert found[i].left_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_recall_of_planted_personal_data(spark):
    """Made-up keys, local numbers and people in prose, some without the words that announce them; lookalikes stay."""
    rnd = random.Random(12)
    word = lambda: "".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8)))
    prose = lambda: " ".join(word() for _ in range(rnd.randint(3, 12)))
    rows, planted = [], {}
    for i in range(600):
        kind, span = rnd.choice([
            ("secret", "".join(rnd.choices("0123456789abcdef", k=40))), ("phone", f"020 555-{rnd.randint(1000, 9999)}"),
            ("name", f"{rnd.choice(pii.FIRST_NAMES)} {word().title()}ab"), ("", f"Big {word().title()}"), ("", f"{rnd.randint(10, 99)} {rnd.randint(100, 999)}")])
        cue = {"secret": "token = ", "phone": "call ", "name": "signed "}.get(kind, "") if rnd.random() < 0.8 else ""
        before = f"{prose()} {cue}"
        rows.append((i, f"{before}{span} {prose()}"))
        if kind:
            planted[i] = (kind, len(before), len(before) + len(span))
    docs = spark.createDataFrame(rows, "k int, text string")
    found = {(r.k, *s) for r in pii.with_pii(docs, pii.train(docs)).collect() for s in r.pii.added}
    right = found & {(k, *s) for k, s in planted.items()}
    assert len(right) > 0.9 * len(planted) and len(right) > 0.97 * len(found)


def test_positions_in_a_text_with_thousands_of_matches(spark):
    text = " ".join(f"é{'x' * (i % 7)} u{i}@example.com" for i in range(3_000))
    spans = spark.createDataFrame([(text,)], "text string").select(pii.pattern_spans(F.col("text")).alias("s"), "text")
    row = spans.select("s", pii.redacted(F.col("text"), F.col("s")).alias("hidden")).first()
    assert [tuple(s) for s in row.s] == _pii(text) and row.hidden == re.sub(r"u[0-9]+@example\.com", "<EMAIL>", text)

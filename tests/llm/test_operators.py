"""Operators on small made-up rows, compared with plain single-machine versions."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtlog.llm import language, lines, packing, pieces, quality, records, simhash, spans, urls, vectors
from courtlog.llm.components import connected_components
from courtlog.llm.queries import BYTE_BPE, PIECE_BPE, URL_RULES, tokenizer_file
from tests.llm import plain

WORDS = "the a of River stone light under seven Maps ÉTÉ straße 日本 | ### !! x1 42 end. so, yes! no? 😀".split()


def made_up_texts(n: int = 120, seed: int = 5) -> dict[int, str | None]:
    """Random texts with shared lines, copies, near copies, and odd ones."""
    pick = random.Random(seed)
    text = lambda k: " ".join(pick.choice(WORDS) for _ in range(k))
    shared = [text(12) for _ in range(4)] + ["\t " + text(14).upper() + "\x0b"]
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n\t\n", 3: "word", 4: "a b", 5: "\n\n\n", 6: text(6000)}
    for i in range(7, n):
        own = [pick.choice(shared) if pick.random() < 0.4 else text(pick.randint(0, 40)) for _ in range(pick.randint(1, 6))]
        docs[i] = "\n".join(own)
        if i % 9 == 0:
            docs[i] = docs[i - 1]
        if i % 10 == 0:
            docs[i] = docs[i - 1].replace("stone", "rock", 1)
    return docs


@pytest.fixture
def texts():
    return made_up_texts()


@pytest.fixture
def docs(spark, texts):
    rows = [(i, t, "clash", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, line string").repartition(5)


@pytest.fixture
def no_docs(docs):
    return docs.where("false")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_quality_counts(docs, texts, no_docs):
    got = by_id(quality.judge_documents(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: plain.quality(t) for i, t in texts.items()}
    assert quality.judge_documents(no_docs).count() == 0


def test_quality_removes_faulty_lines_and_keeps_clean_documents():
    pick = random.Random(1)
    prose = "\n".join(" ".join(pick.sample("crew day ship wrote down number went home late and the sea".split(), 9)) + "." for _ in range(9))
    rules = quality.LineRules()
    assert quality.judge(prose, rules)[6:] == (True, 0, prose)
    menu = "Home | News | Sport | Weather | About"
    assert quality.judge(f"{menu}\n{prose}", rules)[6:] == (True, 1, prose)
    noise = "\n".join(line.replace(" ", "### ") for line in prose.split("\n"))
    assert quality.judge(noise, rules)[6] is False


def test_line_dedup(spark, docs, texts, scratch, no_docs):
    found = lines.dropped_lines(docs, scratch).withColumnRenamed("doc_id", "found")
    own = lines.split_lines(F.col("text"))
    kept = docs.join(found, F.col("doc_id") == F.col("found"), "left").select(
        "doc_id", F.size(own).alias("n"), lines.n_dropped(F.col("dropped")).alias("gone"),
        F.sha2(F.array_join(lines.without_lines(own, F.col("dropped")), "\n"), 256).alias("rest"),
    )
    want = plain.lines(texts)
    assert sum(gone for _, gone, _ in want.values()) > 20
    assert by_id(kept, "n", "gone", "rest") == want
    assert lines.drop_lines(no_docs, scratch).count() == 0
    long = "\n".join(f"line {i % 150} of a long text that goes on for quite some words" for i in range(300))
    many = spark.createDataFrame([(i, long) for i in range(6)], "doc_id long, text string")
    assert {r.doc_id for r in lines.drop_lines(many, scratch).where("text <> ''").collect()} == {5}


def test_simhash_finds_every_pair(docs, texts, scratch, no_docs):
    marks = {i: plain.fingerprint(t) for i, t in texts.items()}
    links = [(i, j) for i in marks for j in marks if i < j and (marks[i] ^ marks[j]).bit_count() <= 3]
    root = plain.components(list(marks), links)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs, scratch).collect()}
    assert got == {i: (marks[i], root[i]) for i in marks}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs, scratch).collect()} == set(root.values())
    assert simhash.near_duplicates(no_docs, scratch).count() == 0


def test_golay_keys_meet_for_up_to_three_bits():
    pick = np.random.default_rng(1)
    one = pick.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in pick.choice(64, k % 4, replace=False)) for k in range(3000)], np.uint64)
    keys = []
    for marks, wide in ((one, False), (one ^ flips, True)):
        held = defaultdict(set)
        for key, row in zip(*simhash.golay_keys(marks, wide)):
            held[int(row)].add(int(key))
        keys.append(held)
    assert all(keys[0][i] & keys[1][i] for i in range(3000))


def test_components_of_chains_stars_and_nothing(spark, scratch):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (3, None)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), scratch)
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)}
    assert {r.node: r.component for r in got.collect()} == want and got.count() == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long"), scratch).count() == 0


def test_repeated_passages_stay_once(spark, scratch, no_docs):
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    prose = lambda n: " ".join(word() + ("." if k % 7 == 6 else "") for k in range(n))
    flat = " ".join(word() for _ in range(80))  # no full stop at all
    passage, rows = prose(60), []
    for i in range(12):
        middle = {0: passage, 1: flat}.get(i % 3, prose(60))
        rows.append((i, f"{prose(30)}. {middle}. {prose(30)}."))
    rows += [(20, None), (21, ""), (None, rows[0][1])]
    got = {r.doc_id: r.text for r in spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()}
    core = lambda text: " ".join(text.split()[15:-15])
    assert [i for i in range(12) if core(passage) in got[i]] == [0]
    assert [i for i in range(12) if core(flat) in got[i]] == [1]
    assert all(got[i] == text for i, text in rows if i in (2, 5, 8, 11, 20, 21, None))
    assert spans.remove_repeats(no_docs, scratch).count() == 0


def test_passages_of_51_words_are_found_inside_running_text(spark, scratch):
    pick = random.Random(3)
    prose = lambda n: [("".join(pick.choice("abcdefgh") for _ in range(6))) for _ in range(n)]
    rows = []
    for i in range(200):
        passage = prose(51)
        if i % 2:  # three sentences of 13 words and most of a fourth
            passage[12::13] = [w + "." for w in passage[12::13]]
        for k in (2 * i, 2 * i + 1):
            rows.append((k, " ".join([*prose(20), "end.", *prose(i % 4), *passage, *prose(3 - i % 3), "end.", *prose(20)])))
    got = {r.doc_id: r.text for r in spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()}
    assert all(got[k] == text for k, text in rows if k % 2 == 0)
    assert [k for k, text in rows if k % 2 and len(text.split()) - len(got[k].split()) < 25] == []


def test_packing(docs, texts, scratch, no_docs):
    vocabulary = tokenizer_file(BYTE_BPE).decode()
    ids = [e.ids + [0] for e in Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts.values()], add_special_tokens=False)]
    rows = packing.pack(packing.token_pieces(docs, vocabulary, 256), scratch, 256).collect()
    own, placed = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(own[r.doc_id]) and (r.piece == 0 or r.length == 256)
        own[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        placed[r.sequence_id].append((r.offset, r.length))
    assert [own[i] for i in texts] == ids
    for parts in placed.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(placed) <= math.ceil(sum(map(len, ids)) / 256) + 1
    assert packing.pack(packing.token_pieces(no_docs, vocabulary), scratch).count() == 0


def test_token_records(docs, texts, scratch, no_docs):
    vocabulary = tokenizer_file(BYTE_BPE).decode()
    library, before = Tokenizer.from_str(vocabulary), 0
    got = {r.doc_id: r for r in records.store_and_read(docs, vocabulary, scratch).collect()}
    for i in sorted(texts):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (before, ids)
        before += len(ids)
    damaged = bytearray(records.frame(b"some data"))
    damaged[14] ^= 1
    with pytest.raises(ValueError, match="damaged data"):
        records.unframe(bytes(damaged))


def test_pieces_equal_the_library(docs, texts, no_docs):
    model = tokenizer_file(PIECE_BPE)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.decode_documents(pieces.encode_documents(docs, model), model), "ids", "text")
    want = {i: library.encode(t or "") for i, t in texts.items()}
    assert got == {i: (ids, library.decode(ids)) for i, ids in want.items()}
    codec, pick = pieces.codec(model), random.Random(4)
    for _ in range(300):
        ids = [pick.choice([0, 1, 2, pick.randrange(3, 259), pick.randrange(32000)]) for _ in range(pick.randint(0, 7))]
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)
    assert codec.encode("ab" * 9000).tolist() == library.encode("ab" * 9000)


def test_url_rules_and_aliases(spark, scratch):
    link = '<link rel="canonical" href="%s">'
    refresh = '<meta http-equiv="refresh" content="0; url=%s">'
    rows = [  # address, page, expected rule and verdict
        ("http://A.Example.com/en/1", "", "example.com/en/", "block"),
        ("http://www.example.com/en/1?q=/x", "", "www.example.com/en/", "allow"),
        ("http://shop.net/es/9#top", None, "net/es/", "block"),
        ("http://one.org/a", link % "http://shop.net/es/9", None, "block"),
        ("http://one.org/b", refresh % "/a", None, "block"),
        ("http://other.com/c", link % "http://one.org/b", "com/", "allow"),
        ("http://one.org/d", link % "http://one.org/e", None, "allow"),
        ("no address", link % "x", None, "allow"),
        (None, "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h, _, _) in enumerate(rows)], "page_id long, url string, html string")
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, action string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_pages(pages, rules, scratch).collect()}
    assert got == {i: (rule, verdict) for i, (_, _, rule, verdict) in enumerate(rows)}
    assert urls.judge_pages(pages.where("false"), rules, scratch).count() == 0


def test_near_vectors(spark, scratch):
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.22 * pick.standard_normal(24)).tolist(), int(i % 3)) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, None, 0), (203, [0.0] * 24, 0), (204, [], 1),
             (205, [float("nan")] * 24, 1), (206, [None] + [1.0] * 23, 1), (207, rows[0][1], None), (208, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(r) for r in frame.collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame, scratch).collect()}
    want = plain.vectors(rows)
    assert sum(n for n, _ in want.values()) > 100 and got == want
    assert vectors.near_vectors(frame.where("false"), scratch).count() == 0


def test_language_of_held_out_pages(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labelled = spark.read.parquet(f"{base}/documents.parquet")
    held = labelled.where("doc_id % 5 = 0 and n_chars > 60").select(
        F.col("doc_id").alias("page_id"), F.lit("http://site.example.org/").alias("url"), F.col("text").alias("html"), "lang"
    )
    found = language.identify(held, labelled.where("doc_id % 5 <> 0"), scratch).join(held, "page_id")
    assert found.where("language = lang").count() >= 0.97 * held.count()
    odd = spark.createDataFrame([(1, None, None), (2, "http://a.de/", '<html lang="de">')], "page_id long, url string, html string")
    assert language.identify(odd, labelled, scratch).count() == 2

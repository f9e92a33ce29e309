"""Columns with the operators' own names, very long texts without structure, rules at their limits."""

from __future__ import annotations

import random
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F

from courtlog.llm import language, lines, packing, pieces, quality, records, spans, urls
from courtlog.llm.queries import PIECE_BPE, tokenizer_file
from tests.llm import plain

LINE = "one long line that stands in every one of these documents"


def test_columns_with_names_that_operators_use(spark, scratch):
    names = ["repeats", "n_removed_sentences", "__dropped", "dropped", "__id", "place", "h1"]
    rows = [(i, f"{LINE}\n{i}", *range(len(names))) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    assert lines.drop_lines(docs, scratch).where("doc_id < 5 and text = string(doc_id) and place = 5").count() == 5
    cut = spans.remove_repeats(docs, scratch)
    assert sorted(cut.columns) == sorted(docs.columns) and cut.where("repeats = 0").count() == 6
    own = ["block", "n", "first", "row", "__block", "offset", "sequence_id"]
    placed = packing.pack(spark.createDataFrame([(i, 0, 9, *range(7)) for i in range(6)], ["doc_id", "piece", "length", *own]), scratch, 20)
    assert placed.where("block = 0 and n = 1 and first = 2 and row = 3").agg(F.count_distinct("sequence_id")).first()[0] == 3


@pytest.mark.parametrize("unit", ["<nav ", "<nav>", "<!--", "<html ", "<"])
def test_a_megabyte_of_tags_that_never_end(unit):
    page, start = unit * (1_000_000 // len(unit)), time.monotonic()
    language.page_text(page)
    language._DECLARED.search(page)
    assert time.monotonic() - start < 30


def test_text_of_pages_leaves_out_scripts_and_menus():
    page = "<p>a<nav><b>menu</b></NAV >b<script>if (x<y) '<p>'</script>c<!-- d -->&amp;<nav>open"
    assert language.page_text(page).split() == ["a", "b", "c", "&", "open"]


def test_long_runs_of_spaces_have_the_library_ids():
    model = tokenizer_file(PIECE_BPE)
    library, codec, pick = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.codec(model), random.Random(6)
    for _ in range(300):
        text = "".join(pick.choice([" " * pick.randint(1, 70), "a", "the", "\n", "▁", "É", "日"]) for _ in range(pick.randint(1, 12)))
        assert codec.encode(text).tolist() == library.encode(text)
    assert len(codec.encode(" " * 1_000_000)) == 62_501


def test_boilerplate_counts_words_not_bytes():
    rules = quality.LineRules()
    long = "x" * 300
    assert quality.line_fault(f"{long} all rights reserved".encode(), rules) == "boilerplate"
    assert quality.line_fault(f"{long} $ all rights reserved".encode(), rules) == "boilerplate"
    assert quality.line_fault(("all rights reserved " + "word " * 10).encode(), rules) is None


def test_record_folders_in_object_stores():
    for scheme in ("s3", "s3a", "s3n"):
        store, path = records._opened(f"{scheme}://key:secret@bucket/folder?region=nowhere")  # made-up names
        assert store.type_name == "s3" and path == "bucket/folder"


def test_aliases_equal_a_plain_search(spark, scratch):
    """Random pages that link to each other, against rules tried one by one and a union of links."""
    pick = random.Random(8)
    rules = [("b.org", "/x/", "block"), ("b.org", "/x/ok", "allow"), ("net", "/", "block"), ("a.net", "/", "allow")]
    addresses = [f"http://{h}{p}{i}" for h in ("a.org", "b.org", "c.a.net", "d.net") for p in ("/", "/x/", "/x/ok") for i in range(12)]
    target = {a: pick.choice(addresses) for a in addresses if pick.random() < 0.3}
    html = lambda a: f'<link href="{target[a]}" rel=canonical>' if a in target else "<p>text</p>"
    pages = spark.createDataFrame([(i, a, html(a)) for i, a in enumerate(addresses)], "page_id long, url string, html string")

    def rule(address: str) -> tuple[str | None, str | None]:
        host, path = address[7:].split("/", 1)
        fits = [(len(h + p), h + p, act) for h, p, act in rules if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        return max(fits)[1:] if fits else (None, None)

    root = plain.components(list(range(len(addresses))), [(addresses.index(a), addresses.index(b)) for a, b in target.items()])
    bad = {root[i] for i, a in enumerate(addresses) if rule(a)[1] == "block" and list(root.values()).count(root[i]) > 1}
    want = {i: (rule(a)[0], rule(a)[1] or ("block" if root[i] in bad else "allow")) for i, a in enumerate(addresses)}
    found = urls.judge_pages(pages, spark.createDataFrame(rules, "rule_host string, rule_path string, action string"), scratch)
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == want
    assert {v for r, v in want.values() if r is None} == {"allow", "block"}

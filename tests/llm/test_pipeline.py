"""The whole pipeline over a few documents that the test makes up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from courtlog.llm import packing
from courtlog.llm.queries import BYTE_BPE, tokenizer_file


def test_sequences_hold_the_ids_of_all_documents_kept(spark, tmp_path):
    pick = random.Random(9)
    words = ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n)) + "."
    good = {i: "\n".join(prose(40) for _ in range(pick.randint(1, 5))) for i in range(30)}
    good[7] = prose(6000)
    shared = prose(15)
    rows = [(i, f"{shared}\n{text}" if i in (1, 2, 3, 4, 5) else text) for i, text in good.items()]
    rows += [(100, good[3]), (101, good[7]), (102, None), (103, ""), (104, "too short"), (105, "| # " * 50)]
    good[5] = f"{shared}\n{good[5]}"  # the last one keeps the line that all share
    frame = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    library = Tokenizer.from_str(tokenizer_file(BYTE_BPE).decode())
    want = {i: library.encode(text, add_special_tokens=False).ids + [0] for i, text in good.items()}

    held = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    found, total = defaultdict(list), 0
    for r in packed.orderBy("doc_id", "start").collect():
        found[r.doc_id] += held[r.sequence_id][r.offset : r.offset + r.length]
        total += r.length
    assert found == want
    assert total == sum(map(len, held.values())) and max(map(len, held.values())) <= 2048

"""Byte-level BPE ids, equal to those of the ``tokenizers`` library for the same file.

The vocabulary of a ``tokenizers`` JSON file is read into a ``tiktoken`` encoder, which
gives the same ids several times faster. A batch of texts is cut before every space that
opens a word, where no token can cross, and each distinct piece is encoded once. Special
tokens in a text become their own id.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from courtlog.llm.batches import gather

#: Texts encoded together; more share more words, fewer take less memory.
ROWS = 1024

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder for the content of a ``tokenizers`` JSON file; kept by each worker."""
    model = json.loads(vocabulary)
    kind = model["pre_tokenizer"] or {}
    if model["model"]["type"] != "BPE" or model["normalizer"] or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space"):
        raise ValueError("only plain byte-level BPE files are supported")
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: str) -> np.ndarray:
    """Length of each id's token in bytes."""
    own = encoder(vocabulary)
    lengths = np.zeros(own.n_vocab, np.int64)
    for token in own.token_byte_values():
        lengths[own.encode_single_token(token)] = len(token)
    for token in own.special_tokens_set:
        lengths[own.encode_single_token(token)] = len(token.encode())
    return lengths


def encode(vocabulary: str, text: str | None) -> np.ndarray:
    """Ids of a whole text as unsigned 32-bit integers; null counts as empty."""
    return encoder(vocabulary).encode_to_numpy(text or "", allowed_special="all")


#: Bytes that may follow a space which opens a word: no white space, nor the first byte of any.
_OPENS = np.ones(256, bool)
_OPENS[[*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def encode_batch(vocabulary: str, texts: list[str | None]) -> list[np.ndarray]:
    """As :func:`encode` for many texts; words that they share are encoded once."""
    raws = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = b"".join(raws)
    if not raw:
        return [np.zeros(0, np.uint32) for _ in texts]
    data, ends = np.frombuffer(raw, np.uint8), np.cumsum([len(r) for r in raws])
    begins = np.unique(np.append(0, ends[ends < len(raw)]))
    head = np.zeros(len(raw), bool)
    head[:-1] = (data[:-1] == 32) & _OPENS[data[1:]]
    head[begins[1:] - 1] = False  # a space that ends a text opens nothing
    head[begins] = True
    heads = np.flatnonzero(head)
    bounds = np.append(heads, len(raw))
    opening = np.zeros(len(raw), bool)
    opening[begins] = True
    opening = opening[heads]

    pieces = pa.StringArray.from_buffers(len(heads), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw))
    coded = pieces.filter(pa.array(~opening)).dictionary_encode()
    distinct = coded.dictionary
    stops = np.cumsum(pc.binary_length(distinct).to_numpy())
    joined = distinct.buffers()[2].to_pybytes()[: stops[-1]].decode() if len(stops) else ""
    ids = encode(vocabulary, joined)
    after = np.searchsorted(np.cumsum(_token_bytes(vocabulary)[ids]), stops) + 1
    counts = np.diff(after, prepend=0)
    firsts = [encode(vocabulary, t) for t in pieces.filter(pa.array(opening)).to_pylist()]
    sizes = np.array([len(f) for f in firsts])

    start, count = np.zeros(len(heads), np.int64), np.zeros(len(heads), np.int64)
    which = coded.indices.to_numpy()
    start[~opening], count[~opening] = (after - counts)[which], counts[which]
    start[opening], count[opening] = len(ids) + np.cumsum(sizes) - sizes, sizes
    flat = gather(np.concatenate([ids, *firsts]), start, count)
    cuts = np.append(0, np.cumsum(count))[np.searchsorted(bounds, ends)]
    return [flat[a:b] for a, b in zip(np.append(0, cuts), cuts)]

"""Plain single-machine versions of the operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines, repeated words, and the base verdict."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed


def lines(docs: dict[int, str | None], min_chars: int = 40, min_docs: int = 5) -> dict[int, tuple]:
    """Lines, dropped lines and digest of the rest for every document."""
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(UPPER)
    split = {i: (t or "").split("\n") for i, t in docs.items()}
    holders = defaultdict(set)
    for i, own in split.items():
        for line in own:
            holders[key(line)].add(i)
    drop = lambda i, line: len(k := key(line)) >= min_chars and len(holders[k]) >= min_docs and i != max(holders[k])
    kept = {i: [x for x in own if not drop(i, x)] for i, own in split.items()}
    return {i: (len(split[i]), len(split[i]) - len(own), sha("\n".join(own))) for i, own in kept.items()}


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each one reaches."""
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def vectors(rows: list[tuple], least: float = 0.93) -> dict[int, tuple]:
    """Number of links and component of every ``(id, vector, label)``."""
    good = {}
    for i, vector, label in rows:
        if vector and label is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            v = np.array(vector, np.float64)
            good[i] = (label, v / np.linalg.norm(v))
    links = [
        (i, j)
        for i in good
        for j in good
        if i < j and good[i][0] == good[j][0] and len(good[i][1]) == len(good[j][1]) and good[i][1] @ good[j][1] >= least
    ]
    many = Counter(x for pair in links for x in pair)
    root = components([r[0] for r in rows], links)
    return {r[0]: (many[r[0]], root[r[0]]) for r in rows}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())

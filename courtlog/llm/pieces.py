"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Texts are cut into words where no merge can cross, and each distinct word of a batch is
encoded once. All of them lie in one flat array of symbols. In every round the pair of
lowest rank is found per word, the leftmost such pair of every word is merged at once, and
the array is compacted; words without a pair left are done. A pair that can only give rise
to later pairs is merged at all its places in a word in the same round, which is the same
result and keeps very long words fast.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from courtlog.llm.batches import gather, per_slice

SPACE = "▁"

#: Documents encoded together; more share more words, fewer take less memory.
ROWS = 1024

_NONE = np.iinfo(np.int32).max
_CHARS = 0x110000
_SLOT_BITS = 21


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file.

    Supports BPE models with byte fallback, identity normalisation and a space put before
    the text. Others raise ``ValueError``.
    """

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        ids = range(self.size)
        plain = {library.id_to_piece(i): i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(library.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces")
        self._symbols = np.arange(_CHARS, dtype=np.int32) + self.size  # a character that is no piece stands for itself
        for piece, i in plain.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._index_pairs(plain, {p: library.get_score(i) for p, i in plain.items()})
        joined = "".join(p for p in plain if len(p) > 1).encode()
        self._alone = np.zeros(256, bool)  # ASCII characters that no longer piece holds
        self._alone[[c for c in range(128) if c != 32 and c not in joined]] = True
        texts = [self._surface(library, i) for i in ids]
        self._texts = np.frombuffer(b"".join(texts), np.uint8)
        self._lengths = np.array([len(t) for t in texts], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._is_byte = np.array([library.is_byte(i) for i in ids])
        self._special = np.array([library.is_control(i) or library.is_unknown(i) for i in ids]) | self._is_byte
        self._spaces = max((len(p) for p in plain if not p.strip(SPACE)), default=1)
        long = " " * (3 * self._spaces)
        for probe in ("  Ab▁cé ﬁＡ\n\t1 234  ", " x　́y", "", f"{long}a {long} b{long}"):
            ids = self.encode(probe)
            if ids.tolist() != library.encode(probe) or self.decode(ids) != library.decode(ids.tolist()):
                raise ValueError("only BPE models with identity normalisation and a leading space are supported")

    @staticmethod
    def _surface(library: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        if library.is_byte(i):
            return bytes([int(library.id_to_piece(i)[3:5], 16)])
        if library.is_unknown(i):
            return " ⁇ ".encode()
        return b"" if library.is_control(i) else library.id_to_piece(i).replace(SPACE, " ").encode()

    def _index_pairs(self, plain: dict[str, int], scores: dict[str, float]) -> None:
        """All pairs of symbols that make a piece, with their rank and whether they may merge everywhere."""
        symbol = lambda text: plain.get(text, self.size + ord(text) if len(text) == 1 else None)
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = []
        for piece, made in plain.items():
            for at in range(1, len(piece)):
                left, right = symbol(piece[:at]), symbol(piece[at:])
                if left is not None and right is not None:
                    rows.append((left * (self.size + _CHARS) + right, ranks[scores[piece]], made, left, right))
        keys, rank, made, left, right = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        soonest = np.full(self.size + _CHARS, _NONE)  # lowest rank of a pair that holds a symbol
        np.minimum.at(soonest, left, rank)
        np.minimum.at(soonest, right, rank)
        makers = {r: set() for r in rank.tolist()}
        for r, m in zip(rank.tolist(), made.tolist()):
            makers[r].add(m)
        single = np.array([len(makers[r]) == 1 for r in rank.tolist()], bool)
        self._ranks = np.append(rank, _NONE).astype(np.int32)
        self._made = np.append(made, -1).astype(np.int32)
        self._everywhere = np.append(single & (soonest[made] > rank), False)
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int64)  # open addressing: key, and its row
        self._rows = np.full(1 << _SLOT_BITS, len(keys), np.int32)
        waiting = np.arange(len(keys))
        slot = _slot(keys)
        while len(waiting):
            free = self._slots[slot] < 0
            taken, first = np.unique(slot[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self._slots[taken], self._rows[taken] = keys[waiting[placed]], waiting[placed]
            rest = np.ones(len(waiting), bool)
            rest[placed] = False
            waiting, slot = waiting[rest], slot[rest]
            slot = np.where(self._slots[slot] < 0, slot, (slot + 1) % len(self._slots))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the index; the last row stands for none."""
        keys = left.astype(np.int64) * (self.size + _CHARS) + right
        slot = _slot(keys)
        held = self._slots[slot]
        found = self._rows[slot]
        missed = np.flatnonzero((held != keys) & (held >= 0))
        found[held < 0] = len(self._made) - 1
        while len(missed):
            slot[missed] = (slot[missed] + 1) % len(self._slots)
            held = self._slots[slot[missed]]
            found[missed] = np.where(held < 0, len(self._made) - 1, self._rows[slot[missed]])
            missed = missed[(held != keys[missed]) & (held >= 0)]
        return found

    def _merge(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        raw = words.buffers()[2].to_pybytes()[ends[0] : ends[-1]] if len(words) else b""
        points = np.frombuffer(raw.decode().replace(" ", SPACE).encode("utf-32-le"), "<u4")
        symbols = self._symbols[points]
        chars = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)))[ends - ends[0]]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(chars))
        none = np.int32(len(self._made) - 1)
        pair = np.append(self._pairs(symbols[:-1], symbols[1:]), none)
        pair[:-1][word[1:] != word[:-1]] = none
        done_words, done_symbols = [], []
        while len(symbols):
            heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            rank = self._ranks[pair]
            least = np.minimum.reduceat(rank, heads)
            sizes = np.diff(np.append(heads, len(word)))
            over = np.repeat(least == _NONE, sizes)
            done_words.append(word[over])
            done_symbols.append(symbols[over])
            going = ~over
            at = rank == np.repeat(least, sizes)
            symbols, word, pair, at = symbols[going], word[going], pair[going], np.flatnonzero(at[going])
            if not len(at):
                break
            first = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            apart = first | np.concatenate(([True], at[1:] != at[:-1] + 1))
            place = np.arange(len(at))
            odd = (place - np.maximum.accumulate(np.where(apart, place, 0))) % 2 == 1
            at = at[first | self._everywhere[pair[at]] & ~odd]
            symbols[at] = self._made[pair[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            now = (np.cumsum(stay) - 1)[at]
            pair[at] = pair[at + 1]  # a word's last symbol keeps having no pair
            symbols, word, pair = symbols[stay], word[stay], pair[stay]
            for left in (now, now[now > 0] - 1):
                left = left[left + 1 < len(symbols)]
                left = left[word[left] == word[left + 1]]
                pair[left] = self._pairs(symbols[left], symbols[left + 1])
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        unknown = symbols >= self.size
        if unknown.any():
            points = symbols[unknown] - self.size
            lengths = np.ones(len(symbols), np.int64)
            lengths[unknown] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            octets = points.astype("<u4").tobytes().decode("utf-32-le").encode()
            filled = np.repeat(unknown, lengths)
            word, symbols = np.repeat(word, lengths), np.repeat(symbols, lengths)
            symbols[filled] = self.byte_ids[np.frombuffer(octets, np.uint8)]
        return symbols, np.bincount(word, minlength=len(words))

    def encode_batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end; null counts as empty."""
        parts = [(" " + t.replace(SPACE, " ")).encode("utf-8", "replace") if t else b"" for t in texts]
        raw = b"".join(parts)
        text_ends = np.cumsum([len(p) for p in parts])
        if not raw:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(raw, np.uint8)
        space, alone = data == 32, self._alone[data]
        head = alone.copy()
        head[1:] |= alone[:-1] | space[1:] & ~space[:-1]
        head[[0, *text_ends[text_ends < len(raw)]]] = True
        if b" " * (self._spaces + 1) in raw:  # spaces merge from the left, up to the longest piece of them
            place = np.arange(len(raw))
            head |= space & ((place - np.maximum.accumulate(np.where(head, place, 0))) % self._spaces == 0)
        heads = np.append(np.flatnonzero(head), len(raw))
        words = pa.StringArray.from_buffers(len(heads) - 1, pa.py_buffer(heads.astype(np.int32)), pa.py_buffer(raw))
        coded = words.dictionary_encode()
        symbols, counts = self._merge(coded.dictionary)
        which = coded.indices.to_numpy()
        ids = gather(symbols, (np.cumsum(counts) - counts)[which], counts[which]).astype(np.int32)
        ends = np.concatenate(([0], np.cumsum(counts[which])))
        return ids, ends[np.searchsorted(heads, text_ends)]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        return self.encode_batch([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that are no valid text give U+FFFD each."""
        if not len(ids):
            return ""
        raw = gather(self._texts, self._starts[ids], self._lengths[ids]).tobytes()
        if not self._special[ids[0]]:
            raw = raw.removeprefix(b" ")
        if not self._special[ids].any():
            return raw.decode()
        if self._special[ids[0]] or not (self._special[ids] == self._is_byte[ids]).all():
            return self._decode_mixed(ids)
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return self._decode_mixed(ids)

    def _decode_mixed(self, ids: np.ndarray) -> str:
        """As :meth:`decode`, for ids with special pieces: each run of bytes is text of its own."""
        out, octets, begun = [], b"", False
        for i in ids.tolist():
            piece = self._texts[self._starts[i] : self._starts[i] + self._lengths[i]].tobytes()
            if self._is_byte[i]:
                octets, begun = octets + piece, True
                continue
            out.append(_decode_loosely(octets))
            octets = b""
            if piece and not begun and not self._special[i]:
                piece = piece.removeprefix(b" ")
            begun |= bool(self._lengths[i])
            out.append(piece.decode())
        return "".join([*out, _decode_loosely(octets)])


def _decode_loosely(raw: bytes) -> str:
    out, at = [], 0
    while at < len(raw):
        try:
            out.append(raw[at:].decode())
            break
        except UnicodeDecodeError as wrong:
            out.append(raw[at : at + wrong.start].decode() + "�")
            at += wrong.start + 1
    return "".join(out)


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model; kept by each worker."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs(doc_id, text)``, without begin or end ids.

    ``model`` is the content of a model file. Null and empty texts have no ids; other
    columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = codec(model).encode_batch(batch.column("text").to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_slice(run, ROWS), f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, text`` with the text that ``ids`` stand for; null ids give an empty text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        empty = np.zeros(0, np.int32)
        ids = batch.column("ids")
        texts = [codec(model).decode(i.values.to_numpy() if i.is_valid else empty) for i in ids]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(per_slice(run), f"doc_id {kind}, ids array<int>, text string")

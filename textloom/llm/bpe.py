"""Byte-pair encoding in linear time, and decoding, for word-end vocabularies.

Encoding replays no merges.  An Aho-Corasick automaton finds the longest token
at every position of a word; the encoder takes it if it is compatible with the
token before it, else tries the next shorter one, and steps back where none
fits.  Two tokens are compatible if merging would leave the border between
them alone.  Every position is left at most once, and the result is the only
sequence whose neighbours are all compatible: that of the merges.

Decoding looks token ids up in a table of token texts and their offsets.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
#: What the last character of a word is moved by, to stand for "c</w>".
LAST = 0x10000
#: Words whose ids a task keeps at hand.
KEPT_WORDS = 400_000
#: Tokens decoded at once.
PIECE = 1 << 20


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _symbols(token: str) -> str:
    """One character for each symbol that merging starts from."""
    if not token.endswith(WORD_END):
        return token
    body = token.removesuffix(WORD_END)
    return body[:-1] + chr(ord(body[-1]) + LAST)


class WordEndTokenizer:
    """Encodes and decodes texts with a ``tokenizers`` file of a BPE model
    whose words end in ``</w>`` and whose white space is dropped."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        split, _ = spec["pre_tokenizer"]["pretokenizers"]
        # White space is a plain space once a text is normalised.
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"^\s", "^ ")).findall
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        names = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            names[i] = token + " "
        self.names = pa.array(names, pa.large_string())
        self.text = {i: _symbols(t) for t, i in vocab.items() if t not in self.special}
        ids = {t: i for i, t in self.text.items()}
        self.rank, self.parts = {}, {}
        for n, (a, b) in enumerate(spec["model"]["merges"]):
            a, b, whole = (ids[_symbols(t)] if t in vocab else None for t in (a, b, a + b))
            self.rank[a, b] = n
            self.parts.setdefault(whole, (n, a, b))
        self.shorter = {}
        self.found = ahocorasick.Automaton()
        for t, i in ids.items():
            self.found.add_word(t, (i, len(t)))
            self.shorter[i] = next((ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in ids), None)
        self.found.make_automaton()
        self.bytes = _byte_names()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        # The same word comes with many a punctuation mark and in either case.
        self.short_word = functools.lru_cache(KEPT_WORDS)(self.word)

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between tokens a and b alone.

        Takes both apart from the last merge back.  If at any moment the
        symbols at the border have a merge that comes before the next one
        undone, it would have joined them.
        """
        limit = len(self.rank)
        while True:
            if self.rank.get((a, b), limit) < limit:
                return False
            of_a, of_b = self.parts.get(a, (-1,)), self.parts.get(b, (-1,))
            if of_a[0] < 0 and of_b[0] < 0:
                return True
            # Of equal merges the left one comes first: the border's comes
            # after one within a, but before one within b.
            if of_a[0] > of_b[0]:
                limit, a = of_a[0], of_a[2]
            else:
                limit, b = of_b[0] + 1, of_b[1]

    def word(self, piece: str) -> list[int]:
        """Token ids of one piece of a normalised text."""
        symbols = "".join([self.bytes[b] for b in piece.encode()])
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        longest = [None] * (len(symbols) + 1)
        for end, (token, size) in self.found.iter(symbols):
            longest[end + 1 - size] = token
        out: list[int] = []
        at, token, dead = 0, longest[0], set()
        while at < len(symbols):
            while token is not None:
                end = at + len(self.text[token])
                if end not in dead:
                    if not out:
                        break
                    pair = (out[-1], token)
                    if (ok := self.compatible.get(pair)) is None:
                        ok = self.compatible[pair] = self._fits(*pair)
                    if ok:
                        break
                token = self.shorter[token]
            if token is None:  # no token fits here: take a shorter one before
                dead.add(at)
                last = out.pop()
                at -= len(self.text[last])
                token = self.shorter[last]
            else:
                out.append(token)
                at = end
                token = longest[at]
        return out

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for k, part in enumerate(self.specials(chunk)):
            if k % 2:
                ids.append(self.special[part])
            else:
                for piece in self.pieces(self.normalize(part)):
                    ids += self.short_word(piece) if len(piece) < 100 else self.word(piece)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text.

        No token crosses a space, so chunks between spaces are encoded once
        and looked up afterwards.
        """
        out = []
        known = self.known
        for chunk in text.split(" "):
            if (ids := known.get(chunk)) is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                    self.compatible.clear()
                ids = self._chunk(chunk)
                if len(chunk) < 100:
                    known[chunk] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """The UTF-8 text of the tokens, with a space between them, in parts."""
        for at in range(0, len(ids), PIECE):
            taken = pc.take(self.names, pa.array(ids[at : at + PIECE]))
            _, offsets, data = taken.buffers()
            ends = np.frombuffer(offsets, np.int64, len(taken) + 1, taken.offset * 8)
            yield data[ends[0] : ends[-1] - (at + PIECE >= len(ids))].to_pybytes()


def _column(batch: pa.RecordBatch) -> Iterator[str]:
    return (x.as_py() or "" for x in batch.column("text"))


def _task(definition: str, row, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                columns = zip(*[row(tokenizer, text) for text in _column(part)], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True)]], schema=schema
                )

    return run


@functools.cache
def _tokenizer(definition: str) -> WordEndTokenizer:
    """One tokenizer for each worker process, with the words it has met."""
    return WordEndTokenizer(definition)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<bigint>, decoded string) for every row of ``docs``.

    ``tokenizer`` is the path of the tokenizer file.  A null text counts as
    empty and has no ids.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("decoded", pa.string())])

    def row(t: WordEndTokenizer, text: str):
        ids = t.encode(text)
        return ids, b"".join(t.decode(ids)).decode()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_task(Path(tokenizer).read_text(), row, schema), "doc_id bigint, ids array<bigint>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``:
    what :func:`encode_documents` returns, as counts and SHA-256 digests that
    are made where the ids are, so that only these leave a task."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def row(t: WordEndTokenizer, text: str):
        ids = t.encode(text)
        decoded = hashlib.sha256()
        for part in t.decode(ids):
            decoded.update(part)
        return len(ids), hashlib.sha256(ids).hexdigest(), decoded.hexdigest()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        _task(Path(tokenizer).read_text(), row, schema), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )

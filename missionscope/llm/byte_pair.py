"""Byte-pair encoding and decoding with a public tokenizer file.

A word is a doubly linked list of symbols. Every neighbouring pair that the
vocabulary can merge waits in a priority queue under its merge rank; the best
pair is merged, its new neighbours are queued, and queue entries whose symbols
have changed meanwhile are skipped when they surface. Decoding concatenates
vocabulary strings.

The tokenizer file is JSON in the format of the ``tokenizers`` library with a
BPE model, an end-of-word suffix, byte-level symbols, and NFC, white-space and
lower-case normalisation. Its path is a parameter; the driver reads it once and
sends the bounded vocabulary (tens of thousands of merges) to the workers.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from missionscope.llm.tables import read_columns

# Words that a worker remembers with their symbols. The memory is emptied when
# full, which costs time and never changes a result.
REMEMBERED_WORDS = 400_000


def byte_symbols() -> dict[int, str]:
    """A printable character for each byte: itself where printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in symbols)
    return symbols | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairTokenizer:
    """Encodes and decodes text; small enough to send to every worker."""

    def __init__(self, spec: str):
        self.spec = spec
        self._ready()

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return BytePairTokenizer, (self.spec,)

    def _ready(self) -> None:
        settings = json.loads(self.spec)
        model = settings["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        ids = self.vocabulary
        self.ranks = {ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]
        self.inner = [ids[symbol] for _, symbol in sorted(byte_symbols().items())]
        self.last = [ids[symbol + self.suffix] for _, symbol in sorted(byte_symbols().items())]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        pattern = next(
            step["pattern"]["Regex"] for step in settings["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"
        )
        self.word_pattern = regex.compile(pattern)
        specials = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(specials)})") if specials else None

    @cached_property
    def strings(self) -> dict[int, str]:
        """Vocabulary strings by id."""
        return {i: token for token, i in (self.vocabulary | self.special).items()}

    @cached_property
    def memory(self) -> WordMemory:
        """Words this worker process has merged so far, over all of its tasks."""
        return WordMemory(self)

    def merge(self, word: str) -> list[int]:
        """The ids of one word's symbols, by merging the best-ranked pair first."""
        octets = word.encode("utf-8")
        symbols = [self.inner[b] for b in octets[:-1]]
        symbols.append(self.last[octets[-1]])
        size = len(symbols)
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]
        rank_of, merged = self.ranks.get, self.merged
        # An entry is the rank and, in the low 32 bits, the place of the pair's left symbol.
        queue = [
            rank << 32 | i
            for i in range(size - 1)
            if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if j < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of its symbols was merged meanwhile
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (rank := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | symbols[i])) is not None:
                heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def words(self, text: str) -> list[str]:
        """The words of ``text`` after normalisation."""
        text = unicodedata.normalize("NFC", text)
        # Letters are lower-cased one by one, so a final sigma gets no form of its own.
        return self.word_pattern.findall(text.replace("Σ", "σ").lower())

    def parts(self, text: str) -> Iterator[tuple[bool, str]]:
        """``text`` cut at special tokens: whether each part is one, and the part."""
        for i, part in enumerate(self.special_pattern.split(text) if self.special_pattern else [text]):
            if part:
                yield i % 2 == 1, part

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text, without tokens added around it."""
        ids: list[int] = []
        for special, part in self.parts(text):
            if special:
                ids.append(self.special[part])
            else:
                ids.extend(i for word in self.words(part) for i in self.merge(word))
        return ids

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings in order, one space between them; the vocabulary marks where words end."""
        return " ".join(self.strings[i] for i in ids)


class WordMemory(dict):
    """Ids of words already seen, as decimal text; a new word is merged on first use."""

    def __init__(self, tokenizer: BytePairTokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = " ".join(map(str, self.tokenizer.merge(word)))
        return ids


def encoded_text(tokenizer: BytePairTokenizer, text: str) -> list[str]:
    """Token ids of ``text`` in decimal."""
    found: list[str] = []
    for special, part in tokenizer.parts(text):
        found.extend([str(tokenizer.special[part])] if special else map(tokenizer.memory.__getitem__, tokenizer.words(part)))
    return " ".join(found).split(" ") if found else []


ENCODED = "token_ids array<int>, decoded string"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _map_texts(docs: DataFrame, text: str, columns: str, tokenizer: BytePairTokenizer, finish) -> DataFrame:
    """``docs`` without its text column plus what ``finish`` makes of each text's ids and tokens."""
    kept = [c for c in docs.columns if c != text]
    clash = {c.lower() for c in kept} & {c.split(" ")[0].lower() for c in columns.split(", ")}
    kept = [c for c in kept if c.lower() not in clash]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text}`"])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[: len(kept)]] + [columns])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        strings = {str(i): s for i, s in own.strings.items()}
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                made = []
                for value in part.column(len(kept)):
                    ids = encoded_text(own, value.as_py() or "")
                    made.append(finish(ids, " ".join([strings[i] for i in ids])))
                columns_made = [pa.array(column) for column in zip(*made, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns_made], names=target)

    target = [*kept, *(c.split(" ")[0] for c in columns.split(", "))]
    return source.mapInArrow(run, schema)


def _whole(ids: list[str], decoded: str) -> tuple:
    return np.array(ids, dtype=np.int32), decoded


def _digests(ids: list[str], decoded: str) -> tuple:
    ids_digest = hashlib.sha256(" ".join(ids).encode()).hexdigest()
    return len(ids), ids_digest, hashlib.sha256(decoded.encode()).hexdigest()


def encode_texts(docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text") -> DataFrame:
    """Token ids and decoded text of every document.

    Every column but ``text`` is kept, except ones named like the added
    ``token_ids`` and ``decoded``. Null and empty texts give no tokens; rows
    are never merged, so repeated documents repeat in the result.
    """
    return _map_texts(docs, text, ENCODED, tokenizer, _whole)


def encoding_digests(docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text") -> DataFrame:
    """Like :func:`encode_texts`, with the token count and SHA-256 digests of ids and decoded text."""
    return _map_texts(docs, text, DIGESTS, tokenizer, _digests)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests for each row of the ``documents`` table."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return encoding_digests(docs, BytePairTokenizer.from_file(tokenizer_path or default_tokenizer()))

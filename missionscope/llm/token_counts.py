"""Token counts of whole texts with a public tokenizer file, without keeping a single token.

Texts are encoded in batches of about equal bytes, so that neither many short nor
a few long texts make a batch slow or large. A long text is cut into pieces where
no token can reach across: at a single space between two letters or digits. The
pieces are counted apart and summed; a run without such a space stays whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from missionscope.llm.tables import read_columns

PIECE_CHARS = 1 << 16
BATCH_BYTES = 1 << 20
TOKEN_LIMIT = 2048

# Every tokenizer here begins a new token at such a space.
SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")

COUNTS = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}


def pieces(text: str, keep_space: bool, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or a little more, whose token counts add up to that of the text."""
    first = 0
    while len(text) - first > size and (cut := SAFE_CUT.search(text, first + size)):
        yield text[first : cut.start()]
        first = cut.start() if keep_space else cut.end()
    yield text[first:]


@lru_cache(maxsize=4)
def counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """The library's batch encoder for a tokenizer file, returning lengths only; loaded once per worker process."""
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_lengths(texts: pa.Array, count: Callable[[list[str]], list[int]], keep_space: bool) -> np.ndarray:
    """The number of tokens of each text of a column; null counts as empty."""
    totals = np.zeros(len(texts), dtype=np.int64)
    batch, owners, size = [], [], 0

    def finish() -> None:
        np.add.at(totals, owners, count(batch))

    for row, value in enumerate(texts):
        for piece in pieces(value.as_py() or "", keep_space):
            batch.append(piece)
            owners.append(row)
            size += len(piece.encode("utf-8"))
            if size >= BATCH_BYTES:
                finish()
                batch, owners, size = [], [], 0
    if batch:
        finish()
    return totals


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every document, without tokens added around the text.

    ``tokenizer_path`` names a ``.json`` file of the ``tokenizers`` library or a
    ``.model`` file of ``sentencepiece``. Every column but ``text`` is kept,
    except ones named like the added three. Null texts count as empty, repeated
    documents repeat, and an empty table gives an empty one.
    """
    kind = os.path.splitext(tokenizer_path)[1]
    if kind not in (".json", ".model"):
        raise ValueError(f"neither .json nor .model: {tokenizer_path}")
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [f for f in docs.schema if f.name != text and f.name.lower() not in COUNTS]
    source = docs.select(*[docs[f"`{f.name}`"] for f in fields], docs[f"`{text}`"])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), *(f"{c} {t}" for c, t in COUNTS.items())])
    names = [*(f.name for f in fields), *COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model.value, kind)
        for batch in batches:
            texts = batch.column(len(fields))
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = token_lengths(texts, count, keep_space=kind == ".json")
            made = [n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(fields)], *made], names=names)

    return source.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table, by default with ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_columns(spark, folder, "documents", "doc_id", "text"), path)

"""Byte-level BPE with sentencepiece, from a file of token ranks.

The ranks become a sentencepiece BPE model without any training: each token is
a piece whose characters stand for its bytes, scored by its negative rank, so
the library merges the pair of lowest rank first. Texts pass unchanged
(identity normalisation). A text is split by the tokenizer's pattern and each
match is encoded by itself; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Encoded matches that a worker remembers before it starts afresh.
REMEMBERED = 500_000
# Rows and token ids per Arrow batch sent back.
BATCH_ROWS = 2_000

# Byte b is written as the character with code 256 + b, which no rule of sentencepiece treats specially.
_BYTE_CHARACTERS = {b: 256 + b for b in range(256)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARACTERS)


def model_proto(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece model whose piece i + 1 is token i; piece 0 is the unknown piece."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _block(1, _block(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece("<unk>", 0.0, unknown), *(piece(_characters(t), -float(i), normal) for i, t in enumerate(tokens))]
    no_id = 2**64 - 1  # -1: no such piece
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, 0) + b"".join(_number(f, no_id) for f in (41, 42, 43))
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


class ByteBpe:
    """Encodes texts to token ids and back; ids are the ranks in the file."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"{ranks_path}: ranks must run from 0 without gaps")
        self.tokens = [token for _, token in ranked]
        self._whole = {token: rank for rank, token in ranked}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto(self.tokens))
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, list[int]] = {}

    def _encode_match(self, match: str) -> list[int]:
        data = match.encode()
        if data in self._whole:  # a match that is a token stays whole
            return [self._whole[data]]
        return [i - 1 for i in self._model.encode(_characters(data))]

    def encode(self, text: str) -> Iterator[int]:
        matches = self._matches(text)
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        for match in set(matches).difference(known):
            known[match] = self._encode_match(match)
        return chain.from_iterable(map(known.__getitem__, matches))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(ranks_path: str) -> ByteBpe:
    """One tokenizer per worker process and file."""
    return ByteBpe(ranks_path)


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, token_ids, decoded) for every row: the ids of its whole text and their bytes.

    A null or empty text has no tokens. Other columns of `docs` are ignored.
    Every worker reads `ranks_path` from its own disk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids, decoded = [], []
                for text in part["text"]:
                    ids.append(np.fromiter(bpe.encode(text.as_py() or ""), np.int32))
                    decoded.append(bpe.decode(ids[-1].tolist()))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array(decoded, pa.binary())], ["id", "token_ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(run, f"id {id_type}, token_ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), ranks_path)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

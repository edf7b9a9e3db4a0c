"""Byte-level BPE: ids of whole texts and the bytes they stand for.

A text is cut into words by a split pattern, and each distinct word is encoded
once per task by merging its bytes by rank.  Decoding concatenates
the byte piece of every id.  Words are encoded inside Arrow batches, so the
texts are never exploded into word rows and nothing is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import struct

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import slices

# Contractions, letters, digits, other signs, and white space that ends before
# the space of the next word.  White space is the Unicode property.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Encoded words a task remembers before it starts afresh.
REMEMBERED = 300_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 piece and its rank."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}


class WordIds(dict):
    """Word -> its ids as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # The pattern takes a whole word as one piece, whose bytes are then
        # merged by rank.
        self.merges = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.merges.encode_ordinary(word)
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def _encode(content):
    def run(batches):
        words, split = WordIds(parse_ranks(content.value)), regex.compile(SPLIT)
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(
                [b"".join(map(words.__getitem__, split.findall(t))) for t in batch["text"].to_pylist()], pa.binary())})
    return run


def _round_trip(content, with_ids: bool):
    encode = _encode(content)

    def run(batches):
        pieces = {rank: piece for piece, rank in parse_ranks(content.value).items()}
        for batch in encode(batches):
            ids = batch["ids"].to_pylist()
            texts = [decode(i, pieces) for i in ids]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], **({"ids": batch["ids"]} if with_ids else {}),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                "decoded_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts])})
    return run


def decode(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, memoryview(ids).cast("I")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (little-endian 32-bit integers) of every text; a null or
    empty text has no ids.  ``rank_file`` is read by the session's process."""
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    return _texts(docs).mapInArrow(_encode(content), "doc_id long, ids binary")


def encode_and_decode(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Encodes every text and decodes its ids: doc_id, n_tokens, ids_sha256 and
    decoded_sha256, one row per input row, and the ids themselves if asked for."""
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    return _texts(docs).mapInArrow(
        _round_trip(content, with_ids),
        f"doc_id long, {'ids binary, ' if with_ids else ''}n_tokens long, ids_sha256 string, decoded_sha256 string")

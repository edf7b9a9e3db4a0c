"""Token counts of whole texts under a byte-level BPE tokenizer file.

Most words of a text are single tokens.  Which vocabulary strings encode alone
as one token is proven once, by merging each of them; in a text such a word
counts one, and only the other words are merged, once per task.
"""

from __future__ import annotations

import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import REMEMBERED, SPLIT
from tessera.llm.words import slices


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: printable Latin-1
    characters for themselves, the others for U+0100 onwards in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_tokenizer(path: str) -> tuple[str, set[str], list[str]]:
    """The file's content, the words proven to be one token, and the strings
    that are tokens wherever they occur."""
    with open(path, encoding="utf-8") as f:
        content = f.read()
    spec = json.loads(content)
    special, split = spec["added_tokens"], spec["pre_tokenizer"]
    plain = not spec["normalizer"] and not any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip"))
    if not plain or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError(f"{path}: only plain byte-level BPE files are supported")
    merges = Tokenizer.from_str(content).model
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    names = {t["content"] for t in special}
    whole = set()
    for piece in spec["model"]["vocab"]:
        if piece not in names and len(merges.tokenize(piece)) == 1:
            try:
                whole.add(bytes(map(byte_of.__getitem__, piece)).decode())
            except UnicodeDecodeError:  # part of a character: never a word by itself
                continue
    return content, whole, sorted(names, key=len, reverse=True)


class WordCounts(dict):
    """Word -> number of tokens; whole tokens are known, others are merged when first asked for."""

    def __init__(self, content: str, whole: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.merges, self.whole, self.letters = Tokenizer.from_str(content).model, whole, byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = self[word] = len(self.merges.tokenize("".join([self.letters[b] for b in word.encode()])))
        return n


def _count(tokenizer, limit: int):
    def run(batches):
        content, whole, special = tokenizer.value
        counts, split = WordCounts(content, whole), regex.compile(SPLIT)
        named = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        for batch in slices(batches, "text"):
            tokens = []
            for text in batch["text"].to_pylist():
                parts = named.split(text)
                tokens.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, split.findall(p))) for p in parts))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens])})
    return run


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens) of every text, one row per input row.  Null counts as empty and
    has no tokens.  Special strings inside a text are one token each."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")).mapInArrow(
        _count(tokenizer, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

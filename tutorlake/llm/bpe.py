"""Byte-pair encoding and decoding with a published vocabulary file.

Reads a `tokenizers` JSON file whose words end in a marker and whose normaliser
composes characters, folds white space and lower-cases. A word is encoded once
per task and looked up after that, in a table of bounded size.

Token ids equal the `tokenizers` library's, but for characters that Unicode
assigned too recently for one of the two character tables in use.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.tables import read

VOCABULARY = "word_bpe_49k.json"
#: Words that a task remembers; beyond it the table starts anew.
REMEMBERED_WORDS = 200_000


@lru_cache(maxsize=1)
def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Tokenizer:
    """Encodes words by merge rank and decodes ids by their vocabulary strings."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        ids: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.bytes = [ids[c] for _, c in sorted(_byte_characters().items())]
        self.last_bytes = [ids[c + end] for _, c in sorted(_byte_characters().items())]
        # A pair of ids as one number, its merge rank, and the id that the merge makes.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.special = {x["content"]: x["id"] for x in parts.get("added_tokens", [])}
        self.strings = {i: s for s, i in (ids | self.special).items()}
        pattern = next(x["pattern"]["Regex"] for x in parts["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, self.special))})").split
        self.remembered: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word after all merges, lowest rank and leftmost first."""
        raw, ranks = word.encode("utf-8", "replace"), self.ranks
        symbols = [self.bytes[b] for b in raw[:-1]]
        symbols.append(self.last_bytes[raw[-1]])
        n = len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [rank << 32 | i for i in range(n - 1)
                 if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if right < 0 or symbols[left] < 0 or ranks.get(symbols[left] << 32 | symbols[right]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[left], symbols[right] = self.merged[rank], -1
            after[left] = next_one = after[right]
            if next_one >= 0:
                before[next_one] = left
                if (rank := ranks.get(symbols[left] << 32 | symbols[next_one])) is not None:
                    heapq.heappush(queue, rank << 32 | left)
            previous = before[left]
            if previous >= 0 and (rank := ranks.get(symbols[previous] << 32 | symbols[left])) is not None:
                heapq.heappush(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]

    def remember(self, word: str) -> tuple[bytes, str]:
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        ids = self.merge(word)
        self.remembered[word] = found = struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of ids, separated by spaces as the file has no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))

    def encode(self, text: str) -> tuple[bytes, str]:
        """A text's ids as little-endian 32-bit integers, and the text they decode to."""
        found = []
        for i, part in enumerate(self.split_special(text) if "<|" in text else (text,)):
            if i % 2:
                found.append((self.special[part].to_bytes(4, "little"), part))
                continue
            if not part.isascii():
                # Lower-casing is by character: a capital sigma never takes its final form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            get, remember = self.remembered.get, self.remember
            found += [get(word) or remember(word) for word in self.find_words(part.lower())]
        return b"".join([ids for ids, _ in found]), " ".join([decoded for _, decoded in found])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of `docs` (doc_id, text).

    `vocabulary` is the path of the tokenizer file on the driver; its content, a
    few megabytes, is sent to the executors. A null or empty text has no tokens.
    Other columns are ignored.
    """
    return _encoded(docs, vocabulary, "doc_id long, n_tokens long, ids binary, decoded string", lambda ids, text: (ids, text))


def encode_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like `encode_documents`, with SHA-256 digests in place of the ids and the decoded text."""
    return _encoded(docs, vocabulary, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, text: (sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()))


def _encoded(docs: DataFrame, vocabulary: str, schema: str, outputs) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        try:
            for batch in batches:
                for start in range(0, len(batch), 500):  # ids and decoded texts are larger than the texts
                    part = batch.slice(start, 500)
                    sizes, first, second = [], [], []
                    for text in part.column(1).to_pylist():
                        ids, decoded = tokenizer.encode(text or "")
                        a, b = outputs(ids, decoded)
                        sizes.append(len(ids) // 4)
                        first.append(a)
                        second.append(b)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second)], names)
        finally:
            tokenizer.remembered.clear()  # the process lives on and works on other jobs

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def vocabulary_path() -> str:
    """The default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the table `documents`."""
    return encode_digests(read(spark, folder, "documents"), vocabulary_path())

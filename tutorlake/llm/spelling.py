"""Grouping spelling variants: rare words next to a frequent one that differs in a single letter.

Words that differ in one letter agree in their first half or in their second. So words meet
in groups that share a half, and groups that are too large split again by halves of what is
left, until they fit into blocks. In a block, a bit-sliced index holds one bitset of words per
position and letter. Walking through a word, a few word-parallel steps keep the set of words
without an error so far together with those with one: a letter replaced, added or missing.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep

#: Letters of the words that a block holds.
LETTERS = 24_000
#: Shorter words have too many neighbours to tell a typing error from another word.
SHORTEST = 7
_LETTER = "[A-Za-zÀ-ÿ]"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of at least `SHORTEST` Latin letters in `docs` (doc_id, text), A-Z lower-cased.

    A null text has none. Rows that repeat count again.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{_LETTER}{{{SHORTEST},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


class _Index:
    """Bitsets over a block's words: those with a letter at a position, and those of a length."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), self.size)
        self.start = np.cumsum(self.size) - self.size
        self.letters = letters
        codes, at = np.unique(self._code(np.arange(len(letters)) - self.start[owner], letters), return_inverse=True)
        self.codes = codes
        bits = np.zeros((len(codes) + 1, -(-len(words) // 64) * 64), dtype=bool)  # the last row is empty
        bits[at, owner] = True
        self.sets = self._packed(bits)
        self.width = bits.shape[1]

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    @staticmethod
    def _code(position: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
        return position * (1 << 21) + letter

    def having(self, position: int, letter: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at this position."""
        code = self._code(position, letter)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return self.sets[np.where(self.codes[at] == code, at, len(self.codes))]

    def of_length(self, length: int) -> np.ndarray:
        bits = np.zeros((1, self.width), dtype=bool)
        bits[0, : len(self.size)] = self.size == length
        return self._packed(bits)

    def near(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of this length and one that differs from it by one letter, as positions in the block."""
        rows = np.flatnonzero(self.size == length)
        letters = self.letters[self.start[rows][:, None] + np.arange(length)]
        same = np.full((len(rows), self.width // 64), ~np.uint64(0))
        replaced, added, missing = (np.zeros_like(same) for _ in range(3))
        behind = same
        for i in range(length):
            here, ahead = self.having(i, letters[:, i]), self.having(i + 1, letters[:, i])
            replaced = (replaced & here) | (same & ~here)
            added = (added | same) & ahead
            missing = (missing & behind) | same if i else same
            same = same & here
            if i + 1 < length:
                behind = self.having(i, letters[:, i + 1])
        found = (replaced & self.of_length(length)) | ((added | same) & self.of_length(length + 1)) | (missing & self.of_length(length - 1))
        some = found.any(axis=1)
        at, other = np.nonzero(np.unpackbits(found[some].view(np.uint8), axis=1, bitorder="little"))
        return rows[some][at], other


def _near_in_block(block: pa.Table) -> pa.Table:
    counts = dict(zip(block.column("word").to_pylist(), block.column("n").to_pylist()))
    words = list(counts)
    index = _Index(words)
    pairs = [index.near(length) for length in np.unique(index.size)]
    one, other = (np.concatenate(side) for side in zip(*pairs))
    return pa.table({"word": pa.array([words[i] for i in one], pa.string()), "near": pa.array([words[i] for i in other], pa.string()),
                     "near_n": pa.array([counts[words[i]] for i in other], pa.int64())})


def _group(short: Column | str, front: Column, back: Column) -> Column:
    """What words of a group share: the length of its shorter words, and their first and last letters."""
    return F.xxhash64(short, front, back, F.left("word", front), F.right("word", back))


def _blocks(words: DataFrame) -> DataFrame:
    """`words` (word, n) dealt to blocks (size, block), so that any two near words share one."""
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
    rows = rows.select("*", F.lit(0).alias("front"), F.lit(0).alias("back"), F.lit(0).cast("long").alias("group"))
    settled = []
    while True:
        # The error lies in one half of the letters between front and back, so the other half is shared.
        half = F.floor((F.col("short") - F.col("front") - F.col("back")) / 2).cast("int")
        rest = F.col("short") - F.col("front") - F.col("back") - half
        halves = rows.select("word", "n", "short", F.inline(F.array(
            F.struct((F.col("front") + half).alias("front"), F.col("back")), F.struct(F.col("front"), (F.col("back") + rest).alias("back")))))
        rows = keep(halves.withColumn("group", _group("short", F.col("front"), F.col("back"))), "word-groups")
        large = keep(rows.groupBy("group").agg(F.sum(F.length("word")).alias("letters"), F.max(F.col("short") - F.col("front") - F.col("back")).alias("open"))
                     .where((F.col("letters") > LETTERS) & (F.col("open") > 1)).select("group"), "large-word-groups")
        settled.append(rows.join(large, "group", "left_anti"))
        if large.isEmpty():
            break
        rows = rows.join(large, "group", "left_semi")
    dealt = settled[0]
    for more in settled[1:]:
        dealt = dealt.unionByName(more)
    dealt = keep(dealt.select("word", "n", "group", F.floor(F.log2("short")).alias("size")), "grouped-words")
    blocks = dealt.groupBy("size").agg(F.ceil(F.sum(F.length("word")) / LETTERS).alias("blocks"))
    return dealt.join(F.broadcast(blocks), "size").select("word", "n", "size", F.pmod("group", "blocks").alias("block"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead from each word. Each pass doubles the steps taken."""
    paths = keep(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not paths.where("moved").isEmpty():
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = keep(paths.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return paths.select("word", "root")


def group_spellings(occurrences: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words in `occurrences` (word), one row per occurrence.

    Words of at least `SHORTEST` letters that occur at least `least` times count; null doesn't.
    Two words are near if one letter added, missing or replaced tells them apart. A word's form
    is its most frequent near word (of equally frequent ones the first by code point), if it is
    at least `times` times as frequent; else null. The root is where forms lead in the end, the
    word itself if it has none. Other columns are ignored.
    """
    words = keep(occurrences.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= least), "words")
    near = _blocks(words).groupBy("size", "block").applyInArrow(_near_in_block, "word string, near string, near_n long").distinct()
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.n") >= F.col("n") * times, F.col("best")).alias("best")), "near-words")
    named = known.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))
    roots = _last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

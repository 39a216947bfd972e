"""Groups spelling variants: words one edit apart, found through Bloom filters.

Comparing all words with each other is out of the question, and so is shuffling
every conceivable misspelling. Each word's neighbourhood (one code point deleted
or replaced) is generated where the word is, and every edit is looked up in
broadcast Bloom filters of the vocabulary, one for each word length. Only the few
edits that the filters let through are joined with the vocabulary, which removes
the false ones. Insertions need no look-up: they are deletions seen from the
longer word.

Edits are never spelled out before they pass: a word's hash is a sum over its code
points, so the hash of an edit follows from that of the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

#: Filter bits for each word; about one edit in a hundred passes by mistake.
BITS_PER_WORD = 16
#: Words whose filters are broadcast at once (64 MB); a larger vocabulary takes several passes.
WORDS_PER_PASS = 1 << 25
#: Edits that a task looks up at once.
EDITS_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it can be undone modulo 2^64
_UNDO = pow(_BASE, -1, 1 << 64)


def _powers(length: int) -> np.ndarray:
    return np.array([pow(_BASE, i, 1 << 64) for i in range(length)], dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _places(h: np.ndarray, slices: int, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slice of the vocabulary, 64-bit block, and the four bits of a word within its block."""
    h = _mixed(h)
    mask = np.zeros(h.shape, dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        mask |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    top = h >> np.uint64(24)
    return top % np.uint64(slices), top // np.uint64(slices) % np.uint64(blocks), mask


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(-1, length).astype(np.uint64)


def _by_length(words: pd.Series) -> Iterator[tuple[int, list[str]]]:
    for length, group in words.groupby(words.str.len()):
        yield int(length), group.tolist()


def bloom_filters(words: DataFrame, blocks: dict[int, int], slices: int, part: int) -> dict[int, np.ndarray]:
    """The filter of each word length over one slice of the vocabulary.

    Tasks turn words into bit masks, Spark joins the masks of each block, and only
    the finished blocks, whose number is limited, come back.
    """

    def masks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in _by_length(batch["word"]):
                of, block, mask = _places(_code_points(group, length) @ _powers(length), slices, blocks[length])
                mine = of == part
                yield pd.DataFrame({"length": length, "block": block[mine].astype(np.int64),
                                    "mask": mask[mine].view(np.int64)})

    found = words.mapInPandas(masks, "length int, block long, mask long").groupBy("length", "block").agg(
        F.bit_or("mask").alias("mask")).toPandas()
    filters = {length: np.zeros(n, dtype=np.uint64) for length, n in blocks.items()}
    for length, group in found.groupby("length"):
        filters[int(length)][group["block"]] = group["mask"].to_numpy(np.int64).view(np.uint64)
    return filters


def _edits(words: list[str], length: int, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(new length, position, hashes, allowed)`` of all deletions and replacements, one position at a time.

    Hashes have a row for each word and a column for each code point put in (one for
    deletions). Of two words that replace into each other only the smaller one does,
    and of equal neighbouring code points only the first is deleted.
    """
    points, powers = _code_points(words, length), _powers(length)
    terms = points * powers
    whole = terms.sum(axis=1)
    before = np.zeros(len(words), dtype=np.uint64)
    for at in range(length):
        own = points[:, at]
        swapped = (whole - terms[:, at])[:, None] + alphabet[None, :] * powers[at]
        yield length, at, swapped, alphabet[None, :] > own[:, None]
        after = whole - before - terms[:, at]
        fresh = np.ones(len(words), dtype=bool) if at == 0 else own != points[:, at - 1]
        yield length - 1, at, (before + after * np.uint64(_UNDO))[:, None], fresh[:, None]
        before = before + terms[:, at]


def near_words(words: DataFrame, n_words: int, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``word, near``: every pair of distinct words one edit apart, each once, over the column ``word``."""
    spark = words.sparkSession
    lengths = {r[0]: r[1] for r in words.groupBy(F.char_length("word")).agg(F.count(F.lit(1))).collect()}
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(
        F.split("word", "")))).distinct().collect() if r[0]), dtype=np.uint64)  # bounded by the letters in use
    slices = -(-n_words // words_per_pass) or 1
    blocks = {length: max(1, n * BITS_PER_WORD // 64 // slices) for length, n in lengths.items()}
    passes = []
    for part in range(slices):
        filters = spark.sparkContext.broadcast(bloom_filters(words, blocks, slices, part))

        def probe(batches: Iterator[pd.DataFrame], part=part, filters=filters) -> Iterator[pd.DataFrame]:
            at_once = max(1, EDITS_AT_ONCE // max(1, len(alphabet)))
            for batch in batches:
                for length, group in _by_length(batch["word"]):
                    for start in range(0, len(group), at_once):
                        some, found = group[start:start + at_once], []
                        for size, at, hashes, allowed in _edits(some, length, alphabet):
                            if size not in filters.value:
                                continue
                            of, block, mask = _places(hashes, slices, blocks[size])
                            hit = allowed & (of == part) & (filters.value[size][block] & mask == mask)
                            for row, letter in zip(*np.nonzero(hit)):
                                put = chr(alphabet[letter]) if size == length else ""
                                found.append((some[row], some[row][:at] + put + some[row][at + 1:]))
                        yield pd.DataFrame(found, columns=["word", "near"])

        passes.append(words.mapInPandas(probe, "word string, near string"))
    likely = passes[0]
    for more in passes[1:]:
        likely = likely.unionByName(more)
    return likely.join(words.select(F.col("word").alias("near")), "near").select("word", "near")


def group_variants(counts: DataFrame, times_rarer: int = 5, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """The usual form of every word, and the root that forms lead to.

    ``counts`` has ``word`` and ``n``, one row a word. Two words are near if exactly
    one code point is inserted, deleted or replaced. A word's ``form`` is its most
    frequent near word (the first by code points, if several are), provided that it
    occurs at least ``times_rarer`` times as often. ``root`` follows forms to the
    last. Returns ``word, form, root, n, n_near, form_n``.

    Defined cases: words that are null or empty are left out; a word without near
    words has ``n_near`` 0, no form and itself as root; repeated rows of a word add
    up; other columns are ignored; an empty table gives an empty result.
    """
    if times_rarer < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in circles")
    counts = stored(counts.where(F.col("word") != "").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "word-counts")
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("top")).first()
    once = near_words(counts.select("word"), size["words"], words_per_pass)
    # Each pair serves both words; the other word's count travels with it.
    pairs = stored(once, "near-words")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    other = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(other, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    rows = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.col1")).withColumn(
        "has_form", F.coalesce(F.col("form_n") >= times_rarer * F.col("n"), F.lit(False)))
    rows = stored(rows.select(
        "word", F.when(F.col("has_form"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("has_form"), F.col("form_n")).alias("form_n")),
        "word-forms")
    # Every form is ``times_rarer`` times as frequent as its word, so chains are short and their
    # longest possible length is known; each turn doubles the steps that a root is away.
    longest = 1 + int(math.log(max(size["top"] or 1, 1), times_rarer))
    roots = rows.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""N-gram Jaccard join of documents with Bayesian pruning of candidates.

Documents are sets of word n-grams. Documents with equal sets are copies and go
on as one. MinHash bands bring documents that may be alike into a neighbourhood;
within it, pairs are compared block by block. MinHash values are compared a few
at a time, and a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance. What is left is
verified on the full sets.

No pair of documents is ever a row of a table: a block of pairs is one task's
arrays, and leaves the number of links of each document and its group.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.storage import stored

WORD = re.compile(r"\w+")
BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
#: MinHash values compared before the next look at the posterior.
STEP = 16
#: Posterior probability below which a pair is dropped. At a threshold of 0.8 this loses fewer pairs than the bands do.
TOLERANCE = 3e-7
#: Documents of a neighbourhood that one side of a block of pairs holds.
BLOCK_DOCS = 512
#: Words whose hashes a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

_draw = np.random.default_rng(20240229)
_FACTORS = (_draw.integers(1, 1 << 32, HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)[:, None]


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def ngram_set(text: str, n: int, words: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``n`` words; a shorter text is one run."""
    found = WORD.findall(text.lower())
    if len(words) > REMEMBERED_WORDS:
        words.clear()
    hashes = np.fromiter(map(words.__getitem__, found), dtype=np.uint64, count=len(found))
    runs = max(1, len(hashes) - n + 1)
    out = np.full(runs, len(hashes) if len(hashes) < n else n, dtype=np.uint64)
    for i in range(min(n, len(hashes))):
        out = (out ^ hashes[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def min_hashes(ngrams: np.ndarray) -> np.ndarray:
    """One MinHash value per hash function."""
    low = (ngrams ^ (ngrams >> np.uint64(32))).astype(np.uint32)
    out = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), 2048):  # keeps the table of all functions and n-grams small
        np.minimum(out, (_FACTORS * low[at:at + 2048] + _SHIFTS).min(axis=1), out=out)
    return out


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Per number of values compared in steps: the fewest matches that keep a pair alive.

    With a flat prior the similarity after m matches among n values follows a
    Beta(m + 1, n - m + 1) distribution; a pair lives while the part of it above
    the threshold is at least the tolerance.
    """
    grid = np.linspace(0, 1, 4001)[1:-1]
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() / density.sum() >= tolerance:
                needed.append(m)
                break
    return tuple(needed)


def _live_pairs(left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Pairs (i, j) that survive the incremental comparison of their MinHash values."""
    matches = np.zeros((len(left), len(right)), dtype=np.int16)
    pairs = None
    for step, needed in enumerate(fewest_matches(threshold, tolerance)):
        at = slice(step * STEP, (step + 1) * STEP)
        if pairs is None:
            for k in range(at.start, at.stop):
                matches += left[:, k, None] == right[None, :, k]
            pairs = np.argwhere(matches >= needed)
            seen = matches[pairs[:, 0], pairs[:, 1]]
        else:
            seen = seen + (left[pairs[:, 0], at] == right[pairs[:, 1], at]).sum(axis=1)
            alive = seen >= needed
            pairs, seen = pairs[alive], seen[alive]
    return pairs


def _verified(left: list[np.ndarray], right: list[np.ndarray], pairs: np.ndarray, threshold: float) -> np.ndarray:
    """The pairs whose full sets reach the threshold."""
    if not len(pairs):
        return pairs
    # A table of the left documents' n-grams turns each right document into one look-up and count.
    rows = np.unique(pairs[:, 0])
    grams, inverse = np.unique(np.concatenate([left[i] for i in rows]), return_inverse=True)
    owner = np.repeat(rows, [len(left[i]) for i in rows])
    by_gram = np.argsort(inverse, kind="stable")
    owner, starts = owner[by_gram], np.searchsorted(inverse[by_gram], np.arange(len(grams) + 1))
    sizes = np.array([len(s) for s in left])
    keep = []
    order = np.argsort(pairs[:, 1], kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(pairs[order, 1])) + 1):
        other = right[pairs[part[0], 1]]
        at = np.searchsorted(grams, other)
        at = at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] == other)]
        runs = starts[at + 1] - starts[at]
        places = np.repeat(starts[at] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum()) \
            if len(at) else np.zeros(0, dtype=np.int64)
        shared = np.bincount(owner[places], minlength=len(left))[pairs[part, 0]]
        union = sizes[pairs[part, 0]] + len(other) - shared
        keep.append(part[shared >= threshold * union - 1e-9])
    return pairs[np.concatenate(keep)]


def _content(ngrams: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(np.uint64(xxhash.xxh64_intdigest(ngrams.tobytes())).astype(np.int64))


def _link_block(threshold: float, tolerance: float, n: int):
    def link(docs: pd.DataFrame) -> pd.DataFrame:
        words = WordHashes()
        docs["ngrams"] = [ngram_set(text, n, words) for text in docs["text"]]
        # Another text under the same id is not the one looked for, and a repeated row counts once.
        docs = docs[[_content(s) == c for s, c in zip(docs["ngrams"], docs["content"])]]
        docs = docs.drop_duplicates("content").sort_values(["side", "content"], ignore_index=True)
        signatures = np.stack([np.frombuffer(s, dtype=np.uint32) for s in docs["signature"]])
        sets = docs["ngrams"].tolist()
        one, two = np.flatnonzero(docs["side"] == 0), np.flatnonzero(docs["side"] == 1)
        within = docs["one"].iloc[0] == docs["two"].iloc[0]  # a block paired with itself
        two = one if within else two
        pairs = _live_pairs(signatures[one], signatures[two], threshold, tolerance)
        if within:
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        pairs = _verified([sets[i] for i in one], [sets[i] for i in two], pairs, threshold)
        a, b = one[pairs[:, 0]], two[pairs[:, 1]]
        copies = docs["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(docs)) + np.bincount(b, copies[a], len(docs))
        root = np.arange(len(docs))
        while len(a):  # smallest position among linked documents, until nothing changes
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        ids = docs["content"].to_numpy()
        found = np.flatnonzero(links > 0)
        return pd.DataFrame({"content": ids[found], "leader": ids[root[found]], "links": links[found].astype(np.int64)})

    return link


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = TOLERANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    Two documents are linked when their sets of ``n``-word runs have a Jaccard
    similarity of at least ``threshold``; ``links`` counts a document's partners,
    copies included, and ``class_id`` is the smallest id that it is linked to over
    any number of steps, or its own. With the default values a pair at exactly the
    threshold is missed with a probability of about 6 in a million: 3 in the choice
    of candidates (:func:`expected_miss`) and 3 in all steps of their comparison
    (:func:`pruning_miss`). Above the threshold it is less.

    Defined cases: letter case and punctuation don't count. Texts without words,
    null ones among them, are alike to nothing, not even one another. A text
    shorter than ``n`` words is a single run. Rows repeated with one id count as
    copies of each other and give a row each. Other columns are ignored.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    @F.pandas_udf("content long, signature binary")
    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in texts:
            sets = [ngram_set(text, n, words) if WORD.search(text) else None for text in batch]
            yield pd.DataFrame({
                "content": pd.array([None if s is None else _content(s) for s in sets], dtype="Int64"),
                "signature": [None if s is None else min_hashes(s).tobytes() for s in sets]})

    # Copies go on as one: a set of n-grams is known by its hash from here on.
    signatures = stored(given.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*"), "signatures")
    members = stored(signatures.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
        F.any_value("signature").alias("signature")), "distinct-sets")
    values = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring("signature", b * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS))))
    bands = members.select("content", F.explode(values).alias("band"))
    meetings = bands.groupBy("band").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("met")).where("met > 1")
    near = connected_components(bands.join(meetings, "band").select(
        F.col("content").alias("a"), F.col("first").alias("b")))

    # Neighbourhoods are cut into blocks, and every two blocks meet once.
    size = near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = near.join(size, "component").select(F.col("node").alias("content"), "component", "blocks", block.alias("own"))
    paired = placed.select("content", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = paired.select("content", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                          (F.col("own") > F.col("other")).cast("int").alias("side"))
    # Only texts with neighbours are read once more, for their full sets.
    texts = given.join(members.join(placed, "content", "left_semi").select("doc_id", "content"), "doc_id")
    found = stored(dealt.join(texts.join(members.select("content", "copies", "signature"), "content"), "content")
                   .groupBy("component", "one", "two").applyInPandas(
        _link_block(threshold, tolerance, n), "content long, leader long, links long"), "links")

    edges = found.select(F.col("content").alias("a"), F.col("leader").alias("b"))
    in_class = members.select("content", "doc_id", "copies").join(
        connected_components(edges), F.col("content") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "content"))
    classes = in_class.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    judged = in_class.join(classes, "component").join(links, "content", "left").select(
        "content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signatures.select("doc_id", "content").join(judged, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each class stays."""
    judged = near_duplicates(docs, **options).where("doc_id != class_id").select(
        F.col("doc_id").alias("copy_id")).distinct()
    packed = docs.select(F.struct("*").alias("row"))
    return packed.join(judged, F.col("row.doc_id") == F.col("copy_id"), "left_anti").select("row.*")


def expected_miss(similarity: float) -> float:
    """Probability that a pair of the given similarity shares no band of MinHash values."""
    return math.pow(1 - similarity ** BAND_ROWS, BANDS)


def pruning_miss(similarity: float, threshold: float = 0.8, tolerance: float = TOLERANCE) -> float:
    """Probability that a pair of the given similarity is dropped in any step of the comparison."""
    step = np.array([math.comb(STEP, m) * similarity ** m * (1 - similarity) ** (STEP - m) for m in range(STEP + 1)])
    alive, missed = np.ones(1), 0.0  # probability of each number of matches so far
    for needed in fewest_matches(threshold, tolerance):
        alive = np.convolve(alive, step)
        missed += float(alive[:needed].sum())
        alive[:needed] = 0
    return missed

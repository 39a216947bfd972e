"""Removal of passages that a document repeats from earlier documents, by pairwise alignment.

Passages move between documents without regard to line breaks, so texts are first
wrapped anew: a line is a run of words, and the words alone decide where lines
start. Any passage of ``least_words`` words holds at least one whole line, and the
same ones wherever it stands.

1. Each line links its later documents to the first document that holds it. So does
   each line together with the words before it or after it, which is rarer.
2. Linked documents are aligned by patience diff: lines that are unique on both
   sides and in the same order anchor the alignment, and each grows word by word at
   both ends. What stays open is aligned again, so passages in another order count.
3. Aligned blocks of at least ``least_words`` words are deleted from the later document.

Long documents are aligned in sections, which overlap enough to lose no passage.
A line that many documents share costs each of them one link, never a link to all
others. What this can miss are a few words where two passages meet that only a
later document holds side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

WORD = re.compile(r"\S+")
#: Whether a code point is white space; none is from the last entry on.
IS_SPACE = np.array([chr(i).isspace() for i in range(0x3002)])
#: Words by which the sections of a long document advance.
SECTION_WORDS = 1024
#: Lines held by more than this share of all are looked up in a broadcast table, which so has 10,000 rows at most.
COMMON_SHARE = 1e-4


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word: a polynomial of its code points, computed for all words at once."""
    try:  # code points of one byte are the quicker ones
        points = np.frombuffer(text.encode("latin-1"), dtype=np.uint8)
        is_space = IS_SPACE.take(points)
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        is_space = IS_SPACE.take(points, mode="clip")
    letters = np.zeros(len(points) + 2, dtype=bool)
    np.logical_not(is_space, out=letters[1:-1])
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), 0xA24BAED4963EE407, dtype=np.uint64))
    places = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    return np.add.reduceat((points[letters[1:-1]] + np.uint64(1)) * powers.take(places), starts)


def over_runs(values: np.ndarray, length: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every run of ``length`` values, by doubling; the two halves of a run may overlap."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = join(values[:-step], values[step:])
        size += step
    return values


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in this order."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(32)
    return out


def line_runs(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of half ``least_words`` words, and for every window of ``least_words`` its lowest one.

    The runs with the lowest hash of a window are the lines of a text.
    """
    inner = (least_words + 1) // 2
    runs = over_runs(words, inner, joined_hash)
    return runs, over_runs(runs, least_words - inner + 1, np.minimum)


def sections(text: str, least_words: int) -> Iterator[tuple]:
    """The sections of a text: place of the first word, lines, lines with the words before and after, hashes of words.

    The three kinds of lines are arrays of hashes, one entry for each line. Where too few words stand
    beside a line, its own hash takes their place.
    A section also holds the words around it that a window with one of its lines can reach.
    """
    words = word_hashes(text)
    if len(words) < least_words:
        return
    runs, lowest = line_runs(words, least_words)
    reach = len(runs) - len(lowest)
    windows = joined_hash(runs[:len(lowest)], runs[reach:])
    short = (words >> np.uint64(32)).astype("<u4")
    for start in range(0, len(lowest), SECTION_WORDS):
        own = lowest[start:start + SECTION_WORDS]
        places = start + np.flatnonzero(np.isin(runs[start:start + len(own) + reach], own))
        line = runs[places]
        after = np.where(places < len(windows), windows.take(places, mode="clip"), line)
        before = np.where(places >= reach, windows.take(places - reach, mode="clip"), line)
        single = np.unique(joined_hash(before, after), return_index=True)[1]
        first = max(0, start - least_words)
        yield first, *(x[single].view(np.int64) for x in (line, before, after)), short[first:start + SECTION_WORDS + 2 * least_words].tobytes()


def rising(values: list[int]) -> list[int]:
    """Places of a longest strictly rising subsequence, by patience sorting."""
    tops, places, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(places[pile - 1] if pile else -1)
        tops[pile:pile + 1], places[pile:pile + 1] = [value], [i]
    found, at = [], places[-1] if places else -1
    while at >= 0:
        found.append(at)
        at = before[at]
    return found[::-1]


def common_blocks(earlier: np.ndarray, later: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Start and end in ``later`` of the blocks of at least ``least_words`` words that ``earlier`` holds too.

    Both are arrays of word hashes. Each turn of the patience diff takes the lines
    still open that are unique on both sides; once there are none, all open lines,
    each with its first place in ``earlier``.
    """
    sides = []
    for words in (earlier, later):
        runs, lowest = line_runs(words.astype(np.uint64), least_words)
        places = np.flatnonzero(np.isin(runs, lowest))
        sides.append((runs[places], places))
    (left, left_at), (right, right_at) = sides
    lines, first, times = np.unique(left, return_index=True, return_counts=True)
    found = np.minimum(np.searchsorted(lines, right), len(lines) - 1)
    shared = lines[found] == right
    right, right_at, found = right[shared], right_at[shared], found[shared]
    match_at, is_single = left_at[first[found]], times[found] == 1
    blocks = []
    while len(right):
        _, kind, count = np.unique(right, return_inverse=True, return_counts=True)
        unique = np.flatnonzero(is_single & (count[kind] == 1))
        anchors = unique if len(unique) else np.arange(len(right))
        is_open = np.ones(len(right), dtype=bool)
        for i in anchors[rising(match_at[anchors].tolist())]:
            if not is_open[i]:
                continue
            a, b = int(match_at[i]), int(right_at[i])
            back = min(a, b)
            differs = np.flatnonzero(earlier[a - back:a] != later[b - back:b])
            start = b - back + int(differs[-1]) + 1 if len(differs) else b - back
            ahead = min(len(earlier) - a, len(later) - b)
            differs = np.flatnonzero(earlier[a:a + ahead] != later[b:b + ahead])
            end = b + (int(differs[0]) if len(differs) else ahead)
            # Lines that reach over an end of the block stay open.
            is_open &= (right_at < start) | (right_at + (least_words + 1) // 2 > end)
            is_open[i] = False
            if end - start >= least_words:
                blocks.append((start, end))
        right, right_at, match_at, is_single = (x[is_open] for x in (right, right_at, match_at, is_single))
    return blocks


def without_blocks(text: str, blocks: list | None, least_words: int) -> tuple[str, int]:
    """``text`` without the given blocks of words (None: all words), and how many words went.

    A single word at an end of a cut that belongs to a line of other text matches
    by chance and stays, if enough words are cut without it. Of the white space on
    both sides of a cut the side with more line breaks stays.
    """
    places = [m.span() for m in WORD.finditer(text)]
    new_line = lambda i: "\n" in text[places[i - 1][1]:places[i][0]]
    if blocks is None:
        return "", len(places)
    gone = np.zeros(len(places) + 2, dtype=bool)
    for block in blocks:
        gone[block["start"] + 1:block["end"] + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    kept, done, removed = [], 0, 0
    for first, end in zip(edges[::2], edges[1::2]):
        if end - first > least_words and first and new_line(first + 1) and not new_line(first):
            first += 1
        if end - first > least_words and end < len(places) and new_line(end - 1) and not new_line(end):
            end -= 1
        removed += end - first
        before = places[first - 1][1] if first else 0
        after = places[end][0] if end < len(places) else len(text)
        gaps = text[before:places[first][0]], text[places[end - 1][1]:after]
        if first and end < len(places):
            gap = max(gaps, key=lambda g: g.count("\n"))
        else:
            gap = gaps[1] if first else gaps[0]
        kept += [text[done:before], gap]
        done = after
    return "".join([*kept, text[done:]]), removed


def look_up(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` joined by ``key`` to a stored ``table`` with one row per key and ``n``, how many rows have the key.

    Common keys are looked up without a shuffle, so none of them fills a task.
    """
    common = (table.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE
    found = rows.join(F.broadcast(table.where(F.col("n") > common)), "key", "left")
    return found.where("n is not null").unionByName(
        found.where("n is null").select(*rows.columns).join(table.where(F.col("n") <= common), "key"))


def repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What to delete: ``doc_id, text_hash, blocks`` for every document with repeated passages.

    ``blocks`` holds ``start`` and ``end`` (exclusive) of each passage, counted in
    words from 0; they may overlap. It is null when the whole text is a copy of an
    earlier one.
    """
    @F.pandas_udf("array<struct<start int, line array<long>, before array<long>, after array<long>, words binary>>")
    def sectioned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("start", "line", "before", "after", "words"), s)) for s in sections(text, least_words)]
                             for text in batch], dtype=object)

    @F.pandas_udf("array<struct<start int, end int>>")
    def aligned(earlier: pd.Series, later: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": at + a, "end": at + b} for a, b in common_blocks(
            np.frombuffer(left, "<u4"), np.frombuffer(right, "<u4"), least_words)]
            for left, right, at in zip(earlier, later, starts)], dtype=object)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Documents are told apart by id and text.
    given = docs.select(F.struct(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("doc"),
                        text.alias("text"))
    parts = stored(given.select("doc", F.explode(sectioned("text")).alias("s")).select(
        F.struct("doc", "s.start").alias("part"), F.arrays_zip("s.line", "s.before", "s.after").alias("lines"), "s.words"),
        "passage-sections", compression="zstd")
    # Copies go on as one: the first document with a text stands for all.
    found = parts.where("part.start = 0").select("part.doc")
    texts = found.groupBy("doc.text_hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    copies = found.join(texts.where("first != last"), F.col("doc.text_hash") == F.col("text_hash")).where(
        "doc != first").select("doc").distinct()
    lines = parts.select("part", F.explode("lines").alias("l"))
    who = F.xxhash64("part.doc")
    shared = stored(lines.groupBy(F.col("l.line").alias("key")).agg(
        F.min(who).alias("one"), F.max(who).alias("other"), F.count(F.lit(1)).alias("n")).where("one != other").select(
        "key", "n"), "passage-lines")
    keys = stored(look_up(lines.select("part", "l.before", "l.after", F.col("l.line").alias("key")), shared).select(
        "part", F.explode(F.array_distinct(F.array("key", "before", "after"))).alias("key")), "passage-keys")
    holders = stored(keys.groupBy("key").agg(F.min("part").alias("first"), F.max("part.doc").alias("last"),
                                             F.count(F.lit(1)).alias("n")).where("first.doc != last").select(
        "key", "first", "n"), "passage-holders")
    links = look_up(keys, holders).select("part", "first")
    links = links.where("first.doc != part.doc").distinct().join(
        copies.select(F.col("doc").alias("copy")), F.col("part.doc") == F.col("copy"), "left_anti")
    # A first document with very many links meets them in bundles.
    bundles = stored(links.groupBy("first", F.pmod(F.xxhash64("part"), F.lit(4096)).alias("bundle")).agg(
        F.collect_list("part").alias("parts")), "passage-links")
    linked = bundles.select(F.explode(F.array_append("parts", F.col("first"))).alias("part")).distinct()
    words = stored(parts.select("part", "words").join(linked, "part", "left_semi").dropDuplicates(["part"]), "passage-words")
    pairs = bundles.join(words.select(F.col("part").alias("first"), F.col("words").alias("earlier")), "first").select(
        F.explode("parts").alias("part"), "earlier").join(words, "part")
    blocks = pairs.select("part.doc", F.explode(aligned("earlier", "words", "part.start")).alias("block"))
    later = blocks.groupBy("doc").agg(F.collect_set("block").alias("blocks"))
    return later.unionByName(copies.withColumn("blocks", F.lit(None).cast(later.schema["blocks"].dataType))).select(
        "doc.*", "blocks")


def cut_repeated_passages(docs: DataFrame, least_words: int = 50, clean_col: str = "clean_text",
                          removed_col: str = "removed_words") -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) and what stays of each text without repeated passages.

    Adds ``clean_col`` and ``removed_col``, the number of words deleted. The first
    document with a passage keeps it. Words are what stands between white space;
    how much white space doesn't count, letter case and punctuation do.

    Defined cases: a null or empty text repeats nothing. Rows equal in id and text
    are one document, and rows of one id with different texts come in a fixed
    order. Passages below ``least_words`` words stay, and so do those that only
    the document itself repeats. Other columns stay as they are.
    """
    @F.pandas_udf("text string, words long")
    def cut(texts: pd.Series, blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if text is None else without_blocks(text, at, least_words)
                             for text, at in zip(texts, blocks)], columns=["text", "words"])

    cuts = repeated_passages(docs, least_words).select(
        F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "blocks")
    packed = docs.select(F.struct("*").alias("row"))
    joined = packed.join(cuts, F.col("row.doc_id").eqNullSafe(F.col("cut_id"))
                         & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("cut_hash")), "left")
    # Only texts with something to cut are handed over.
    is_cut = F.col("cut_hash").isNotNull()
    done = joined.select("row", is_cut.alias("is_cut"), cut(F.when(is_cut, F.col("row.text")), "blocks").alias("cut"))
    return done.select("row.*", F.when(F.col("is_cut"), F.col("cut.text")).otherwise(F.col("row.text")).alias(clean_col),
                       F.col("cut.words").alias(removed_col))


def drop_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """The rows of ``docs`` with their texts cut by :func:`cut_repeated_passages`.

    A document of which nothing but white space is left is dropped. ``n_chars``,
    where there is one, follows the text.
    """
    cut = cut_repeated_passages(docs, least_words, "_clean_text", "_removed_words")
    left = cut.where((F.col("_removed_words") == 0) | F.col("_clean_text").rlike(r"\S"))
    changed = {"text": F.col("_clean_text"), "n_chars": F.when(
        F.col("_removed_words") > 0, F.char_length("_clean_text")).otherwise(F.col("n_chars"))
        if "n_chars" in docs.columns else None}
    return left.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])

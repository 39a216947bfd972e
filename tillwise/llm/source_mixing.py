"""Mixing the sources of a corpus to target weights.

The words of each source are packed end to end into blocks of fixed length.
A mix is a sequence of slots dealt over output shards, each slot taking one
block. How many slots of a source go to each shard is a multinomial draw of that
source's total, so that the mix meets its targets exactly and no source is
repeated beyond its limit. The running number of a slot within
its source is mapped through a pseudorandom permutation of that source's block
numbers, a new one for each pass, and the blocks are joined by number.

All draws and permutations come from a seed and from block numbers alone:
another run, or a task run again, takes the same blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slots that one row of the slot table is unfolded into at a time.
SLOT_RUN = 1 << 16


@dataclass
class SourceTarget:
    """One source's size in words, the words the mix should take of it, and its number."""

    source: str | None
    number: int
    size: int
    target: float


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1),
                   most_repeats: float = 3.0) -> list[SourceTarget]:
    """Splits the total size over the sources by weight, at most ``most_repeats`` times each size.

    Sources are taken in code-point order with null last; weights repeat along
    that order. What a full source cannot take is shared among the others by
    weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = dict.fromkeys(names, 0.0)
    open_names, left = [s for s in names if sizes[s] > 0], float(sum(sizes.values()))
    while open_names:
        total = sum(weight[s] for s in open_names)
        full = [s for s in open_names if left * weight[s] / total > most_repeats * sizes[s]]
        if not full:
            targets.update({s: left * weight[s] / total for s in open_names})
            break
        for s in full:
            targets[s] = most_repeats * sizes[s]
            left -= targets[s]
            open_names.remove(s)
    return [SourceTarget(s, i, sizes[s], targets[s]) for i, s in enumerate(names)]


def shard_draws(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots per output shard (rows) and source (columns): multinomial draws that add up to ``slots``.

    Each slot of a source falls into any shard with equal chance, so every shard's
    mix is a random draw at the target weights, and totals are met whatever their size.
    """
    draw, chance = np.random.default_rng(seed), np.full(shards, 1 / shards)
    return np.column_stack([draw.multinomial(n, chance) for n in slots]) if slots else np.zeros((shards, 0), dtype=np.int64)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` mapped through a pseudorandom permutation of ``range(size)`` chosen by ``key``.

    A four-round Feistel network permutes the next power of four; results
    beyond ``size`` go through it again until they fall inside.
    """
    out = index.astype(np.uint64).copy()
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    size, key = size.astype(np.uint64), key.astype(np.uint64)
    open_rows = np.arange(len(out))
    while len(open_rows):
        h, m, k = half[open_rows], mask[open_rows], key[open_rows]
        left, right = out[open_rows] >> h, out[open_rows] & m
        for step in range(4):
            mixed = (right + k + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[open_rows] = (left << h) | right
        open_rows = open_rows[out[open_rows] >= size[open_rows]]
    return out.astype(np.int64)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3.0,
             block_words: int = 256, shards: int = 64, seed: int = 17, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Which words of which documents the mix takes, and into which output shard.

    Returns one row per document: ``doc_id, text_hash, source, size, source_size,
    target`` (of its source) and ``takes``, an array of ``shard, slot, turn,
    first_word, words``: the run of words taken by one slot in the ``turn``-th
    pass over the source.

    The last slot of a source is cut to the target, so a source's taken words
    equal its rounded target. The list of sources is small and handled by the
    driver; everything per document or block stays distributed, and a source
    holding most rows is packed in many chunks.

    Defined cases: a null text has no words and is never taken. Null is a source
    of its own, the last one. Repeated rows are packed each on their own. Texts
    of any length span as many blocks as they need. Other columns are ignored.
    """
    sized = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")),
        "document-sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    plan = source_targets({s: size for s, (size, _) in totals.items()}, weights, most_repeats)
    table = sized.sparkSession.createDataFrame(
        [(p.source, p.number, p.size, float(p.target)) for p in plan],
        "plan_source string, number int, source_size long, target double")

    # Pack: documents in chunks by hash, chunks end to end, so no window holds a whole source.
    chunks = max(1, math.ceil(sum(n for _, n in totals.values()) / 20000))
    chunked = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("plan_source"))).drop(
        "plan_source").withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)))
    in_chunk = Window.partitionBy("number", "chunk").orderBy("doc_id", "text_hash")
    inside = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunked.groupBy("number", "chunk").agg(F.sum("size").alias("words")).select(
        "number", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("chunk_start"))
    packed = (chunked.withColumn("inner_start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .withColumn("place", F.row_number().over(in_chunk))
              .join(offsets, ["number", "chunk"])
              .withColumn("start", F.col("chunk_start") + F.col("inner_start")))
    touched = packed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block_words),
        F.floor((F.col("start") + F.col("size") - 1) / block_words)))))

    slots = _slots(docs, plan, block_words, shards, seed).select(
        F.col("number").alias("slot_number"), F.col("block").alias("slot_block"), "shard", "slot", "turn", "words")
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    take = F.struct("shard", "slot", "turn", (first - F.col("start")).alias("first_word"),
                    (last - first).alias("words"))
    joined = touched.join(slots, (F.col("number") == F.col("slot_number"))
                          & (F.col("block") == F.col("slot_block")), "left")
    row = ["doc_id", "text_hash", "source", "size", "source_size", "target", "number", "chunk", "place", "start"]
    return joined.groupBy(*row).agg(F.array_sort(F.collect_list(
        F.when(F.col("slot").isNotNull() & (last > first), take))).alias("takes")).drop(
            "number", "chunk", "place", "start")


def _slots(docs: DataFrame, plan: list[SourceTarget], block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: ``number, block, shard, slot, turn, words``."""
    passes = {p.number: -(-p.size // block_words) for p in plan}
    # A pass over a source takes all its blocks; the last, short block always comes last in a pass.
    needed = []
    for p in plan:
        whole, rest = divmod(round(p.target), p.size) if p.size else (0, 0)
        needed.append(whole * passes[p.number] + -(-rest // block_words))
    draws = shard_draws(needed, shards, seed)
    starts = np.cumsum(draws, axis=0) - draws
    rows = [(p.number, p.size, round(p.target), passes[p.number], shard, int(starts[shard, i]), int(n))
            for shard in range(shards) for i, (p, n) in enumerate(zip(plan, draws[shard])) if n]
    runs = docs.sparkSession.createDataFrame(
        rows, "number int, source_words long, goal long, blocks long, shard int, first long, n long")

    @F.pandas_udf("long")
    def permuted_block(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    spread = runs.withColumn("from", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("n") - 1, F.lit(SLOT_RUN).cast("long")))).repartition("number", "shard", "from")
    each = spread.withColumn("index", F.explode(F.sequence(
        F.col("first") + F.col("from"), F.col("first") + F.least(F.col("n"), F.col("from") + SLOT_RUN) - 1)))
    turn, at = F.floor(F.col("index") / F.col("blocks")), F.col("index") % F.col("blocks")
    full = F.floor(F.col("source_words") / block_words)
    left = F.col("goal") - turn * F.col("source_words") - at * block_words
    length = F.least(F.lit(block_words), F.col("source_words") - at * block_words, left)
    return each.select(
        "number", "shard", F.col("index").alias("slot"), turn.cast("int").alias("turn"),
        F.when(at >= full, at).otherwise(permuted_block(
            F.least(at, F.greatest(full - 1, F.lit(0))), F.greatest(full, F.lit(1)),
            F.xxhash64(F.lit(seed), "number", turn))).alias("block"), length.alias("words"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus as rows of ``docs``: one for each document and pass that took words of it.

    ``text`` holds the words taken, with the white space before each; a document
    taken whole keeps its exact text. ``n_chars`` follows the text. Documents of
    which the mix takes nothing are gone. ``options`` are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, **options).where(F.size("takes") > 0).dropDuplicates(["doc_id", "text_hash", "source"])
    turns = plan.select(
        F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"),
        F.col("source").alias("mix_source"), F.col("size").alias("mix_size"),
        F.explode(F.array_distinct(F.transform("takes", lambda t: t["turn"]))).alias("mix_turn"), "takes",
    ).withColumn("mix_takes", F.array_sort(F.transform(
        F.filter("takes", lambda t: t["turn"] == F.col("mix_turn")),
        lambda t: F.struct(t["first_word"].alias("first_word"), t["words"].alias("words"))))).drop("takes")
    packed = docs.select(F.struct("*").alias("row"))
    joined = packed.join(turns, F.col("row.doc_id").eqNullSafe(F.col("mix_id"))
                         & (F.xxhash64("row.text") == F.col("mix_hash"))
                         & F.col("row.source").eqNullSafe(F.col("mix_source")))
    taken = F.aggregate("mix_takes", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    words = F.regexp_extract_all("row.text", F.lit(r"(?s)[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"),
                                 F.lit(0))
    cut = F.element_at(F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        "mix_takes", lambda t: F.slice(w, (t["first_word"] + 1).cast("int"), t["words"].cast("int")))), "")), 1)
    text = F.when(taken == F.col("mix_size"), F.col("row.text")).otherwise(cut)
    mixed = joined.withColumn("mix_text", text)
    changed = {"text": F.col("mix_text"), "n_chars": F.char_length("mix_text").cast("long")}
    return mixed.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])

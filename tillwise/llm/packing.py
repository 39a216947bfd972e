"""Packs documents into as few sequences of fixed length as possible, by linear grouping.

Long documents are cut into whole sequences and one rest. What remains is bin
packing with lengths below the sequence length, so however many documents there
are, a table of their number at each length says all that a plan needs:

1. Large lengths are dealt, from the longest down, into groups of equal number,
   and rounded up to the longest of their group. Few sizes are left.
2. The best mix of configurations (how many of each size share a sequence) is
   found by column generation.
3. Actual lengths take the places of their group's size, and small ones are
   best-fitted, longest first, into the room that is left.

Sequences that hold the same lengths form one class. Documents of a length are
numbered over the whole table, and their number says which place is theirs.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.byte_pair_codec import SPLIT_PATTERN, pieces
from tillwise.llm.storage import stored
from tillwise.llm.token_files import byte_letters, id_width

#: Number of sizes that large lengths are rounded up to.
GROUPS = 64
#: Lengths from this share of a sequence on are large. Which share is best depends on how many
#: small documents there are to fill the room that rounding leaves, so each is tried.
LARGE_SHARES = (1 / 2, 1 / 3, 1 / 5)
#: Bytes of ids after which a task hands over what it has.
HAND_OVER_BYTES = 1 << 23

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


@dataclass
class SequenceClass:
    """Sequences with the same content: ``parts`` lists lengths and how often each occurs."""

    count: int
    room: int
    parts: list[tuple[int, int]] = field(default_factory=list)

    def with_part(self, count: int, length: int, copies: int) -> SequenceClass:
        return SequenceClass(count, self.room - length * copies, [*self.parts, (length, copies)])


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``capacity``, by dynamic programming over its number of items."""
    value, choices = np.zeros(capacity + 1), []
    before = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(capacity // int(sizes.min())):
        gained = np.where(before >= 0, value[np.maximum(before, 0)] + worth, -1.0)
        choice = gained.argmax(axis=1)
        best = gained[np.arange(capacity + 1), choice]
        better = best > value + 1e-12
        if not better.any():
            break
        value = np.where(better, best, value)
        choices.append(np.where(better, choice, -1))
    taken, room = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            taken[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(taken @ worth), taken


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Configurations (items of each size) and whole numbers of sequences that hold no more than ``demand``.

    The linear programme is solved by column generation until at most one sequence,
    or one in ten thousand, could still be saved.
    """
    basis = np.diag(capacity // sizes).astype(float)
    while True:
        inverse = np.linalg.inv(basis)
        amount = inverse @ demand
        value, column = _best_configuration(sizes, np.maximum(inverse.sum(axis=0), 0), capacity)
        if value <= 1 + 1e-9 or amount.sum() * (1 - 1 / value) < max(1.0, 1e-4 * amount.sum()):
            break
        step = inverse @ column
        ratios = np.where(step > 1e-9, np.maximum(amount, 0) / np.maximum(step, 1e-9), np.inf)
        basis[:, ratios.argmin()] = column
    left = demand.astype(np.int64).copy()
    for column, n in zip(basis.T.astype(np.int64), amount):
        used = column > 0
        n = min(int(n + 1e-6), int((left[used] // column[used]).min()))
        if n > 0:
            left -= n * column
            yield column, n


def _grouped(lengths: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """``(length, number)`` pairs, longest first, dealt into groups of equal number."""
    total = sum(n for _, n in lengths)
    ends = [total * (i + 1) // groups for i in range(groups)]
    out, seen, at = [[]], 0, 0
    for length, n in lengths:
        while n:
            while seen == ends[at]:
                at += 1
                out.append([])
            take = min(n, ends[at] - seen)
            out[-1].append([length, take])
            seen, n = seen + take, n - take
    by_size: dict[int, list[list[int]]] = defaultdict(list)
    for group in filter(None, out):
        by_size[group[0][0]] += group
    return list(by_size.values())


def _substitute(column: np.ndarray, n: int, groups: list[list[list[int]]], capacity: int) -> Iterator[SequenceClass]:
    """``n`` sequences of a configuration with the next actual lengths of each group in its places."""
    places = [g for g, copies in zip(groups, column) for _ in range(copies)]
    while n:
        heads, need = [g[0] for g in places], defaultdict(int)
        for head in heads:
            need[id(head)] += 1
        run = min(n, *(max(1, head[1] // need[id(head)]) for head in heads))
        one = SequenceClass(run, capacity)
        if any(head[1] < need[id(head)] for head in heads):  # a run ends within this sequence
            for group in places:
                one = one.with_part(1, group[0][0], 1)
                group[0][1] -= 1
                if not group[0][1]:
                    group.pop(0)
        else:
            for head in {id(h): h for h in heads}.values():
                one = one.with_part(run, head[0], need[id(head)])
                head[1] -= run * need[id(head)]
            for group in groups:
                if group and not group[0][1]:
                    group.pop(0)
        n -= one.count
        yield one


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[SequenceClass]:
    """Classes of sequences that together hold ``counts[length]`` pieces of every length up to ``capacity``."""
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    best: list[SequenceClass] = []
    for share in LARGE_SHARES:
        plan = _plan(counts, capacity, groups, capacity * share)
        if not best or sum(one.count for one in plan) < sum(one.count for one in best):
            best = plan
        if sum(one.count for one in best) == least:
            break
    return best


def _plan(counts: dict[int, int], capacity: int, groups: int, large_from: float) -> list[SequenceClass]:
    done = [SequenceClass(n, capacity).with_part(n, length, 1) for length, n in counts.items() if length == capacity and n]
    falling = sorted(((length, n) for length, n in counts.items() if length < capacity and n), reverse=True)
    large = [(length, n) for length, n in falling if length >= large_from]
    waiting = defaultdict(int, {length: n for length, n in falling if length < large_from})
    open_classes: dict[int, list[SequenceClass]] = defaultdict(list)
    if large:
        dealt = _grouped(large, groups)
        sizes = np.array([g[0][0] for g in dealt])
        demand = np.array([sum(n for _, n in g) for g in dealt])
        for column, n in configurations(sizes, demand, capacity):
            for one in _substitute(column, n, dealt, capacity):
                open_classes[one.room].append(one)
        for length, n in (run for group in dealt for run in group):
            waiting[length] += n
    for length in sorted(waiting, reverse=True):
        left = waiting[length]
        for room in range(length, capacity):  # the tightest room first
            fit = room // length
            while left and open_classes[room]:
                one = open_classes[room].pop()
                filled = min(one.count, left // fit)
                if filled:
                    full = one.with_part(filled, length, fit)
                    open_classes[full.room].append(full)
                    left -= filled * fit
                if filled < one.count:  # fewer than ``fit`` are left: they share one sequence
                    rest = one.count - filled
                    if left:
                        last = one.with_part(1, length, left)
                        open_classes[last.room].append(last)
                        rest, left = rest - 1, 0
                    if rest:
                        open_classes[room].append(SequenceClass(rest, one.room, one.parts))
            if not left:
                break
        fit = capacity // length
        for n, copies in ((left // fit, fit), (min(left % fit, 1), left % fit)):
            if n:
                new = SequenceClass(n, capacity).with_part(n, length, copies)
                open_classes[new.room].append(new)
    return done + [one for room in sorted(open_classes) for one in open_classes[room]]


@dataclass
class Places:
    """Where the pieces of each length go, by their number among all pieces of that length."""

    keys: np.ndarray  # length and first number of each run of places, in one integer
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 42 | number

    @classmethod
    def of(cls, classes: list[SequenceClass]) -> Places:
        runs, taken, sequence = [], defaultdict(int), 0
        for one in classes:
            offset = 0
            for length, copies in one.parts:
                runs.append((length, taken[length], copies, sequence, offset))
                taken[length] += one.count * copies
                offset += length * copies
            sequence += one.count
        table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
        return cls(cls.key(table[:, 0], table[:, 1]), table[:, 2], table[:, 3], table[:, 4], table[:, 0])

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        wanted = self.key(length, number)
        run = np.searchsorted(self.keys, wanted, side="right") - 1
        nth = wanted - self.keys[run]
        return self.sequence[run] + nth // self.copies[run], self.offset[run] + nth % self.copies[run] * length


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> tiktoken.Encoding:
    """A byte-level vocabulary file whose ids follow its merges, which gives the same ids as its own library, faster."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every text and the end id, cut into pieces of at most ``capacity``; only the first is shorter.

    ``nth`` numbers the pieces of equal length within their ``part`` of the table. Ids
    are little-endian integers in the format that :func:`id_width` names.
    """
    width = id_width(tokenizer_file, end_id)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rpartition("/")[2]
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(file_name), TaskContext.get().partitionId()
        seen, rows, held = np.zeros(capacity + 1, dtype=np.int64), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id = doc_id.as_py()
                ids = np.concatenate([*(encoder.encode_to_numpy(p, disallowed_special=()) for p in pieces(text.as_py())),
                                      [end_id]]).astype(width)
                first = (len(ids) - 1) % capacity + 1
                for number, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if number else 0
                    rows.append((doc_id, number, start, end - start, ids[start:end].tobytes(), part, seen[end - start]))
                    seen[end - start] += 1
                held += ids.nbytes
                if held > HAND_OVER_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(
        cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence of at most ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, piece, start, length, ids,
    sequence_id, offset``; the pieces of a sequence follow each other without gaps.
    Special tokens' strings in a text are ordinary text.

    Defined cases: a null or empty text has only the end id. Repeated rows are packed
    each on their own. Texts of any length are taken whole. An empty table gives an
    empty result. Other columns are ignored.
    """
    cut = stored(token_pieces(docs, tokenizer_file, end_id, capacity), "token-pieces")
    by_part = cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places.of(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (cut.join(starts, ["part", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces joined to whole sequences."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))

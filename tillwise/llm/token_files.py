"""Token ids in compact binary files: canonical, length-limited Huffman codes from global counts.

Documents are tokenised, put in ascending id order and packed into blocks of
whole documents. A block holds its documents' ids as one bit string, coded with
a single code for the whole corpus, and the bit offset of every 256th id. A
reader needs only the code lengths (the canonical order gives the codes) and
one block: it looks up many places of the block in a table at once, each place
starting from its own checkpoint.

The format is a folder with two Parquet tables, ``lengths`` (the code) and
``blocks``, so any store that Spark reaches can hold it.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

#: Ids between two bit-offset checkpoints.
CHECKPOINT_EVERY = 256
#: A block is closed after the document that brings it to this many ids.
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Characters of text whose new words are learned in one go.
LEARN_CHARS = 1 << 20

#: A lower-case word before an ASCII sign or the end; else whatever stands up to the next space.
#: The tokeniser never joins characters across these places.
UNIT = re.compile(r"[a-zß-öø-ÿ]++(?=[\x00-@\[-`{-\x7f]|$)|[^ \n]+")
#: The lower-case words in a list parted by spaces.
PLAIN = re.compile(r"(?<![^ ])[a-zß-öø-ÿ]++(?![^ ])")

BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
                "checkpoints array<long>, payload binary")


@lru_cache(maxsize=2)
def _tokenizer(file_name: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(file_name))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids of many plain words in one call, for a vocabulary that marks word ends with ``</w>``.

    A line feed stands for the mark. The vocabulary lists every letter with and
    without the mark before all merges, and merges in order, so its ids are ranks.
    """

    def __init__(self, tokenizer):
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks, self.ends = {}, np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                stem = token.removesuffix("</w>")
                self.ends[rank] = stem != token
                ranks[bytes(map(byte_of.__getitem__, stem)) + b"\n" * (stem != token)] = rank
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each word's ids end."""
        ids = self.encoding.encode_to_numpy("".join(f"{word}\n" for word in words), disallowed_special=())
        return ids, np.flatnonzero(self.ends[ids]) + 1


class WordIds(dict):
    """Ids, as bytes, of the words seen so far and of the units that others consist of."""

    def __init__(self, tokenizer, width: str):
        super().__init__()
        self.tokenizer, self.width, self.plain = tokenizer, width, WordEncoder(tokenizer)

    def _learn(self, units: Iterable[str]) -> None:
        """Plain words only need the vocabulary's merges; the library prepares all others first."""
        new = dict.fromkeys(unit for unit in units if unit not in self)
        plain = PLAIN.findall(" ".join(new))
        if plain:
            self._remember(plain, *self.plain.encode(plain))
        others = [unit for unit in new if unit not in self]
        if others:
            ids = [e.ids for e in self.tokenizer.encode_batch(others, add_special_tokens=False)]
            self._remember(others, np.array([i for one in ids for i in one]), np.cumsum([len(one) for one in ids]))

    def _remember(self, units: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        joined, size, start = ids.astype(self.width).tobytes(), int(self.width[-1]), 0
        for unit, end in zip(units, (ends * size).tolist()):
            self[unit] = joined[start:end]
            start = end

    @staticmethod
    def _words(text: str) -> list[str]:
        # Lower-casing is what the tokeniser does itself, after composing letters with their marks;
        # Python alone treats a final sigma apart.
        lower = text.lower()
        return (lower if "Σ" not in text and unicodedata.is_normalized("NFC", lower) else text).split(" ")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; new words are learned together for about ``LEARN_CHARS`` characters."""
        held, size = [], 0
        for text in texts:
            held.append(self._words(text))
            size += len(text)
            if size > LEARN_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # Every word is looked up once, and only those not found are gone through again.
        found = [list(map(self.get, words)) for words in texts]
        gaps = [[i for i, ids in enumerate(row) if ids is None] for row in found]
        new = dict.fromkeys(words[i] for words, at in zip(texts, gaps) for i in at)
        # Most words are a single unit, and a unit has the same ids wherever it stands.
        plain = PLAIN.findall(" ".join(new))
        mixed = {word: UNIT.findall(word) for word in new.keys() - set(plain)}
        self._learn(chain(plain, chain.from_iterable(mixed.values())))
        for word, parts in mixed.items():
            self[word] = b"".join(map(self.__getitem__, parts))
        for words, row, at in zip(texts, found, gaps):
            for i in at:
                row[i] = self[words[i]]
            yield b"".join(row)


def id_width(tokenizer_file: str, end_id: int) -> str:
    """The narrower of two number formats that holds all ids of a vocabulary."""
    from tokenizers import Tokenizer

    top = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).values())
    return "<u2" if top < 1 << 16 else "<u4"


def checksum(ids: Column | str, width: str) -> Column:
    """Unsigned CRC-32 of ids given in the format ``width``, taken as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def crc(column: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(one, dtype=width).astype("<u4").tobytes()) for one in column], dtype="int64")

    return crc(ids)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the ids of every whole text and the end id, as little-endian integers of :func:`id_width`."""
    width = id_width(tokenizer_file, end_id)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rpartition("/")[2]
    end = np.array([end_id], dtype=width).tobytes()

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordIds(_tokenizer(file_name), width)
        for batch in texts:
            yield pd.Series([ids + end for ids in words.encode(batch)], dtype=object)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       encode(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("ids"))


def count_ids(encoded: DataFrame, width: str) -> DataFrame:
    """``id, n``: how often each id occurs; every partition counts before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=width))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Huffman code lengths of at most ``longest`` bits, by package-merge; counts must be positive."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes longer than {longest} bits")
    order = np.argsort(counts, kind="stable")
    own = counts[order]
    levels, merged = [], own
    is_package = np.zeros(n, dtype=bool)
    for _ in range(longest):
        levels.append(is_package)
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([own, packages])
        rank = np.argsort(both, kind="stable")
        merged, is_package = both[rank], rank >= n
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_package in reversed(levels):
        packages = int(is_package[:take].sum())
        lengths[order[:take - packages]] += 1
        take = 2 * packages
    return lengths


class CanonicalCode:
    """Codes and decoding table that follow from ids and their code lengths alone."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order], lengths[order]
        self.longest = int(self.lengths.max(initial=1))
        # Each code covers a run of the table of all bit strings of the longest length.
        width = np.int64(1) << (self.longest - self.lengths)
        starts = np.cumsum(width) - width
        top = int(ids.max(initial=0)) + 1
        self.code_of, self.length_of = np.zeros(top, dtype=np.uint64), np.zeros(top, dtype=np.int64)
        self.code_of[self.ids] = starts >> (self.longest - self.lengths)
        self.length_of[self.ids] = self.lengths
        self.table = np.zeros(1 << self.longest, dtype=np.int64)
        filled = np.repeat(self.ids << 6 | self.lengths, width)
        self.table[:len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bit string and the bit offset of every checkpoint."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        # Every code lies within two neighbouring 64-bit words.
        words = np.zeros(int(ends[-1]) // 64 + 2, dtype=np.uint64)
        codes, at = self.code_of[ids], offsets >> 6
        room = 64 - (offsets & 63) - lengths
        head = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(at, prepend=-1))
        words[at[first]] = np.bitwise_or.reduceat(head, first)
        over = np.flatnonzero(room < 0)  # at most one code reaches over each word's end
        words[at[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), offsets[::CHECKPOINT_EVERY]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """All ids of a block; the runs between checkpoints are decoded side by side."""
        words = np.append(np.frombuffer(payload, dtype=">u8").astype(np.uint64), np.uint64(0))
        out = np.zeros((CHECKPOINT_EVERY, len(checkpoints)), dtype=np.uint32)
        at = checkpoints.astype(np.int64)
        last_bit = 64 * (len(words) - 2)
        down = np.uint64(64 - self.longest)
        for step in range(CHECKPOINT_EVERY):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            bits = words[word] << shift | (words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift)
            found = self.table[(bits >> down).astype(np.int64)]
            out[step] = found >> 6
            at = np.minimum(at + (found & 63), last_bit)  # the last run may end before the others
        return out.T.reshape(-1)[:n_ids]


def write_token_files(encoded: DataFrame, path: str, width: str, longest_code: int = 20) -> None:
    """Writes ``doc_id, ids`` rows in ascending ``doc_id`` order as a coded folder at ``path``.

    ``width`` is the number format of the given ids. Codes have at most ``longest_code``
    bits, or as many as it takes to tell all ids apart with some to spare.
    """
    spark = encoded.sparkSession
    counts = count_ids(encoded, width).toPandas()  # one row per id of the vocabulary
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n, max(longest_code, len(n).bit_length() + 2))
    spark.createDataFrame(pd.DataFrame({"id": ids, "length": lengths}), "id long, length int").coalesce(
        1).write.parquet(f"{path}/lengths")
    shared = spark.sparkContext.broadcast((ids, lengths))  # bounded by the vocabulary

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, block, docs, held = CanonicalCode(*shared.value), 0, [], 0
        part = None

        def closed():
            joined = np.concatenate([one for _, one in docs])
            payload, checkpoints = code.encode(joined)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([len(joined)]),
                pa.array([[doc for doc, _ in docs]], pa.list_(pa.int64())),
                pa.array([[len(one) for _, one in docs]], pa.list_(pa.int64())),
                pa.array([checkpoints], pa.list_(pa.int64())), pa.array([payload], pa.binary()),
            ], ["part", "block", "n_ids", "doc_ids", "doc_sizes", "checkpoints", "payload"])

        for batch in batches:
            for own_part, doc, one in zip(batch.column(2), batch.column(0), batch.column(1)):
                part = own_part.as_py()
                docs.append((doc.as_py(), np.frombuffer(one.as_py(), dtype=width)))
                held += len(docs[-1][1])
                if held >= BLOCK_IDS:
                    yield closed()
                    block, docs, held = block + 1, [], 0
        if docs:
            yield closed()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.select("doc_id", "ids", F.spark_partition_id().alias("part")).mapInArrow(
        pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a coded folder: ``doc_id, start, ids`` (32 bits each); ``start`` counts all ids before it."""
    lengths = spark.read.parquet(f"{path}/lengths").toPandas()  # one row per id of the vocabulary
    shared = spark.sparkContext.broadcast((lengths["id"].to_numpy(np.int64), lengths["length"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Sizes add up in two steps: parts of the folder, then blocks within their part.
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    part_starts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(
        earlier(Window.partitionBy("part").orderBy("block"))), F.lit(0)).alias("in_part"))
    placed = blocks.join(starts.join(part_starts, "part").select(
        "part", "block", (F.col("part_start") + F.col("in_part")).alias("start")), ["part", "block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(*shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, doc_ids, doc_sizes, checkpoints, payload = (c[row] for c in batch.columns)
                ids = code.decode(payload.as_py(), checkpoints.values.to_numpy(), n_ids.as_py()).astype("<u4")
                sizes = doc_sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(start.as_py() + ends - sizes),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    return placed.select("start", "n_ids", "doc_ids", "doc_sizes", "checkpoints", "payload").mapInArrow(
        unpack, "doc_id long, start long, ids binary")


def token_file_round_trip(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> DataFrame:
    """Tokenises ``docs``, writes them coded to ``path`` (a new folder) and reads them back.

    Returns what :func:`read_token_files` does. Defined cases: a null or empty
    text has only the end id. Repeated rows are stored each on their own, rows of
    equal ``doc_id`` in the order of their ids. A document longer than a block
    makes a block of its own. An empty table gives an empty result. Other columns
    are ignored.
    """
    encoded = stored(tokenize(docs, tokenizer_file, end_id), "token-ids")
    write_token_files(encoded, path, id_width(tokenizer_file, end_id))
    return read_token_files(docs.sparkSession, path)

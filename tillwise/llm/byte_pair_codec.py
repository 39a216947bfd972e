"""Byte-level BPE encoding of whole texts and decoding back to bytes, from a local rank file.

The tiktoken library encodes each match of the split pattern on its own. A long
text is first cut at places where the pattern always starts a new match (after
a run of letters or of digits), so that each call works on a bounded piece and
the joined ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match of the split pattern that holds the character before never reaches past these places.
SAFE_CUT = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")
PIECE_CHARS = 1 << 16


@lru_cache(maxsize=2)
def _encoding(file_name: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder and the bytes of every id, built once per worker from the shipped rank file."""
    with open(SparkFiles.get(file_name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return tiktoken.Encoding(file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={}), by_id


def pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe places into pieces of about ``piece_chars`` characters."""
    start = 0
    while len(text) - start > piece_chars:
        cut = SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encoded(encoder: tiktoken.Encoding, text: str) -> bytes:
    return b"".join(encoder.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes()
                    for piece in pieces(text))


def _decoded(by_id: list[bytes], ids: bytes) -> bytes:
    return b"".join(map(by_id.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, as little-endian 32-bit integers in a binary.

    ``rank_file`` is a local file of base64 tokens and ranks; it is shipped to
    the executors. Special tokens are not recognised: their strings are
    ordinary text. A null or empty text has no ids. Repeated rows are encoded
    each on their own, and other columns stay as they are.
    """
    file_name = _ship(docs, rank_file)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, _ = _encoding(file_name)
        for batch in texts:
            yield pd.Series([_encoded(encoder, text) for text in batch], dtype=object)

    return docs.withColumn(out_col, encode(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def decode_bytes(encoded: DataFrame, rank_file: str, ids_col: str = "ids", out_col: str = "raw") -> DataFrame:
    """``encoded`` with the raw bytes that its ids stand for.

    Bytes are joined before anybody reads them as characters, so tokens that
    end inside a character are no problem; cast the column to a string for text.
    """
    file_name = _ship(encoded, rank_file)

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, by_id = _encoding(file_name)
        for batch in ids:
            yield pd.Series([_decoded(by_id, one) for one in batch], dtype=object)

    return encoded.withColumn(out_col, decode(ids_col))


def round_trip(docs: DataFrame, rank_file: str, text_col: str = "text", out_col: str = "round_trip") -> DataFrame:
    """``docs`` with a struct ``n_tokens, ids_sha256, decoded_sha256`` for every whole text.

    Texts are encoded as by :func:`encode_texts` and decoded as by :func:`decode_bytes`,
    both in one worker, which sends back only the digests.
    """
    file_name = _ship(docs, rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def check(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, by_id = _encoding(file_name)
        for batch in texts:
            rows = []
            for text in batch:
                ids = _encoded(encoder, text)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(_decoded(by_id, ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(out_col, check(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def _ship(df: DataFrame, path: str) -> str:
    """Sends a local file to every executor and returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]

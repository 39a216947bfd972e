"""The operators of this package applied to the stored tables with production parameters.

Each function takes ``(spark, data_dir)``, reads whole tables from ``data_dir``
and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    byte_pair_codec,
    language_spans,
    line_alignment,
    ngram_join,
    packing,
    personal_data,
    source_mixing,
    token_files,
    vector_search,
    whitening,
)
from tillwise.session import fresh_work_dir
from tillwise.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, searched among all others."""
    return vector_search.top_k_inner_product(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again: counts and digests of both."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of ids, digest of the ids and digest of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_pair_codec.round_trip(docs.select("doc_id", "text"), ranks).select("doc_id", "round_trip.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes of each document."""
    plan = source_mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"]).alias("taken"))


def token_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to coded token files and read back: place, number and checksum."""
    back = token_files.token_file_round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2,
        path=fresh_work_dir(spark, "token-files"))
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_spans.held_out(F.col("doc_id"))
    model = language_spans.learn_languages(docs, ~held_out)
    found = language_spans.label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.spans").alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the base spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(personal_data.of_kind(F.col("base_spans"), kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links, from runs of five words."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), threshold=0.8, n=5)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold, and how many words went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_alignment.cut_repeated_passages(docs).select(
        "doc_id", "removed_words", F.col("clean_text").alias("text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of 2,048 ids, with the checksum of its ids."""
    vocabulary, end_id = tokenizer_file("byte_bpe_50k.json"), 0
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary, end_id, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length",
                         token_files.checksum("ids", token_files.id_width(vocabulary, end_id)).alias("ids_crc32"),
                         "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 32 leading principal components of all, each scaled to a variance of one."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whitening.on_grid("embedding", per_unit=64, shift=1_000_000).alias("grid"))
    found = whitening.whiten(vectors, components=32)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")

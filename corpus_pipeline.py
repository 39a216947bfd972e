"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last return documents with the columns they were given; the last returns
token counts and digests. A stage's result is written before the next one reads
it, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import language_spans, line_alignment, ngram_join, queries, source_mixing
from tillwise.llm.storage import stored
from tillwise.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents without letters or without a main language."""
    return language_spans.keep_identified(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that earlier documents hold, and drops documents that are nothing else."""
    return line_alignment.drop_repeated_passages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes the words of each source that its target weight asks for."""
    return source_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, checked by decoding them again."""
    return queries.round_trip_digests(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_passages),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

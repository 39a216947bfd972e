"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.session import fresh_work_dir


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage: whatever reads the result later reads files that
    outlive any executor, instead of computing ``df`` again.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

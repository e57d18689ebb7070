"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leakproof.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    Later steps read the files, so nothing is computed twice, no result changes between two reads,
    and a lost executor takes nothing with it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

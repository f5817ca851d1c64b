"""Intermediate tables of the text operators, kept in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starmart.storage import storage_root


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder below the shared storage, and read back.

    This cuts the lineage: a lost executor costs no recomputation of what
    came before, because every executor can read the folder.
    """
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_folder(df: DataFrame, name: str) -> str:
    """A path below the shared storage that no earlier run has used."""
    return f"{storage_root(df.sparkSession)}/starmart/llm/{name}-{uuid.uuid4().hex}"

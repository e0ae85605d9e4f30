"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from insiderlake.session import new_store_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet below the shared folder, and read it back.

    What follows then starts from files that every executor can reach, so a
    lost executor costs no recomputation.  The files stay until the folder's
    owner clears it.
    """
    path = new_store_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Join helpers that broadcast only what is proven small, and keep large rows where they are read.

A side is broadcast only after counting it against a row bound; above the
bound the join is left to Spark's shuffle join (with AQE free to re-plan at
run time).  The count is one cheap job over the small side and returns a
single number to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have to be shipped whole to every executor.  A
# directory entry or backlog key is well under 100 bytes, so the bound keeps a
# broadcast below a few hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(side)`` when it has at most ``max_rows`` rows, else ``side``."""
    n = side.count()
    return F.broadcast(side) if n <= max_rows else side


# Words of a key filter: at most so many rows of two numbers are broadcast.
FILTER_WORDS = 1 << 20
_FILTER_WORD = f"pmod(xxhash64({{0}}), {FILTER_WORDS})"
_FILTER_BITS = " | ".join(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({{0}}, 1), {6 * i}) & 63))" for i in range(3))


def with_possible_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``possible``: false only where ``keys`` lacks the row's value of ``column``.

    The keys are summed up in a Bloom filter of bounded size, which is
    broadcast, so rows with large columns are judged where they are read.  A
    few rows without a match pass, more of them beyond some ten million keys;
    an exact join has to follow once the rows are small.
    """
    words = keys.select(F.expr(_FILTER_WORD.format(column)).alias("_word"), F.expr(_FILTER_BITS.format(column)).alias("_bits"))
    words = words.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    marked = rows.withColumn("_word", F.expr(_FILTER_WORD.format(column))).join(F.broadcast(words), "_word", "left")
    wanted = F.expr(_FILTER_BITS.format(column))
    possible = F.coalesce(F.col("_bits").bitwiseAND(wanted) == wanted, F.lit(False))
    return marked.withColumn("possible", possible).drop("_word", "_bits")

"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir


BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand Python at most about BATCH_BYTES of rows at a time.

    A batch is held several times over, in both processes, so batches of long
    texts would otherwise take much of an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared storage folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no earlier work, and a plan used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_WORDS = 1 << 18


def with_maybe(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows with a column ``maybe``: false only where the 64-bit hash ``key`` is not among the ``wanted`` ones.

    A bitmap of at most FILTER_WORDS words of 64 bits is broadcast, whatever the
    size of ``wanted``.  Long texts that a join would drop can be left out of its
    shuffle that way; the more is wanted, the fewer are.
    """
    def word(column):
        return F.pmod(F.shiftright(column, 6), F.lit(FILTER_WORDS))

    def bit(column):
        return F.call_function("shiftleft", F.lit(1).cast("long"), column.bitwiseAND(F.lit(63).cast("long")).cast("int"))

    wanted_key = F.col(key)
    words = wanted.select(word(wanted_key).alias("filter_word"), bit(wanted_key).alias("bit")).groupBy("filter_word").agg(F.bit_or("bit").alias("filter_bits"))
    joined = rows.join(F.broadcast(words), word(F.col(key)) == F.col("filter_word"), "left")
    maybe = F.coalesce(F.col("filter_bits").bitwiseAND(bit(F.col(key))) != 0, F.lit(False))
    return joined.withColumn("maybe", maybe).drop("filter_word", "filter_bits")

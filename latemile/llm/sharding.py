"""Deterministic shuffling into shards with equal row counts, using a Feistel permutation of the row numbers.

A row's shard and slot depend only on its row number, the row count and the seed. The mapping is invertible, so a reader
can resume from any position without a stored index. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from latemile.llm.documents import with_columns_once
from latemile.operators.ordering import with_row_number


@dataclass(frozen=True)
class FeistelShuffle:
    """A permutation of 0 to `rows` - 1 (Black and Rogaway, Ciphers with Arbitrary Finite Domains, 2002).

    The Feistel network's domain size is `rows` rounded up to a perfect square. Out-of-range outputs are permuted again
    until they are valid row numbers (cycle walking).
    """

    rows: int
    seed: int = 0
    passes: int = 8

    def position(self, row_number: Column) -> Column:
        def apply_round(halves: Column, key: Column) -> Column:
            return self._halves(
                halves["low"], halves["high"] + self._noise(halves["low"], key)
            )

        return self._walk(row_number, apply_round, range(self.passes))

    def row_number(self, position: Column) -> Column:
        """Invert `position`. The position for a given shard and slot is slot * num_shards + shard."""

        def invert_round(halves: Column, key: Column) -> Column:
            return self._halves(
                halves["low"] - self._noise(halves["high"], key), halves["high"]
            )

        return self._walk(position, invert_round, range(self.passes)[::-1])

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.rows - 1, 0)) + 1

    def _halves(self, high: Column, low: Column) -> Column:
        return struct(
            pmod(high, self._side).alias("high"), pmod(low, self._side).alias("low")
        )

    def _noise(self, half: Column, key: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), key, half), self._side)

    def _walk(
        self,
        index: Column,
        round_fn: Callable[[Column, Column], Column],
        round_keys: range,
    ) -> Column:
        def permute(value: Column) -> Column:
            initial = self._halves(call_function("div", value, lit(self._side)), value)
            return aggregate(
                lit(list(round_keys)),
                initial,
                round_fn,
                lambda acc: acc["high"] * self._side + acc["low"],
            )

        def retry(value: Column, _: Column) -> Column:
            return when(value < self.rows, value).otherwise(permute(value))

        # Cycle walking visits each out-of-range value at most once. Few rows need it: only about 2 * sqrt(rows) exist.
        retries = sequence(lit(0), lit(self._side**2 - self.rows))
        permuted = permute(index.cast("long"))
        return when(permuted < self.rows, permuted).otherwise(
            aggregate(retries, permuted, retry)
        )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it. Slots are contiguous and shard sizes differ by at most one row.

    Rows are numbered by `order_by`, nulls first, so the result is independent of input partitioning. Ties are broken by
    a hash of the whole row, and duplicate rows each get their own slot. Text is never parsed, so it may be null, empty
    or long. Existing shard and slot columns are replaced and all others are kept. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed_df = df.select(struct("*").alias("row")).withColumn(
        "tiebreak", xxhash64(col("row").cast("string"))
    )
    numbered_df = with_row_number(
        hashed_df, [*(col("row")[name] for name in order_by), "tiebreak"], "number"
    )
    permuted_df = with_columns_once(
        numbered_df,
        position=FeistelShuffle(df.count(), seed).position(col("number") - 1),
    )
    shard = (col("position") % num_shards).cast("int")
    slot = call_function("div", col("position"), lit(num_shards))
    return permuted_df.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard` to a new directory. A shard may span tasks, each writing a range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

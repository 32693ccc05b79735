"""Pack document pieces into as few training sequences as possible, using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, whose size is bounded by the
sequence length regardless of corpus size. Spark then ranks the pieces of each length, and a piece's rank determines its
position in the plan.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from latemile.llm.documents import with_columns_once
from latemile.operators.ordering import running_totals_by_slice
from latemile.sources.scratch import materialize

# A run assigns pieces of one length, starting at `first_rank`, to consecutive sequences starting at `first_sequence`.
# Every sequence receives `each` pieces, beginning at `offset`.
_RUN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_rank", "first_sequence", "each", "offset")]
)
_PLAN_SCHEMA = pa.schema([("length", pa.int64()), ("runs", pa.list_(_RUN_TYPE))])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, piece, length). Sequences are filled contiguously from 0.

    Pieces of equal length are ordered deterministically using doc_id and piece, so the result does not depend on input
    partitioning. Duplicate rows and rows with null ids each get their own position. Existing sequence_id and offset
    columns are overwritten and all others are preserved. Empty input produces empty output. A piece whose length is
    null or outside [1, `capacity`] is not packed and gets nulls in both columns.
    """
    df = materialize(
        pieces.select(
            col("length").cast("long"), "doc_id", "piece", struct("*").alias("row")
        )
    )
    length_counts = dict(
        df.where(col("length").between(1, capacity)).groupBy("length").count().collect()
    )
    # Lengths can be heavily skewed, so rank pieces within hash slices, offset by the totals of the preceding slices.
    num_slices = math.isqrt(max(length_counts.values(), default=1))
    sliced = df.withColumns(
        {"slice": pmod(xxhash64("doc_id", "piece"), lit(num_slices)), "pieces": lit(1)}
    )
    ranked = running_totals_by_slice(
        sliced, "slice", ["doc_id", "piece"], ["pieces"], by=["length"]
    )

    plan = broadcast(
        pieces.sparkSession.createDataFrame(_build_plan_table(length_counts, capacity))
    )
    started_runs = F.filter(
        "runs", lambda run: run["first_rank"] <= col("pieces_before")
    )
    planned = with_columns_once(
        ranked.join(plan, "length", "left"), run=element_at(started_runs, -1)
    )
    rank_in_run = col("pieces_before") - col("run.first_rank")
    sequence_id = col("run.first_sequence") + call_function(
        "div", rank_in_run, col("run.each")
    )
    offset = col("run.offset") + rank_in_run % col("run.each") * col("length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return planned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its length, concatenated `ids` and ordered `pieces` (for attention masking)."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield the fullest pattern of remaining lengths and the number of bins it fills, until all pieces are packed.

    A pattern stays the fullest while enough of its pieces remain, so all of its bins are allocated at once. That leaves
    some length with less than a bin's worth, or halves it if it is already that low, so there are fewer than
    4 * capacity patterns.
    """
    length_counts = {
        length: count for length, count in sorted(length_counts.items()) if count
    }
    while length_counts:
        pattern = _find_best_fill(length_counts, capacity)
        num_bins = min(
            length_counts[length] // per_bin for length, per_bin in pattern.items()
        )
        yield pattern, num_bins
        for length, per_bin in pattern.items():
            length_counts[length] -= per_bin * num_bins
            if not length_counts[length]:
                del length_counts[length]


def _find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Find the pattern that best fills one bin, using bitset subset sum over ascending lengths.

    Bit s of `bitsets[i]` is set if pieces of the first i lengths can sum to s. Ties go to the pattern with the longest
    pieces, which saves the short ones for filling later gaps.
    """
    lengths = list(length_counts)
    full_mask = (2 << capacity) - 1
    bitsets = [1]
    for length in lengths:
        reachable = bitsets[-1]
        if (reachable ^ full_mask) >> length == 0:
            break
        available = min(length_counts[length], capacity // length)
        step = 1
        while available > 0:
            reachable |= (reachable << (min(step, available) * length)) & full_mask
            available, step = available - step, step * 2
        bitsets.append(reachable)

    pattern = Counter()
    remaining = bitsets[-1].bit_length() - 1
    index = len(lengths)
    while remaining:
        index = min(index, bisect_right(lengths, remaining)) - 1
        length = lengths[index]
        reachable_by_shorter = bitsets[min(index, len(bitsets) - 1)]
        for count in range(min(length_counts[length], remaining // length), 0, -1):
            if reachable_by_shorter >> (remaining - count * length) & 1:
                pattern[length], remaining = count, remaining - count * length
                break
    return pattern


def _build_plan_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan with one row per length. Its size is bounded by the capacity alone (see `plan_bins`)."""
    runs = defaultdict(list)
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            runs[length].append((next_rank[length], next_sequence_id, per_bin, offset))
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        next_sequence_id += num_bins
    return pa.table([list(runs), list(runs.values())], schema=_PLAN_SCHEMA)

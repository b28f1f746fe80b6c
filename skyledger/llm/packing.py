"""Plans padded training batches, using length buckets chosen to minimize padding."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.bpe import TOKEN_ID
from skyledger.llm.frames import nest_row, checkpoint_and_cleanup, unnest_row
from skyledger.operators.joins import lookup_join
from skyledger.workspace import pinned

_ID_BYTES = TOKEN_ID.itemsize
_PLAN_COLUMNS = (
    "part",
    "token_offset",
    "length",
    "bucket",
    "padded_length",
    "batch_id",
    "slot",
)


def plan_batches(
    docs: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to a batch of at most ``token_budget`` tokens, including padding.

    The input needs ``doc_id`` and ``n_tokens``; the output has one row per sequence. A document longer than
    ``max_length`` is split into sequences numbered by ``part``, each with a ``token_offset`` and ``length``.
    A sequence is padded to the ``padded_length`` of its ``bucket`` and assigned a ``slot`` in batch ``batch_id``.
    Batch ids are consecutive from 0, and only the last batch of a bucket may be partial. Documents are ordered
    by a hash of their id, independent of the input partitioning.

    A row with NULL or non-positive ``n_tokens`` is returned once, with length 0 and no bucket or batch.
    Duplicate rows and NULL ids are planned normally. Packed ``token_ids``, if present, are sliced to each
    sequence's range. Rows are checkpointed and shuffled, so drop other large columns first.
    """
    if not (0 < max_length <= token_budget and n_buckets > 0):
        raise ValueError(
            "at least one bucket is needed, and a sequence of max_length must fit the token budget"
        )
    sequences = pinned(_split_into_sequences(docs, max_length))
    non_empty = sequences.filter("length > 0")
    histogram = dict(non_empty.groupBy("length").count().collect())
    bounds = optimal_boundaries(histogram, n_buckets) or [max_length]
    sizes = [
        sum(histogram.get(n, 0) for n in range(low + 1, high + 1))
        for low, high in zip([0, *bounds], bounds)
    ]
    capacities = [token_budget // bound for bound in bounds]
    batch_offsets = np.cumsum(
        [0] + [-(-size // capacity) for size, capacity in zip(sizes, capacities)]
    ).tolist()

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.array(*(F.lit(value).cast("long") for value in values))[
            F.col("bucket")
        ]

    bucketed = non_empty.withColumn(
        "bucket", F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("length")))
    )
    ranked = _rank_within_bucket(
        bucketed, lookup_by_bucket([math.isqrt(size) + 1 for size in sizes])
    )
    batched = ranked.withColumn("capacity", lookup_by_bucket(capacities)).withColumns(
        {
            "padded_length": lookup_by_bucket(bounds),
            "batch_id": lookup_by_bucket(batch_offsets) + F.expr("rank div capacity"),
            "slot": F.expr("rank % capacity"),
        }
    )
    return unnest_row(
        batched.unionByName(sequences.filter("length = 0"), allowMissingColumns=True),
        *_PLAN_COLUMNS,
    )


def build_padded_batches(plan: DataFrame, pad_id: int) -> DataFrame:
    """Build one row per batch from a plan that includes ``token_ids`` packed by ``bpe.encode``.

    The output ``token_ids`` is a matrix with one row of ``padded_length`` ids per entry in ``doc_ids`` and ``lengths``.
    """
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = F.rpad(
        "token_ids", (F.col("padded_length") * _ID_BYTES).cast("int"), padding
    ).alias("ids")
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "length", padded_ids))
    ).alias("rows")
    batches = (
        plan.filter("batch_id IS NOT NULL")
        .groupBy("batch_id", "padded_length")
        .agg(sorted_rows)
    )
    matrix = F.unhex(
        F.concat_ws("", F.transform("rows.ids", lambda row: F.hex(row)))
    ).alias("token_ids")
    metadata_cols = F.col("rows.doc_id").alias("doc_ids"), F.col("rows.length").alias(
        "lengths"
    )
    return batches.select("batch_id", "padded_length", *metadata_cols, matrix)


def optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize total tokens for a histogram of sequence lengths.

    Uses dynamic programming. The cost of the ``i`` shortest lengths in ``k`` buckets is the minimum, over all
    starts of the last bucket, of the cost of the preceding lengths in ``k - 1`` buckets plus the cost of the
    last bucket's sequences padded to its maximum length.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0] + [histogram[length] for length in lengths])
    cost = np.array([0, *lengths]) * cum_counts
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost, cost, starts = cost, cost.copy(), np.zeros(len(cost), int)
        for stop, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:stop] + (cum_counts[stop] - cum_counts[:stop]) * length
            )
            starts[stop] = candidate_costs.argmin()
            cost[stop] = candidate_costs[starts[stop]]
        backpointers.append(starts)

    bounds, stop = [], len(lengths)
    while stop:
        bounds.append(lengths[stop - 1])
        stop = backpointers.pop()[stop]
    return bounds[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    n_tokens = F.greatest(F.col("row.n_tokens").cast("long"), F.lit(0))
    offsets = F.sequence(
        F.lit(0), F.greatest(n_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    parts = nest_row(docs).select(
        "row", F.posexplode(offsets).alias("part", "token_offset")
    )
    length = F.least(n_tokens - F.col("token_offset"), F.lit(max_length))
    if ("token_ids", "binary") in docs.dtypes:
        byte_offset, n_bytes = (
            (count * _ID_BYTES).cast("int") for count in (F.col("token_offset"), length)
        )
        sliced_ids = F.col("row.token_ids").substr(byte_offset + 1, n_bytes)
        parts = parts.withColumn("row", F.col("row").withField("token_ids", sliced_ids))
    return parts.withColumns(
        {"length": length, "serial": F.monotonically_increasing_id()}
    )


def _rank_within_bucket(sequences: DataFrame, n_shards: Column) -> DataFrame:
    """Rank each bucket's sequences from 0 without shuffling the whole bucket to one partition.

    Rows are numbered within shards, then offset by the total size of the preceding shards.
    """
    hashed = sequences.withColumn(
        "mixed", F.xxhash64("row.doc_id", "row.n_tokens", "part")
    )
    # Duplicate rows would skew one shard, so distribute them by their unique serial numbers instead.
    duplicates = hashed.groupBy("mixed").count().filter("count > 1")
    order = F.when(F.col("count").isNull(), F.col("mixed")).otherwise(
        F.xxhash64("serial")
    )
    keyed = (
        lookup_join(hashed, duplicates, ["mixed"], "left")
        .withColumn("order", order)
        .drop("mixed", "count", "serial")
    )
    sharded = checkpoint_and_cleanup(
        keyed.withColumn("shard", F.pmod("order", n_shards))
    )
    shard_offset = F.sum("count").over(
        W.partitionBy("bucket").orderBy("shard")
    ) - F.col("count")
    shards = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", shard_offset.alias("earlier"))
    )
    rank_in_shard = F.row_number().over(
        W.partitionBy("bucket", "shard").orderBy("order")
    )
    return sharded.join(shards, ["bucket", "shard"]).withColumn(
        "rank", F.col("earlier") + rank_in_shard - 1
    )

"""Stratified sharding into equal-sized training shards that preserve the corpus's source distribution.

The rows of each source are ranked by a seeded hash. Row ``r`` of a source with ``n`` rows gets the
relative position ``(r + 0.5) / n``, so sorting by that position interleaves all sources proportionally.
Any contiguous range of this order preserves the distribution, and the shards are equal-sized ranges
of it. Both rankings use distributed sorts, so no source or shard has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex, xxhash64

from tillhouse.llm.rows import integer_divide, add_group_rank
from tillhouse.operators.joins import skew_join
from tillhouse.runtime import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive, zero-based ``slot`` in it, replacing columns with those names.

    Shard sizes differ by at most one row. Nulls form their own stratum, and duplicate rows each
    get their own slot. The result is deterministic for given rows and seed, regardless of partitioning.
    All columns go through two sorts, so drop the text column first, as :func:`write_shards` does.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    packed_docs = docs.select(
        struct("*").alias("row"),
        struct(col(stratum_col).alias("name")).alias("stratum"),
    )
    hashed = packed_docs.withColumns(
        {
            "lot": xxhash64(lit(seed), "row.doc_id"),
            "tie": xxhash64(lit(seed), col("row").cast("string")),
        }
    )
    fraction = ((col("rank") + 0.5) / col("total")).alias("fraction")
    # Materialize first: a sort reads its input twice, and recomputing ``docs`` may scan every text.
    with_fraction = add_group_rank(
        materialize(hashed), ["stratum"], ["lot", "tie"]
    ).select("row", fraction, "lot", "tie")
    interleaved = add_group_rank(with_fraction, [], ["fraction", "lot", "tie"])

    shard = integer_divide(col("rank") * num_shards, col("total"))
    slot = col("rank") - integer_divide(
        shard * col("total") + (num_shards - 1), lit(num_shards)
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return interleaved.select(
        *passthrough_cols, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> None:
    """Write all rows to a new Parquet directory, partitioned by shard and sorted by slot.

    Only ids, strata and row hashes are ranked; the full rows are joined back on the hash afterwards.
    """
    packed_docs = docs.drop("shard", "slot").select(struct("*").alias("row"))
    hashed = packed_docs.withColumn("content", unhex(sha2(to_json("row"), 256)))
    metadata = hashed.select(
        "row.doc_id", col("row")[stratum_col].alias("stratum"), "content"
    )
    assignments = assign_shards(metadata, num_shards, "stratum", seed)
    sharded = skew_join(
        assignments, hashed.dropDuplicates(["content"]), "content"
    ).select("row.*", "shard", "slot")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)

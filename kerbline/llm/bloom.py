"""A DataFrame-backed blocked Bloom filter. Lets most rows skip the shuffle when a key set is too large to broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import summarize
from kerbline.runtime import materialize_as_parquet

FILTER_BYTES_SETTING = "spark.kerbline.maxFilterBytes"
DEFAULT_FILTER_BYTES = 128 * 1024 * 1024

# These values give a false positive rate of about 1 in 150.
BITS_PER_KEY, PROBES = 12, 4
# Each block is one Spark bitmap, whose bit positions are this many bits wide.
_POSITION_BITS = 15
_BLOCK_BITS = 1 << _POSITION_BITS


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key is definitely absent.

    ``keys_df`` must be materialized and have a single column. ``df`` is not shuffled: the filter is broadcast and
    capped at ``spark.kerbline.maxFilterBytes``. Reaching the cap only raises the false positive rate.
    """
    max_bytes = int(
        df.sparkSession.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))
    )
    n_blocks = max(
        min(
            -(-keys_df.count() * BITS_PER_KEY // _BLOCK_BITS),
            8 * max_bytes // _BLOCK_BITS,
        ),
        1,
    )
    hash_col, block_col, bitmap_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("hash", "block", "bitmap")
    )
    block_expr = f"pmod({hash_col}, {n_blocks})"
    probes = [
        f"pmod(shiftright(xxhash64({hash_col}), {_POSITION_BITS * n}), {_BLOCK_BITS})"
        for n in range(PROBES)
    ]

    # Repartition by block before aggregating, because a partial bitmap is as large as a complete one.
    hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias(hash_col)).selectExpr(
        hash_col, f"{block_expr} AS {block_col}"
    )
    bits = hashes.repartition(block_col).selectExpr(
        block_col, f"explode(array({', '.join(probes)})) AS position"
    )
    blocks = materialize_as_parquet(
        summarize(bits, [block_col], **{bitmap_col: "bitmap_construct_agg(position)"})
    )

    def is_bit_set(position: str) -> str:
        byte_expr = f"int(conv(hex(substr({bitmap_col}, int({position} DIV 8) + 1, 1)), 16, 10))"
        return f"getbit({byte_expr}, int({position} % 8)) <=> 1"

    df = df.withColumn(hash_col, F.xxhash64(key)).join(
        F.broadcast(blocks), F.expr(f"{block_expr} <=> {block_col}"), "left"
    )
    may_match = F.expr(" AND ".join(map(is_bit_set, probes)))
    return df.where(may_match).drop(hash_col, block_col, bitmap_col), df.where(
        ~may_match
    ).drop(hash_col, block_col, bitmap_col)

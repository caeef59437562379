"""Locality-sensitive hashing (LSH) into blocks of bounded size, so similar vectors are likely to share a block.

A vector's block is determined by the signs of its random projections (Charikar, 2002). The assignment depends only on
the vector and its id, so it is deterministic across partitionings and task retries.

The functions that run in tasks use nothing from this package, so executors need only NumPy and Arrow.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, xxhash64

from themeloom.scaling.runtime import materialize, scratch_table, spread

_MAX_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class Blocking:
    """An LSH scheme that partitions `n_vectors` into blocks of about `size` vectors."""

    n_vectors: int
    size: int

    @classmethod
    def of(cls, n_vectors: int) -> "Blocking":
        """Scale the block size with the square root of `n_vectors` to balance comparison and shuffle costs."""
        return cls(n_vectors, min(8 * math.isqrt(n_vectors) + 1, _MAX_BLOCK_SIZE))

    def widened(self) -> "Blocking":
        """Return a copy with twice the block size, capped so that a block fits in one task."""
        return Blocking(self.n_vectors, min(2 * self.size, _MAX_BLOCK_SIZE))

    def blocks(
        self, vectors: DataFrame, seeds: range, keep_vector: bool = True
    ) -> GroupedData:
        """Group (id, vector, ...) rows into blocks, using a separate LSH table for each of the `seeds`."""
        n_bits = self.n_bits

        def add_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                planes = (
                    np.random.default_rng(seed).standard_normal(
                        (matrix.shape[1], n_bits)
                    )
                    for seed in seeds
                )
                signatures = np.stack(
                    [
                        (matrix @ normals > 0) @ (1 << np.arange(n_bits))
                        for normals in planes
                    ],
                    axis=1,
                )
                yield batch.append_column("signatures", pa.array(list(signatures)))

        schema = f"{vectors.schema.toNullable().toDDL()}, signatures ARRAY<BIGINT>"
        hashed = vectors.mapInArrow(add_signatures, schema)
        hashed = materialize(hashed if keep_vector else hashed.drop("vector"))
        exploded = hashed.selectExpr(
            "*", "posexplode(signatures) AS (division, signature)"
        ).drop("signatures")
        salt_counts = exploded.groupBy("division", "signature").agg(
            expr(f"count(*) DIV {2 * self.size} + 1 AS n_parts")
        )
        exploded = exploded.join(
            scratch_table(salt_counts.filter("n_parts > 1")),
            ["division", "signature"],
            "left",
        )
        salt = expr(
            f"pmod(xxhash64(id, division + {seeds.start}), coalesce(n_parts, 1))"
        )
        return spread(
            exploded.withColumn("block", xxhash64("division", "signature", salt)),
            "block",
        ).groupBy("block")

    @property
    def n_bits(self) -> int:
        """The number of bits in an LSH signature, one per random hyperplane."""
        return (max(self.n_vectors - 1, 0) // self.size).bit_length()

"""Set operations over batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def concat_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a batch reads as NULL."""
    if not frames:
        raise ValueError("no batches to concatenate")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

"""Discretise training features into one-byte quantile bins for histogram-based learners."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowsift.models.training_set import TrainingSet
from flowsift.operators.blocks import make_records, to_matrix
from flowsift.runtime import checkpoint, task_count
from flowsift.schema import FLOW_ID

BINS = 32
BLOCK_ROWS = 16_384
BLOCKS_PER_PARTITION = 64


def row_layout(n_features: int) -> np.dtype:
    """Return the structured dtype of a binned row."""
    return np.dtype(
        [
            ("id", "i8"),
            ("deal_no", "i8"),
            ("is_real", "?"),
            ("true_class", "i2"),
            ("bins", "u1", (n_features,)),
        ]
    )


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value in ``x`` to its bin index, the number of that feature's ``edges`` below it."""
    return np.column_stack(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, x.T)]
    ).astype(np.uint8)


def cumulative_histograms(histograms: np.ndarray) -> np.ndarray:
    """Return cumulative sums over the bins (last axis). A matrix product is several times faster than cumsum."""
    return (
        histograms.reshape(-1, BINS) @ np.tri(BINS, dtype=histograms.dtype).T
    ).reshape(histograms.shape)


@dataclass(frozen=True)
class BinnedRows:
    """Binned rows packed into ``blocks`` with a zero-based ``block_no``. Block assignment depends only on row keys."""

    edges: np.ndarray
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, data: TrainingSet, with_folds: bool = True) -> "BinnedRows":
        """Bin a training set by its exact quantiles. Fold assignment is skipped if ``with_folds`` is false."""
        quantiles = data.quantiles([Fraction(i, BINS) for i in range(1, BINS)])
        edges = np.array([quantiles[name] for name in data.encoding.features])
        rows = (
            data.dealt
            if with_folds
            else data.rows.withColumns({"deal_no": lit(0), "is_real": lit(True)})
        )
        n_blocks = max(1, math.ceil(data.n_rows / BLOCK_ROWS))
        row_dtype = row_layout(len(edges))

        def pack_block(group: pa.Table) -> pa.Table:
            group = group.sort_by(FLOW_ID).combine_chunks().to_batches()[0]
            block = make_records(
                row_dtype,
                id=group[FLOW_ID].to_numpy(),
                deal_no=group["deal_no"].to_numpy(),
                is_real=group["is_real"].to_numpy(zero_copy_only=False),
                true_class=group["true_class"].to_numpy(),
                bins=to_bins(to_matrix(group["x"], len(edges)), edges),
            )
            return pa.table(
                {"block_no": group["block_no"][:1], "rows": [block.tobytes()]}
            )

        assigned = rows.selectExpr(
            "*", f"int(pmod(xxhash64({FLOW_ID}), {n_blocks})) AS block_no"
        )
        groups = assigned.repartitionById(
            choose_partition_count(rows, n_blocks), "block_no"
        ).groupBy("block_no")
        return cls(
            edges,
            checkpoint(groups.applyInArrow(pack_block, "block_no int, rows binary")),
            n_blocks,
        )


def choose_partition_count(df: DataFrame, n_blocks: int) -> int:
    """Return a partition count that saturates the cluster and keeps partitions small but non-empty."""
    return max(
        min(n_blocks, task_count(df.sparkSession)),
        math.ceil(n_blocks / BLOCKS_PER_PARTITION),
    )


def choose_scan_partition_count(n_blocks: int, cores: int) -> int:
    """Return a partition count for repeated scans, using the fewest full task waves that keep partitions small.

    Blocks are scanned hundreds of times and launching a task costs more than aggregating a block, so the session's
    shuffle partition count is ignored.
    """
    return min(n_blocks, cores * math.ceil(n_blocks / (cores * BLOCKS_PER_PARTITION)))

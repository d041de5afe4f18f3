"""Pairwise co-moments of a batch of columns with pairwise deletion.

For every ordered pair (a, b) of columns, over the rows where both are
present: the row count, the sums and squared sums of each (after a fixed
shift per column), the sum of products, and each column's min and max.
All pairs come from a handful of NumPy matrix products per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def batch_comoments(x: np.ndarray, shift: np.ndarray) -> dict[str, np.ndarray]:
    """Pair statistics of a (rows x k) float array with NaN for missing."""
    present = ~np.isnan(x)
    m = present.astype(np.float64)
    xs = np.where(present, x - shift[None, :], 0.0)
    n = m.T @ m
    sa = xs.T @ m            # sa[a, b]: sum of a over rows where a and b present
    saa = (xs * xs).T @ m
    sab = xs.T @ xs
    k = x.shape[1]
    amin = np.full((k, k), np.inf)
    amax = np.full((k, k), -np.inf)
    for b in range(k):
        rows = present[:, b]
        if rows.any():
            sub = x[rows]
            amin[:, b] = np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0)
            amax[:, b] = np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0)
    return {"n": n, "sa": sa, "saa": saa, "sab": sab, "amin": amin, "amax": amax}


def comoment_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], shift: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: one row per ordered column pair per batch."""
    shift_arr = np.asarray(shift, dtype=np.float64)
    k = len(columns)
    ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
    ii, jj = ii.ravel(), jj.ravel()
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = np.column_stack(
            [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in columns]
        )
        s = batch_comoments(x, shift_arr)
        yield pa.RecordBatch.from_pydict(
            {
                "i": pa.array(ii, type=pa.int32()),
                "j": pa.array(jj, type=pa.int32()),
                "n": pa.array(s["n"].ravel().astype(np.int64)),
                "sa": pa.array(s["sa"].ravel()),
                "sb": pa.array(s["sa"].T.ravel()),
                "saa": pa.array(s["saa"].ravel()),
                "sbb": pa.array(s["saa"].T.ravel()),
                "sab": pa.array(s["sab"].ravel()),
                "amin": pa.array(s["amin"].ravel()),
                "amax": pa.array(s["amax"].ravel()),
                "bmin": pa.array(s["amin"].T.ravel()),
                "bmax": pa.array(s["amax"].T.ravel()),
            }
        )

"""Principal component analysis (PCA) for a small number of mean-centred columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import weighted_sum


def compute_principal_axes(
    df: DataFrame, columns: Sequence[str], num_components: int
) -> np.ndarray:
    """Return the top ``num_components`` principal axes by explained variance, one unit vector per row.

    Eigenvector signs are arbitrary, so each axis is oriented to make its largest-magnitude entry positive. This keeps
    charts consistent across runs.
    """
    covariance_rows = [
        F.array(*[F.zeroifnull(F.covar_samp(a, b)) for b in columns]) for a in columns
    ]
    _, eigenvectors = np.linalg.eigh(np.array(df.agg(*covariance_rows).first()))
    axes = eigenvectors.T[::-1][:num_components]
    return (
        axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    )


def with_principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add each row's projections onto the principal axes as ``pc1``, ``pc2`` and so on. Scans ``df`` twice."""
    axes = enumerate(compute_principal_axes(df, columns, num_components), start=1)
    return df.withColumns({f"pc{i}": weighted_sum(columns, axis) for i, axis in axes})

"""Column expressions and conversions shared by the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable() -> Column:
    """Return whether the embedding is a non-zero vector of finite values. Never null."""
    all_finite = "FORALL(embedding, x -> ABS(x) < DOUBLE('inf'))"
    return F.expr(f"COALESCE({all_finite} AND EXISTS(embedding, x -> x != 0), FALSE)")


def filter_valid_vectors(vectors_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``dimensions`` from rows with an id and a valid vector."""
    valid_df = vectors_df.filter(F.col("vec_id").isNotNull() & is_usable())
    dimensions = F.size("embedding").alias("dimensions")
    return valid_df.select(
        F.col("vec_id").cast("bigint"), "embedding", dimensions, *extra_columns
    )


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1).astype(dtype)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding intermediate overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each row pair. Equal pairs give bitwise-identical results."""
    batch_size = max(1, (1 << 16) // left.shape[1])
    products = np.empty(len(left_indices))
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
    return products

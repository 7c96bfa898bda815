"""Ordinary least squares per group, computed in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A predictor is collinear if earlier predictors explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_per_group(
    df: DataFrame, keys: Sequence[str], label_col: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Fit OLS per group, returning ``row_count``, ``intercept``, the coefficients and ``rmse``.

    ``predictors`` maps each coefficient name to its input column. Each group is aggregated to its
    means and covariances, which merge across tasks, then solved by Gauss-Jordan elimination using
    column expressions. If there is no unique solution, all fitted values are null.
    """
    columns = [f"DOUBLE({name})" for name in (*predictors.values(), label_col)]
    y = len(predictors)
    indices = range(y + 1)
    all_non_constant = " AND ".join(
        f"MIN({name}) < MAX({name})" for name in predictors.values()
    )
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.expr(f"{all_non_constant} AS solvable"),
        *[F.expr(f"AVG({columns[i]}) AS mean_{i}") for i in indices],
        *[
            F.expr(f"COVAR_POP({columns[i]}, {columns[i]}) AS variance_{i}")
            for i in indices
        ],
        *[
            F.expr(
                f"COVAR_POP({columns[min(i, j)]}, {columns[max(i, j)]}) AS m_{i}_{j}"
            )
            for i in indices
            for j in indices
        ],
    )
    for pivot in range(y):
        is_independent = (
            f"m_{pivot}_{pivot} > {_COLLINEARITY_TOLERANCE} * variance_{pivot}"
        )
        updates = {"solvable": F.expr(f"solvable AND {is_independent}")}
        for j in range(pivot + 1, y + 1):
            scaled = f"TRY_DIVIDE(m_{pivot}_{j}, m_{pivot}_{pivot})"
            for i in indices:
                reduced = (
                    scaled if i == pivot else f"m_{i}_{j} - m_{i}_{pivot} * {scaled}"
                )
                updates[f"m_{i}_{j}"] = F.expr(reduced)
        moments = moments.withColumns(updates)
    fitted = {
        "intercept": " - ".join(
            [f"mean_{y}", *[f"m_{i}_{y} * mean_{i}" for i in range(y)]]
        ),
        **{name: f"m_{i}_{y}" for i, name in enumerate(predictors)},
        "rmse": f"SQRT(GREATEST(m_{y}_{y}, 0))",
    }
    results = [
        f"IF(solvable, {value}, NULL) AS {name}" for name, value in fitted.items()
    ]
    return moments.selectExpr(*keys, "row_count", *results)

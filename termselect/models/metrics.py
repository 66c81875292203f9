"""Classification metrics comparing ``predicted`` with ``category``. Unlabelled rows are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termselect.operators.documents import labelled_documents


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Compute per-category ``precision`` and ``recall``.

    The result also includes the counts ``n_actual``, ``n_predicted`` and ``n_correct``.
    """
    unpivot_expr = "stack(2, category, true, predicted, false) AS (category, is_actual)"
    return (
        labelled_documents(predictions)
        .selectExpr(unpivot_expr, "category = predicted AS is_correct")
        .groupBy("category")
        .agg(
            expr("count_if(is_actual) AS n_actual"),
            expr("count_if(NOT is_actual) AS n_predicted"),
            expr("count_if(is_actual AND is_correct) AS n_correct"),
        )
        .selectExpr(
            "*",
            "try_divide(n_correct, n_predicted) AS precision",
            "try_divide(n_correct, n_actual) AS recall",
        )
    )


def accuracy(category_metrics: DataFrame) -> float | None:
    """Return the overall accuracy from ``precision_and_recall`` output, or None if it is empty."""
    return category_metrics.selectExpr(
        "try_divide(sum(n_correct), sum(n_actual))"
    ).first()[0]

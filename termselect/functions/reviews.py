"""Column expressions that derive labels and metrics from review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, pmod, trunc, when

N_FOLDS = 5


def rating_polarity(rating: Column) -> Column:
    """Return ``low`` for exactly one or two stars, ``high`` for four or five, otherwise null."""
    return when(rating.isin(1.0, 2.0), "low").when(rating.isin(4.0, 5.0), "high")


def helpful_votes(helpful: Column) -> Column:
    """Return the first element of a ``[helpful votes, total votes]`` array, or 0 if missing."""
    return coalesce(get(helpful, 0), lit(0))


def month_start(timestamp: Column) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def assign_fold(review_id: Column, n_folds: int = N_FOLDS) -> Column:
    """Return a review's zero-based cross-validation fold. Duplicates get the same fold."""
    return pmod(review_id, lit(n_folds))


def is_held_out(review_id: Column) -> Column:
    """Return whether a review is in the test fold, which is excluded from training."""
    return assign_fold(review_id) == 0

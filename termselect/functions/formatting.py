"""Column expressions that format scores as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_number, lit, replace, when


def format_score(score: Column) -> Column:
    """Format a double's exact value to four decimal places, rounding half to even.

    ``format_string`` rounds the shortest decimal representation half up. ``format_number`` is
    correct for every double except 0.00005, which is just above the midpoint but is rounded down.
    """
    adjusted = when(F.abs(score) == 0.00005, score * 2).otherwise(score)
    return replace(format_number(adjusted, 4), lit(","), lit(""))

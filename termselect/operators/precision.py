"""Double-double arithmetic on columns, with about 106 bits of precision.

The numerator of a chi-square score is a product of five counts. It overflows ``BIGINT`` at
11,000 documents and ``DECIMAL(38)`` at 69 million, while with plain doubles equal scores can
differ in the last bit and no longer tie. This module represents a number as the unevaluated sum
of two doubles (Dekker, 1971). That costs a few dozen floating-point operations in generated code
and limits precision loss to the final step.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

_VELTKAMP_FACTOR = f"{2**27 + 1}D"


class DoubleDouble(NamedTuple):
    """A number represented as ``head + tail``, both SQL expressions of type double.

    ``high + low`` is the Veltkamp split of the head into 26-bit halves whose products are exact.
    Operations duplicate their operand expressions, so pass each result through
    ``with_double_double_columns`` before using it.
    """

    head: str
    tail: str
    high: str
    low: str

    @classmethod
    def of(cls, head: str, tail: str = "0D") -> DoubleDouble:
        """Build ``head + tail``, where the tail is much smaller than the head."""
        scaled = f"({head}) * {_VELTKAMP_FACTOR}"
        high = f"({scaled} - ({scaled} - ({head})))"
        return cls(f"({head})", f"({tail})", high, f"(({head}) - {high})")

    @classmethod
    def named(cls, name: str) -> DoubleDouble:
        """Reference the columns that ``with_double_double_columns`` added for ``name``."""
        return cls(*(f"_{name}_{field}" for field in cls._fields))

    def __mul__(self, other: DoubleDouble) -> DoubleDouble:
        """Return the product, which is exact if both tails are zero."""
        head = f"{self.head} * {other.head}"
        error = (
            f"{self.high} * {other.high} - {head} + {self.high} * {other.low}"
            f" + {self.low} * {other.high} + {self.low} * {other.low}"
        )
        return DoubleDouble.of(
            head, f"{error} + {self.tail} * {other.head} + {self.head} * {other.tail}"
        )

    def __sub__(self, other: DoubleDouble) -> DoubleDouble:
        """Return the exact difference of two exact integer products."""
        diff = f"({self.head} - {other.head})"
        tail_diff = f"({self.tail} - {other.tail})"
        subtracted = f"({self.head} - {diff})"
        error = (
            f"({self.head} - ({diff} + {subtracted})) + ({subtracted} - {other.head})"
        )
        return DoubleDouble.of(
            f"{diff} + {tail_diff}",
            f"{error} + ({tail_diff} - ({diff} + {tail_diff} - {diff}))",
        )

    def __truediv__(self, other: DoubleDouble) -> DoubleDouble:
        """Return the quotient, refining an initial estimate with its remainder."""
        estimate = DoubleDouble.of(f"{self.head} / {other.head}")
        product = estimate * other
        remainder = f"{self.head} - {product.head} + ({self.tail} - {product.tail})"
        return DoubleDouble.of(estimate.head, f"({remainder}) / {other.head}")

    def aligned(self, total: str) -> DoubleDouble:
        """Return the same non-negative number with a head that sums exactly in any order.

        ``total`` approximates the sum and must be the same for every summand. The head is rounded
        to a multiple of the total's ULP (unit in the last place) and the residual goes to the tail.
        """
        head = f"({total} * 2 + {self.head} - {total} * 2)"
        return DoubleDouble.of(head, f"{self.head} - {head} + {self.tail}")

    def nearest_double(self) -> str:
        """Return a SQL expression that rounds the number to the nearest double."""
        return f"({self.head} + {self.tail})"


def with_double_double_columns(df: DataFrame, **numbers: DoubleDouble) -> DataFrame:
    """Add each number's components as columns, to be referenced with ``DoubleDouble.named``."""
    columns = [
        f"{expression} AS {column}"
        for name, number in numbers.items()
        for expression, column in zip(number, DoubleDouble.named(name))
    ]
    return df.selectExpr("*", *columns)

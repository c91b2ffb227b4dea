"""Balance-sheet ratios and their validity conditions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import is_finite

# Denominators at or below this threshold are treated as accounting noise rather than real balances.
DENOMINATOR_FLOOR = 1e-10
# Leverage is capped at this value in histograms and fitted models. Stored datasets are never capped.
LEVERAGE_CAP = 50.0


@dataclass(frozen=True)
class Ratio:
    """A ratio of two columns, defined where the denominator exceeds a floor and the numerator is positive."""

    name: str
    numerator: str
    denominator: str
    allow_zero: bool = False
    floor: float = DENOMINATOR_FLOOR

    @property
    def guard(self) -> Column:
        """Whether the inputs are in range. Compares the raw columns to allow Parquet predicate pushdown."""
        numerator = F.col(self.numerator)
        denominator = F.col(self.denominator)
        has_valid_sign = numerator >= 0 if self.allow_zero else numerator > 0
        return (
            (denominator > self.floor)
            & has_valid_sign
            & ~F.isnan(numerator)
            & ~F.isnan(denominator)
        )

    @property
    def quotient(self) -> Column:
        """The ratio without validity checks; null where the denominator is zero."""
        return F.try_divide(self.numerator, self.denominator)

    @property
    def is_valid(self) -> Column:
        return self.guard & is_finite(self.quotient)

    @property
    def value(self) -> Column:
        """The ratio where it is valid, otherwise null."""
        return F.when(self.is_valid, self.quotient)


LEVERAGE = Ratio("leverage", numerator="assets", denominator="equity")
LIQUIDITY = Ratio("liquidity", numerator="cash", denominator="assets", allow_zero=True)

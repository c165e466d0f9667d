"""Column expressions for numbers, missing values and probabilities. None raises on bad data, even in ANSI mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Strings that represent a missing value in delimited files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# Stricter than Spark's cast, which also accepts "12d", "Infinity" and hexadecimal numbers.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through aggregates."""
    return F.when(F.abs(number) < math.inf, number)


def to_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding whitespace, or return null."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # A huge exponent overflows. `nullif` evaluates its input once, whereas `finite` would run the regex twice.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def floor_scaled(number: Column, scale: int) -> Column:
    """Compute `floor(number * scale)` as in decimal arithmetic: 1.000001 * 1e6 gives 1000001, not 1000000."""
    rounded = F.rint(number * scale)
    return rounded.cast("long") - (rounded / scale > number).cast("long")


def sample_std_sql(number: str) -> str:
    """Return SQL for the sample standard deviation, forced to exactly 0 when all values are equal.

    Merging partial aggregates can otherwise leave a floating-point error of about 1e-17.
    """
    return f"(stddev_samp({number}) * int(min({number}) != max({number})))"


def fill_unknown(text: Column) -> Column:
    """Replace null with 'unknown' so that missing values are counted like any other category."""
    return F.coalesce(text, F.lit(UNKNOWN))


def nullify_tokens(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match one of `tokens` with null."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def threshold_label(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")

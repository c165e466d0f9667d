"""Nearest-neighbour score matching of positive (class 1) users to control (class 0) users."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.operators.bands import summarize_band_neighbours
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import checkpoint, materialize

DEFAULT_CALIPER = Decimal("0.01")

# Digits per step of the two-step long division. This preserves the order of fractions with denominators below 10^16,
# including at band boundaries. Doubles would not: in floating point, 0.51 - 0.5 exceeds 0.01.
DECIMAL_DIGITS = 18


def match_controls(users: DataFrame, caliper: Decimal = DEFAULT_CALIPER) -> DataFrame:
    """Return each positive user's `probability`, `candidates` in the caliper, `control_id` and `control_probability`.

    `users` must have `user_id`, a 0/1 `target`, and a score in [0, 1] as the integers `numerator` and `denominator`.
    Scores are compared exactly. Matching is done with replacement, and ties are broken by the lowest id.
    The control is null if there are no candidates.
    """
    scaled = f"CAST(numerator AS DECIMAL(19, 0)) * {10**DECIMAL_DIGITS}BD"
    high_digits = f"{scaled} div denominator"
    low_digits = f"{scaled} % denominator * {10**DECIMAL_DIGITS}BD div denominator"
    score = F.expr(
        f"CAST({high_digits} AS DECIMAL(19, 0)) * {10**DECIMAL_DIGITS}BD + {low_digits}"
    )
    scored = materialize(
        users.select(
            "user_id", "target", "numerator", "denominator", score.alias("score")
        )
    )
    positives = scored.filter("target = 1")
    negatives = scored.filter("target = 0")
    neighbours = checkpoint(
        summarize_band_neighbours(
            positives,
            negatives,
            "score",
            Decimal(int(caliper.scaleb(2 * DECIMAL_DIGITS))),
        )
    )

    def product_sql(*factors: str) -> str:
        return " * ".join(f"CAST({factor} AS DECIMAL(19, 0))" for factor in factors)

    # The score minus the midpoint of its neighbours, multiplied by 2 and all three denominators to avoid division.
    midpoint_offset = F.expr(
        f"2 * {product_sql('numerator', 'below.denominator', 'above.denominator')}"
        f" - {product_sql('denominator', 'below.numerator', 'above.denominator')}"
        f" - {product_sql('denominator', 'below.denominator', 'above.numerator')}"
    )
    control = (
        F.when(midpoint_offset < 0, F.col("below"))
        .when(midpoint_offset > 0, F.col("above"))
        .otherwise(F.least("below", "above"))
    )
    return (
        lookup_join(positives, neighbours, "score")
        .withColumn("control", control)
        .selectExpr(
            "user_id",
            "numerator / denominator AS probability",
            "candidates",
            "control.user_id AS control_id",
            "control.numerator / control.denominator AS control_probability",
        )
    )

"""Column expressions for prices, amounts and exact monetary sums.

Amounts are stored as doubles with cent precision. They are summed as whole numbers of cents,
which doubles represent exactly up to 2**53, so sums are independent of row order, can't
overflow, and need no per-row decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of the multiplier applied to the payload price to get the lake price; the max is exclusive.
MIN_PRICE_FACTOR = 0.2
MAX_PRICE_FACTOR = 2.0

_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"
_INTEGER_PART_PATTERN = r"(?<![.\d])\d+"
# Largest scale at which multiplying the fractional part by a 32-bit quantity is still exact.
_FRACTION_DECIMAL_TYPE = "decimal(27,26)"
_FACTOR_BITS = 48


def sent_price(price_text: Column) -> Column:
    """Parse a plain decimal price, ignoring surrounding spaces; return null for other formats."""
    return F.when(price_text.rlike(_DECIMAL_PATTERN), price_text.try_cast("double"))


def line_amount(price_text: Column, quantity: Column) -> Column:
    """Multiply the payload price by the quantity and round half-up to cents.

    Only the fractional part can need rounding, so only that part uses decimal arithmetic.
    """
    integer_part = F.substring_index(price_text, ".", 1).try_cast("double")
    fractional_part = F.regexp_replace(price_text, _INTEGER_PART_PATTERN, "0").try_cast(
        _FRACTION_DECIMAL_TYPE
    )
    cents = integer_part * quantity * 100 + F.rint(
        F.round(fractional_part * quantity, 2).cast("double") * 100
    )
    return F.when(price_text.rlike(_DECIMAL_PATTERN), cents / 100)


def price_factor(*key_columns: Column | str) -> Column:
    """Derive a deterministic, uniformly distributed price factor from ``key_columns``.

    Uses a hash instead of a random number so that task retries and batch replays produce the
    same price for each row.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(*key_columns), 64 - _FACTOR_BITS)
        / 2**_FACTOR_BITS
    )
    return MIN_PRICE_FACTOR + normalized_hash * (MAX_PRICE_FACTOR - MIN_PRICE_FACTOR)


def apply_price_factor(price: Column, factor: Column) -> Column:
    """Multiply the price by the factor and round half-up to cents."""
    return F.round(price * factor, 2)


def to_cents(amount_column: str = "total_amount") -> Column:
    """Convert an amount column to a whole number of cents."""
    return F.rint(F.col(amount_column) * 100)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount, treating null as 0."""
    return F.coalesce(cents, F.lit(0.0)) / 100


def sum_revenue(amount_column: str = "total_amount") -> Column:
    """Sum an amount column exactly to the cent, treating nulls as 0."""
    return from_cents(F.sum(to_cents(amount_column)))


def divide_cents(cents: Column, divisor: Column) -> Column:
    """Divide cents by an integer; return the amount rounded half-up, or null if the divisor is 0."""
    return F.round(F.try_divide(cents, divisor)) / 100

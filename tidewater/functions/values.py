"""Value Column expressions: strict number recognition, missing values, hashing, distances.

Recognising numbers by pattern first and casting second keeps bad input from failing a
whole job under ANSI mode: a value that does not look like a number becomes null (or is
sent to a quarantine by the caller) instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted as numbers.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
SIGNED_DIGITS_PATTERN = "^-?[0-9]+\\z"
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
PLAIN_DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(text: Column | str, pattern: str = INTEGER_PATTERN) -> Column:
    """A bigint when the text matches ``pattern`` and fits in 64 bits, else null."""
    c = _col(text)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def decimal_or_null(text: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """A double when the text is a plain decimal (no exponent, NaN or infinity), else null."""
    c = _col(text)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def missing_marked(text: Column | str, missing: str = "?") -> Column:
    """Null when the field contains the missing marker, else the field unchanged."""
    c = _col(text)
    return F.when(~c.contains(missing), c)


def missing_to_zero(value: Column | str) -> Column:
    """A missing number (null or NaN) becomes 0.0."""
    c = _col(value)
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def present(value: Column | str) -> Column:
    """True when a number is neither null nor NaN."""
    c = _col(value)
    return c.isNotNull() & ~F.isnan(c)


def left_sum(values: Sequence[Column]) -> Column:
    """Sum evaluated strictly left to right, so floating-point results are reproducible."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total


def md5_bucket(text: Column, modulo: int) -> Column:
    """First 8 hex digits of ``md5(text)`` read as an unsigned number, modulo ``modulo``.

    The bucket depends only on the text, never on partitioning or task order.
    """
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulo)).cast("int")


def seeded_md5_bucket(seed: int | str, value: Column | str, modulo: int) -> Column:
    """:func:`md5_bucket` of the text ``"<seed>:<value>"``."""
    return md5_bucket(F.concat(F.lit(f"{seed}:"), _col(value).cast("string")), modulo)


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Squared Euclidean distance between two points given coordinate by coordinate."""
    return left_sum([(x - y) * (x - y) for x, y in zip(a, b, strict=True)])


def array_squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two equal-length double arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def gaussian_similarity(distance2: Column, sigma: float = 1.0) -> Column:
    """Gaussian kernel ``exp(-d^2 / (2 sigma^2))`` of a squared distance."""
    return F.exp(-distance2 / F.lit(2.0 * sigma * sigma))


def array_part(values: Column | str, start: int, length: int | None = None) -> Column:
    """Elements of an array from zero-based ``start``: ``length`` of them, or all the rest."""
    c = _col(values)
    n = F.greatest(F.size(c) - F.lit(start), F.lit(0)) if length is None else F.lit(length)
    return F.slice(c, start + 1, n)


def array_last(values: Column | str) -> Column:
    """The last element of an array (null for an empty array)."""
    c = _col(values)
    return F.when(F.size(c) > 0, F.element_at(c, -1))


def array_but_last(values: Column | str) -> Column:
    """All elements of an array except the last."""
    c = _col(values)
    return F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0)))


def row_to_map(**fields: Column | str) -> Column:
    """A ``map<string,string>`` from field name to the value written as text."""
    parts: list[Column] = []
    for name, value in fields.items():
        parts.extend([F.lit(name), _col(value).cast("string")])
    return F.create_map(*parts)

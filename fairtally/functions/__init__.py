"""Column expressions shared by all jobs: parsing, seeded hashing, distances."""

from fairtally.functions.hashing import h32, uniform
from fairtally.functions.numbers import (
    DECIMAL_NUMBER,
    ascii_digits,
    integer_reason,
    integer_value,
)
from fairtally.functions.distance import euclidean, nearest_of

__all__ = [
    "h32",
    "uniform",
    "DECIMAL_NUMBER",
    "ascii_digits",
    "integer_reason",
    "integer_value",
    "euclidean",
    "nearest_of",
]

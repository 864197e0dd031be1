"""Finding the k-th largest value of a column without sorting the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 4096


def kth_largest(rows: DataFrame, value: str, k: int) -> float | None:
    """The k-th largest ``value``, or None when there are fewer than ``k`` rows.

    Each pass counts the values of the range still in question in 4,096 bins and
    goes on with the bin that holds the answer, so only counts reach the driver.
    """
    column = F.col(value)
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 0 < k <= n:
        return None
    above = 0  # values over the range
    while low < high:
        width = (high - low) / _BINS
        if width == 0 or low + width == low:
            break
        place = F.least(F.floor((column - low) / width), F.lit(_BINS - 1))
        bins = (rows.where(column.between(low, high)).groupBy(place.alias("place"))
                .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                .orderBy(F.desc("place")).collect())
        for held in bins:
            if above + held["n"] >= k:
                low, high = held["low"], held["high"]
                break
            above += held["n"]
    return high

"""Window frame statistics: mean, median, standard deviation, max and min.

Nulls are ignored. The median is the lower median, so it is always an observed value. The sample
standard deviation is used: null for fewer than two values and exactly 0 when all are equal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATISTICS = ("mean", "median", "std", "max", "min")


def statistic_names(template: str) -> list[str]:
    """Return the five statistic column names for a template such as ``{}_part``."""
    return [template.format(statistic) for statistic in STATISTICS]


def mean_and_stddev(
    count: Column, median: Column, offset_sum: Column, squared_offset_sum: Column
) -> tuple[Column, Column]:
    """Compute the mean and standard deviation from the sums of ``x - median`` and its square.

    The median is within one standard deviation of the mean, which avoids catastrophic cancellation.
    """
    variance = F.try_divide(
        squared_offset_sum - F.try_divide(F.pow(offset_sum, 2), count), count - 1
    )
    return median + F.try_divide(offset_sum, count), F.sqrt(variance)


def round_to_six_decimals(number: Column) -> Column:
    """Round to six decimal places, avoiding the slow string conversion in Spark's built-in."""
    return F.rint(number * 1e6) / 1e6


def band_bounds(mean: Column, stddev: Column) -> dict[str, Column]:
    """Return the mean plus and minus one standard deviation, neither scaled nor clipped at zero."""
    return {"upper": mean + stddev, "lower": mean - stddev}

"""Star rating validation, rounding and the three sentiment buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, when

from stargrove.functions.numbers import as_column

STARS = (1, 2, 3, 4, 5)
LOWEST, HIGHEST = STARS[0], STARS[-1]
BUCKETS = NEGATIVE, NEUTRAL, POSITIVE = (0, 1, 2)


def is_whole_star(value: Column | str) -> Column:
    """Check whether the value is an integer rating from 1 to 5."""
    return as_column(value).isin(*STARS)


def clamp_to_star_range(prediction: Column | str) -> Column:
    """Clamp the prediction to [1, 5]. Expects finite values: null and NaN become five stars."""
    return greatest(least(prediction, lit(HIGHEST)), lit(LOWEST))


def rounded_stars(prediction: Column | str) -> Column:
    """Round the prediction half up and clamp it to [1, 5]; return null unless it is finite."""
    rounded = floor(clamp_to_star_range(prediction) + 0.5).cast("double")
    return when(F.abs(prediction) < float("inf"), rounded)


def star_bucket(stars: Column | str) -> Column:
    """Map a rating to a sentiment bucket: negative (<= 2), neutral (<= 3) or positive (> 3)."""
    stars = as_column(stars)
    return (
        when(stars <= 2, NEGATIVE).when(stars <= 3, NEUTRAL).when(stars > 3, POSITIVE)
    )


def hit_flags(actual: Column | str, rounded: Column | str) -> dict[str, Column]:
    """Return 1.0/0.0 indicators for an exact match, a match within one star and a bucket match."""
    actual = as_column(actual)
    rounded = as_column(rounded)
    hits = {
        "correct": rounded == actual,
        "within1": F.abs(rounded - actual) <= 1,
        "bucket_ok": star_bucket(rounded) == star_bucket(actual),
    }
    return {name: hit.cast("double") for name, hit in hits.items()}

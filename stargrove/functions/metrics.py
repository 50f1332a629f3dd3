"""The five evaluation metrics, as aggregates that can be computed in a single ``agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from stargrove.functions.numbers import as_column
from stargrove.functions.stars import hit_flags, rounded_stars

METRICS = ("rmse", "mae", "rounded_accuracy", "within1_accuracy", "bucket3_accuracy")


def absolute_error(
    actual: Column | str = "actual", prediction: Column | str = "prediction"
) -> Column:
    """Return the absolute error of the unrounded prediction."""
    return F.abs(as_column(actual) - as_column(prediction))


def squared_error(
    actual: Column | str = "actual", prediction: Column | str = "prediction"
) -> Column:
    """Return the squared error of the unrounded prediction."""
    error = as_column(actual) - as_column(prediction)
    return error * error


def rmse(
    actual: Column | str = "actual", prediction: Column | str = "prediction"
) -> Column:
    """Return the root mean squared error of a group."""
    return sqrt(avg(squared_error(actual, prediction)))


def mae(
    actual: Column | str = "actual", prediction: Column | str = "prediction"
) -> Column:
    """Return the mean absolute error of a group."""
    return avg(absolute_error(actual, prediction))


def metrics(
    actual: Column | str = "actual",
    prediction: Column | str = "prediction",
    rows: str | None = None,
) -> list[Column]:
    """Return RMSE and MAE for the raw prediction and three accuracies for the rounded one.

    For pre-aggregated input, ``rows`` names the row count column to use as a weight.
    """
    scores = _row_metrics(actual, prediction)
    if rows is None:
        return _metrics_from_means([avg(score) for score in scores])
    return _metrics_from_means(
        [try_divide(F.sum(score * col(rows)), F.sum(rows)) for score in scores]
    )


def metric_sums(
    actual: Column | str = "actual", prediction: Column | str = "prediction"
) -> list[Column]:
    """Return partial sums for :func:`metrics`, for pre-aggregating rows before a join."""
    scores = zip(METRICS, _row_metrics(actual, prediction))
    return [
        count("*").alias("n_rows"),
        *(F.sum(s).alias(f"{name}_sum") for name, s in scores),
    ]


def metrics_from_sums() -> list[Column]:
    """Compute ``n_rows`` and the five metrics from the output of :func:`metric_sums`."""
    n_rows = F.sum("n_rows")
    means = [F.sum(f"{name}_sum") / n_rows for name in METRICS]
    return [n_rows.alias("n_rows"), *_metrics_from_means(means)]


def weighted_count_if(condition: Column, rows: Column | str = "n_rows") -> Column:
    """Compute ``count_if`` over pre-aggregated input, weighted by the counts in ``rows``."""
    return F.sum(when(condition, as_column(rows)).otherwise(0))


def split_gain(
    rows: Column, label_sum: Column, child_rows: Column, child_label_sum: Column
) -> Column:
    """Return the reduction in the sum of squared errors from splitting a node in two.

    The formula is symmetric in the two children, so splits with the same gain compare as equal.
    The result is null if either child is empty.
    """
    rows = rows.cast("double")
    child_rows = child_rows.cast("double")
    imbalance = child_label_sum * rows - label_sum * child_rows
    return try_divide(imbalance * imbalance, rows * (child_rows * (rows - child_rows)))


def _row_metrics(actual: Column | str, prediction: Column | str) -> list[Column]:
    hits = hit_flags(actual, rounded_stars(prediction))
    return [
        squared_error(actual, prediction),
        absolute_error(actual, prediction),
        *hits.values(),
    ]


def _metrics_from_means(means: list[Column]) -> list[Column]:
    mean_squared_error, *other_means = means
    values = [sqrt(mean_squared_error), *other_means]
    return [value.alias(name) for name, value in zip(METRICS, values)]

"""Bayesian smoothing for groups with few observations."""

from pyspark.sql import Column

from tillhouse.functions.numbers import zero_if_null


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean ``total / count``, smoothed with ``prior_weight`` pseudo-observations of ``prior``.

    Small groups stay close to the prior, unseen groups equal it, and large groups approach their sample mean.
    """
    return (zero_if_null(total) + prior * prior_weight) / (
        zero_if_null(count) + prior_weight
    )

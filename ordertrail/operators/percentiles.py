"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.ordering import with_position


def percentiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """The percentiles of ``value`` in each group: one column per entry of ``shares``.

    With n values in ascending order, numbered from 0, the percentile is the
    value at ``share * (n - 1)``, interpolated linearly between its
    neighbours. Missing values don't count, and groups without values have no
    row.

    Spark's ``percentile`` gathers all distinct values of a group in one task.
    Here the rows get positions in one distributed sort by group and value,
    and only those next to the wanted positions are picked.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, value)
    placed = with_position(rows, [*[F.col(k).asc() for k in keys], F.col(value).asc()], start=0)
    groups = placed.groupBy(*keys).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    places = {name: F.lit(share) * (F.col("_n") - 1) for name, share in shares.items()}
    wanted = groups.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_name"),
                        (F.col("_first") + side(place)).alias("position"),
                        # The weight of a neighbour falls with its distance; a whole position has the full weight once.
                        weight(place - F.floor(place)).alias("_weight"),
                    )
                    for name, place in places.items()
                    for side, weight in ((F.floor, lambda part: 1 - part), (F.ceil, lambda part: part))
                ]
            )
        ),
    )
    picked = placed.select("position", value).join(wanted, "position")
    return picked.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("_name") == name, F.col(value) * F.col("_weight"))).alias(name) for name in shares]
    )

"""The pay rules a company may set, and how a plan computes several sets of them at once."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PayPolicy:
    """One set of pay rules; the defaults are those in force.

    ``grace_minutes``: lateness up to this counts as none. ``long_span_minutes``: spans
    beyond this lose the day's break. ``rate_divisor``: the daily rate is a year's salary
    over this. ``known_after_days``: pay each period from what was known at 00:00 UTC of
    that day after its end, not from all data.
    """

    grace_minutes: int = 10
    long_span_minutes: int = 300
    rate_divisor: int = 22
    known_after_days: int | None = None


IN_FORCE = PayPolicy()


def with_policies(df: DataFrame, policies: tuple[PayPolicy, ...]) -> DataFrame:
    """``df`` once for each policy, with its number as ``scenario`` and its rules as columns."""
    values = [[F.lit(i).alias("scenario"), *[F.lit(v).cast("int").alias(k) for k, v in asdict(p).items()]]
              for i, p in enumerate(policies)]
    if len(values) == 1:
        return df.select("*", *values[0])
    return df.select("*", F.inline(F.array(*[F.struct(*v) for v in values])))

"""Joins of two series in time: totals just before a moment, and events close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND

#: Stands for a time before all others, in days and microseconds.
_BEFORE_ALL = -(1 << 40)


def totals_before(moves: DataFrame, moments: DataFrame, key: str) -> DataFrame:
    """Per moment, what the moves of its key add up to before it.

    ``moves`` has ``key``, ``at``, ``n`` and ``total``, with a null ``at`` before all times;
    ``moments`` has ``key``, ``at`` and a unique ``id``.  Returns id, n and total.
    Moves at the very time of a moment don't count.

    Both series are put together and added up in order of time.  Whole days are added up
    first, so a window spans only the rows of a key on one day, and a key with
    very many rows is spread over tasks.  Moves before all times count through these sums alone.
    """
    rows = moves.select(key, "at", "n", "total", F.lit(None).cast("bigint").alias("id")).unionByName(
        moments.select(key, "at", F.lit(0).alias("n"), F.lit(0.0).alias("total"), "id")
    )
    micros = F.unix_micros("at")
    rows = rows.withColumn("micros", F.coalesce(micros, F.lit(_BEFORE_ALL))).withColumn(
        "day", F.coalesce(F.floor(micros / MICROS_PER_DAY), F.lit(_BEFORE_ALL))
    )
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "day").agg(F.sum("n").alias("day_n"), F.sum("total").alias("day_total"))
    days = days.select(key, "day", *[F.coalesce(F.sum(f"day_{c}").over(earlier_days), F.lit(0)).alias(f"before_{c}") for c in ("n", "total")])
    earlier = Window.partitionBy(key, "day").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.where("at is not null or id is not null")
        .select(key, "day", "id", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "total")])
        .where("id is not null")
        .join(days, [key, "day"])
        .select("id", (F.col("before_n") + F.col("n")).alias("n"), (F.col("before_total") + F.col("total")).alias("total"))
    )


def met_users(ratings: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Pairs of users who rated the same business at most ``within_seconds`` apart.

    ``ratings`` has ``user_id, business_id, event_time``.  Returns user_id_1 < user_id_2,
    ``n_businesses`` where they met and ``closest_seconds``, rounded down.

    Time is cut into slots of that length, and only neighbouring slots of a business
    are joined.  So even a business that everyone rates is compared slot by slot, each in a task of its own.
    """
    reach = within_seconds * MICROS_PER_SECOND
    timed = ratings.select("user_id", "business_id", F.unix_micros("event_time").alias("micros")).distinct()
    slot = F.floor(F.col("micros") / reach)
    x = timed.select(F.col("user_id").alias("user_id_1"), "business_id", F.col("micros").alias("micros_1"), slot.alias("slot"))
    y = timed.select(
        F.col("user_id").alias("user_id_2"), "business_id", F.col("micros").alias("micros_2"), F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    )
    apart = F.abs(F.col("micros_1") - F.col("micros_2"))
    met = x.join(y, ["business_id", "slot"]).where((F.col("user_id_1") < F.col("user_id_2")) & (apart <= reach))
    users = ["user_id_1", "user_id_2"]
    return (
        met.groupBy(*users, "business_id").agg(F.min(apart).alias("closest"))
        .groupBy(*users).agg(F.count("*").alias("n_businesses"), F.floor(F.min("closest") / MICROS_PER_SECOND).alias("closest_seconds"))
    )

"""Corrections of windowed totals as signed changes.

When a user's segment is corrected, the user's view time leaves the totals of the old
segment and joins those of the new one. Only views of corrected users are summed again;
all other totals stay as they are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def corrected_users(before: DataFrame, after: DataFrame) -> DataFrame:
    """user_id, old_gender and new_gender of the users whose gender differs; null where the user does not exist."""
    joined = before.select("user_id", F.col("gender").alias("old_gender")).join(
        after.select("user_id", F.col("gender").alias("new_gender")), "user_id", "full"
    )
    return joined.where(~F.col("old_gender").eqNullSafe(F.col("new_gender")))


def signed_changes(user_totals: DataFrame) -> DataFrame:
    """What corrections change in the totals of each (window, gender, page).

    user_totals: window, page_id, user_id, view_time, old_gender, new_gender; one row per
    window, page and corrected user. Old values count as minus, new ones as plus.
    """
    sides = (("old_gender", -1), ("new_gender", 1))
    signs = F.array(*[F.struct(F.col(gender).alias("gender"), F.lit(sign).alias("sign")) for gender, sign in sides])
    signed = user_totals.select("window", "page_id", "view_time", F.inline(signs)).where(F.col("gender").isNotNull())
    return signed.groupBy("window", "gender", "page_id").agg(
        F.sum(F.col("view_time") * F.col("sign")).cast("long").alias("total_view_time"),
        F.sum("sign").cast("long").alias("unique_users"),
    )


def apply_signed_changes(stats: DataFrame, changes: DataFrame) -> DataFrame:
    """Totals after the changes; a page that no user is left for disappears."""
    summed = stats.select(*changes.columns).unionByName(changes).groupBy("window", "gender", "page_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total_view_time", "unique_users")]
    )
    return summed.where("unique_users > 0")

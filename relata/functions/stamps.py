"""The time and the user of a run, to stamp rows with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def run_stamp(spark: SparkSession, at: dt.datetime | None = None, user: str | None = None) -> dict[str, Column]:
    """Columns changed_at and changed_by, by default now in the session's time zone and the session's user.

    Both are fixed when this is called, so every row of an action gets the same ones,
    however often Spark computes it.
    """
    now = spark.range(1).select(F.localtimestamp().alias("at"), F.current_user().alias("user")).first()
    return {"changed_at": F.lit(at or now.at).cast("timestamp_ntz"), "changed_by": F.lit(user or now.user)}

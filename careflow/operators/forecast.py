"""Expected appointments per clinic and day, for staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days that give a clinic's level, and days that give the rhythm of the week.
LEVEL_DAYS = 56
RHYTHM_DAYS = 364


def clinic_demand_forecast(clinics: DataFrame, appointments: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Confirmed appointments to expect at every clinic on each of ``days`` dates from ``as_of`` on.

    A clinic's average over its last eight weeks is scaled by how busy that weekday is across all
    clinics over the last year.  Appointments from ``as_of`` on are not looked at.
    """
    age = F.datediff(F.lit(as_of), "appointment_date")
    past = appointments.filter((F.col("status") == "confirmed") & (age > 0) & (age <= RHYTHM_DAYS))
    level = past.filter(age <= LEVEL_DAYS).groupBy("clinic_id").agg((F.count(F.lit(1)) / LEVEL_DAYS).alias("level"))
    busy = past.groupBy(F.dayofweek("appointment_date").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    # Days on which all clinics are closed count, too.
    weekday = past.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday")).join(busy, "weekday", "left").fillna(0, ["n"])
    total = past.select(F.count(F.lit(1))).scalar()
    # One extra week of even demand steadies the rhythm where there is little to learn from.
    rhythm = weekday.select("weekday", ((F.col("n") + 1) * 7 / (total + 7)).alias("rhythm"))
    dates = F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days - 1))))
    grid = clinics.select(F.col("id").alias("clinic_id")).distinct().withColumn("date", dates)
    return (grid.join(level, "clinic_id", "left").withColumn("weekday", F.dayofweek("date")).join(rhythm, "weekday")
            .select("clinic_id", "date", (F.coalesce("level", F.lit(0.0)) * F.col("rhythm")).alias("expected")))

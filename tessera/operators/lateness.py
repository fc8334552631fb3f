"""Chance that a flight arrives late, learned from earlier flights."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Minutes after schedule from which an arrival is late.
LATE_MINUTES = 15
#: Places that category values are hashed to; a value never seen in training has a place without weight.
HASH_PLACES = 2**18
#: Pull towards zero on every weight, so that rare values say little.
PENALTY = 0.002
#: What is known at take-off and used as it is: every value has its own weight.
CATEGORIES = ["carrier", "flight_num", "tail_num", "origin", "dest", "month", "day_of_week"]


def _steps(column: str, width: int, most: int) -> Column:
    """Ranges of ``width`` as text, all of ``most`` and above in one."""
    return F.least(F.floor(F.greatest(F.col(column), F.lit(-most)) / width), F.lit(most // width)).cast("string")


def known_at_take_off() -> list[Column]:
    return [
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATEGORIES),
        _steps("dep_delay", 3, 90).alias("departure_delay"),
        _steps("taxi_out", 5, 60).alias("taxi"),
        _steps("crs_dep_time", 100, 2400).alias("departure_hour"),
        _steps("crs_arr_time", 100, 2400).alias("arrival_hour"),
        _steps("distance", 250, 3000).alias("length"),
        F.concat_ws(">", "origin", "dest").alias("route"),
    ]


def late_arrival_chances(flights: DataFrame, test_year: int) -> DataFrame:
    """``line_id, late, probability`` for every flight from ``test_year`` on, fitted to the earlier ones.

    A logistic regression over hashed categories: its size does not grow with the
    number of airports, aircraft or flights.  Delays after take-off are not used.
    Without earlier flights every chance is one half.
    """
    late = F.col("arr_delay") >= LATE_MINUTES
    rows = flights.select("line_id", "year", late.alias("late"), *known_at_take_off())
    names = rows.columns[3:]
    earlier = rows.where(F.col("year") < test_year).withColumn("label", F.col("late").cast("double"))
    later = rows.where(F.col("year") >= test_year)
    earlier = earlier.select("label", *names).persist(StorageLevel.MEMORY_AND_DISK)
    if earlier.isEmpty():
        return later.select("line_id", "late", F.lit(0.5).alias("probability"))
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASH_PLACES)
    regression = LogisticRegression(regParam=PENALTY, maxIter=40, standardization=False)
    model = Pipeline(stages=[hasher, regression]).fit(earlier)
    earlier.unpersist()
    return model.transform(later).select("line_id", "late", vector_to_array("probability")[1].alias("probability"))

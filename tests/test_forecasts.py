"""Late-arrival forecasts and alarms for traffic unlike the training traffic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.lateness import late_arrival_chances
from tessera.operators.ranking import value_at_share
from tessera.plans import connections as C
from tessera.plans import flights as FL
from tessera.plans import punctuality as P

AT_TAKE_OFF = {
    "line_id", "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "crs_arr_time", "crs_elapsed",
    "dep_delay", "taxi_out", "carrier", "flight_num", "tail_num", "origin", "dest", "distance",
}


def test_late_arrivals_beat_the_constant_forecast(spark, medium_dir):
    found = P.predict_late_arrivals(spark, medium_dir).collect()
    rows = FL.flights(spark, medium_dir, na="zero")
    assert len(found) == rows.where("year >= 2008").count()
    assert all(0 <= r.probability <= 1 for r in found)
    constant = rows.where("year < 2008").agg(F.avg((F.col("arr_delay") >= 15).cast("double"))).first()[0]
    error = sum((r.probability - r.late) ** 2 for r in found) / len(found)
    assert error < 0.9 * sum((constant - r.late) ** 2 for r in found) / len(found)


def test_forecasts_use_only_what_is_known_at_take_off(spark, small_dir):
    rows = FL.flights(spark, small_dir, na="zero").cache()
    hidden = [c for c in rows.columns if c not in AT_TAKE_OFF]
    later = F.col("year") >= 2008
    changed = rows.withColumns({
        c: F.when(later, F.lit(7).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c in hidden
    }).withColumn("tail_num", F.when(later, "never seen").otherwise(F.col("tail_num")))
    before = late_arrival_chances(rows.withColumn("tail_num", F.when(later, "never seen").otherwise(F.col("tail_num"))), 2008)
    after = late_arrival_chances(changed, 2008)
    chances = {r.line_id: r.probability for r in before.collect()}
    assert {r.line_id: r.probability for r in after.collect()} == pytest.approx(chances, abs=1e-6)
    assert {r.probability for r in late_arrival_chances(rows.where(later), 2008).collect()} == {0.5}


def test_value_at_share_equals_a_full_sort(spark):
    chosen = random.Random(2)
    cases = [[5.0], [1.0, 1.0, 2.0], [chosen.lognormvariate(0, 9) for _ in range(1001)], [0.1 + 0.2, 0.3, 1e300, 0.0] * 25]
    for values in cases:
        frame = spark.createDataFrame([(v,) for v in values], "v double")
        for share in ("0.01", "0.5", "0.99", "1"):
            assert value_at_share(frame, "v", share, 10) == sorted(values)[math.ceil(len(values) * float(share) - 1e-9) - 1]
    assert value_at_share(frame.where("false"), "v", "0.99") is None


def test_alarm_is_raised_for_unknown_attacks(spark, medium_dir, scratch):
    found = C.novel_attack_alarm(spark, medium_dir, report_dir=scratch).collect()
    assert len(found) == C.connection_features(spark, medium_dir).where("split = 'test'").count()
    train = sorted(r.distance for r in spark.read.parquet(f"{scratch}/distances").where("split = 'train'").collect())
    threshold = train[math.ceil(len(train) * 99 / 100) - 1]
    assert all(r.flagged == (r.distance > threshold) for r in found)

    def share(rows):
        return sum(r.flagged for r in rows) / len(rows)

    assert share([r for r in found if r.label == 5]) > 0.5 > 0.05 > share([r for r in found if r.label != 5])

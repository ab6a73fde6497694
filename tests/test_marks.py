from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sightline.operators import marks
from sightline.plans import layers


def test_marks_tell_rows_apart_in_all_blocks(spark, scratch):
    rows = spark.range(0, 100_000, 1, 3).select("id", ((F.col("id") % 2) * (1 << 33) + F.col("id")).alias(marks.ROW))
    chosen = rows.where("id % 7 = 0 OR id IN (1, 32767, 32768, 32769, 65536, 99999)")
    flagged = marks.flag_marked(rows, marks.write_marks(chosen, os.path.join(scratch, "marks")), "hit")
    wrong = flagged.where("hit != (id % 7 = 0 OR id IN (1, 32767, 32768, 32769, 65536, 99999))")
    assert (flagged.count(), wrong.count()) == (100_000, 0)
    none = marks.write_marks(rows.where("false"), os.path.join(scratch, "none"))
    assert marks.flag_marked(rows, none, "hit").where("hit").isEmpty()


def test_differing_dates_see_copies_and_nulls(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    table = lambda rows: spark.createDataFrame(rows, "event_date date, a bigint, b bigint")
    x = table([(days[0], 1, 2), (days[1], 1, 1), (days[1], 1, 1), (days[2], None, 5), (days[3], 4, 4), (None, 1, 1)])
    y = table([(days[0], 1, 2), (days[1], 1, 1), (days[2], 5, None), (days[4], 4, 4), (None, 1, 2)])
    assert {r[0] for r in layers.differing_dates(x, y).collect()} == {*days[1:], None}
    assert layers.differing_dates(x, x).isEmpty()

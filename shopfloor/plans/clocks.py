"""Device times that can't be right, and what they must have been about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.temporal import instant_micros
from shopfloor.operators import scan
from shopfloor.plans.period import OFFSET_SCAN_WIDTH
from shopfloor.plans.telemetry import one_per_offset

#: Clocks that were never set start in January 2000.
FIRST_SOUND = "2001-01-01"


def repaired_times(rows: DataFrame, latest: dt.datetime | str, scan_width: int = OFFSET_SCAN_WIDTH) -> DataFrame:
    """Telemetry rows, one per offset, with ``faulty`` and ``repaired_timestamp``.

    A time is faulty if it is missing, before ``FIRST_SOUND`` or after ``latest``. Rows are
    delivered in the order of their offsets, so the machine's clock had by then reached the
    greatest sound time delivered before: that is the repaired time, null if there is none.
    """
    time = F.col("timestamp")
    sound = time.isNotNull() & (time >= instant_micros(FIRST_SOUND) // 1000) & (time <= instant_micros(latest) // 1000)
    judged = one_per_offset(rows).withColumn("faulty", ~sound).withColumn("_sound", F.when(sound, time))
    reached = scan.running_max(judged, ["machine_id"], ["offset"], "_sound", scan_width, out="_reached", inclusive=False)
    return reached.select(*rows.columns, "faulty", F.when(F.col("faulty"), F.col("_reached")).alias("repaired_timestamp"))

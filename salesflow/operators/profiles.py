"""One typed row per person from the current cells of the person table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.cells import current_cells

# The columns of a profile and the column family that holds each.
FIELDS = {"name": "base_info", "age": "base_info", "city": "base_info", "phone": "base_info",
          "email": "base_info", "note": "extra", "tags": "extra"}


def person_profiles(store: DataFrame) -> DataFrame:
    """Profiles with ``n_other`` cells that belong to no field, and the newest version of all.

    Texts stay as they are; a missing cell gives null, and so does an age that is not a
    number of up to three digits. An older version never fills in for a current one.
    """
    cells = current_cells(store.where("tbl = 'person_info'"))
    own = {f: (F.col("family") == family) & (F.col("qualifier") == f) for f, family in FIELDS.items()}
    known = F.array(*(own.values()))
    rows = cells.groupBy("row_key").agg(
        *(F.max(F.when(is_own, F.col("value"))).alias(f) for f, is_own in own.items()),
        F.count_if(~F.array_contains(known, True)).alias("n_other"), F.max("version").alias("last_version"))
    age = F.trim("age")
    return rows.withColumn("age", F.when(age.rlike("^[0-9]{1,3}$"), age.try_cast("int")))

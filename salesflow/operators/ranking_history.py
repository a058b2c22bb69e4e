"""Every change of a day's best-selling provinces, batch by batch.

A day's batches are replayed in runs. A run starts from the totals that earlier batches
left, so the runs of one day, busy or not, are replayed side by side. The replay keeps one
total per province and compares the list after each batch with the list before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.schemas import SUM_AMOUNT, TOTALS_KEY

BATCHES_A_RUN = 1000
HISTORY = "create_date string, batch_id long, rank int, province_id string, sum_amt decimal(28,2)"


def _with_starts(contributions: DataFrame) -> DataFrame:
    """Contributions by run, and for every run the totals before it, with no ``batch_id``.

    The runs of a day are those in which it has a contribution.
    """
    rows = contributions.select(
        *TOTALS_KEY, F.floor(F.col("batch_id") / BATCHES_A_RUN).alias("run"), "batch_id", "sum_amt")
    in_run = rows.groupBy(*TOTALS_KEY, "run").agg(F.sum("sum_amt").alias("sum_amt"))
    upto = F.sum("sum_amt").over(Window.partitionBy(*TOTALS_KEY).orderBy("run")).cast(SUM_AMOUNT)
    until = F.lead("run").over(Window.partitionBy(*TOTALS_KEY).orderBy("run"))
    # A province's total stands in every run of the day up to the next one that adds to it.
    totals = in_run.select(*TOTALS_KEY, "run", upto.alias("sum_amt"), until.alias("until"))
    runs = in_run.groupBy("create_date").agg(F.array_sort(F.collect_set("run")).alias("runs"))
    later = F.expr("explode(filter(runs, r -> r > run and (until is null or r <= until)))")
    starts = totals.join(runs, "create_date").select(
        *TOTALS_KEY, later.alias("run"), F.lit(None).cast("long").alias("batch_id"), "sum_amt")
    return rows.unionByName(starts)


def top_history(contributions: DataFrame, n: int = 5) -> DataFrame:
    """The lists of the ``n`` provinces with most sales, for each batch that changed a day's list.

    ``contributions`` has what each ``batch_id`` adds to a day and province. A list changes
    if its provinces or their order do; new amounts alone are no change. Ties go to the
    smaller province text.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, batch_id, totals, listed, out = None, None, {}, [], []

        def close() -> None:
            """Compares the list after the rows of ``batch_id`` with the one before."""
            nonlocal listed
            best = nsmallest(n, ((-amount, p) for p, amount in totals.items()))
            names = [p for _, p in best]
            if batch_id is not None and names != listed:
                out.extend((run[0], batch_id, i + 1, p, -a) for i, (a, p) in enumerate(best))
            listed = names

        for batch in batches:
            for day, number, current, province, amount in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                if run is not None and (run, batch_id) != ((day, number), current):
                    close()
                if run != (day, number):
                    totals, listed = {}, []
                run, batch_id = (day, number), current
                totals[province] = totals.get(province, 0) + amount
            yield from found(out)
            out.clear()
        if run is not None:
            close()
            yield from found(out)

    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.decimal128(28, 2)]
    names = [c.split()[0] for c in HISTORY.split(", ")]

    def found(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds, strict=True)], names)

    return (_with_starts(contributions).repartition("create_date", "run")
            .sortWithinPartitions("create_date", "run", F.asc_nulls_first("batch_id"))
            .select("create_date", "run", "batch_id", "province_id", "sum_amt")
            .mapInArrow(replay, HISTORY))

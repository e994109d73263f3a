"""Questions about order in time: what came before, what was valid then, how much until then.

A plain window puts all rows of a key into one task, but one customer can hold
a tenth of all trades and one ticker far more. So each key's rows are cut into
blocks of time. A window runs within each block, and what a block takes over
from the earlier ones comes from one small row a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTERVAL_DAYS = 32


def _added(before: Column, here: Column) -> Column:
    return F.coalesce(before + here, before, here)


#: How a measure is taken over rows, and how two parts of it are put together.
MEASURES = {"sum": (F.sum, _added), "max": (F.max, F.greatest)}


def running(df: DataFrame, keys: list[str], order: list[str], block: Column | None,
            measures: dict[str, tuple[str, Column]]) -> DataFrame:
    """``df`` with the ``sum`` or ``max`` of each measure over the rows of its key before it, null for the first.

    ``measures`` maps a new column to ``(how, value)``. ``block`` must not
    fall along ``order``, and no two rows of a key may be equal in ``order``.
    Keys and blocks hold no nulls. Nulls among the values are skipped. Without
    a block each key is worked through by one task, which suits keys of known
    size: rows that already lie together by key aren't shuffled again.
    """
    if block is None:
        before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({name: MEASURES[how][0](value).over(before) for name, (how, value) in measures.items()})
    values = {f"_{name}": value for name, (_, value) in measures.items()}
    rows = df.withColumns({"_block": block} | values)
    here = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    take = {name: MEASURES[how][0] for name, (how, _) in measures.items()}
    join = {name: MEASURES[how][1] for name, (how, _) in measures.items()}
    totals = rows.groupBy(*keys, "_block").agg(*[take[m](f"_{m}").alias(f"_{m}") for m in measures])
    taken_over = totals.select(*keys, "_block", *[take[m](f"_{m}").over(earlier).alias(f"_{m}_before") for m in measures])
    return (rows.withColumns({f"_{m}_here": take[m](f"_{m}").over(here) for m in measures})
            .join(taken_over, [*keys, "_block"])
            .select(*df.columns, *[join[m](F.col(f"_{m}_before"), F.col(f"_{m}_here")).alias(m) for m in measures]))


def last_before(rows: DataFrame, events: DataFrame, key: str, time: str, block: Column,
                order: list[str], name: str = "previous") -> DataFrame:
    """As-of join: ``rows`` with the last of the ``events`` of its key that lies before its time.

    Both sides have the columns ``key`` and ``time``. The event comes as a
    struct of ``time`` and its other columns; of several at one time the
    largest counts, compared by the columns ``order`` first. Events at a row's
    own time don't count, rows without key or time find none, and every row
    comes back once.
    """
    rest = [c for c in events.columns if c not in (key, time, *order)]
    at_time = (events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
               .groupBy(key, time).agg(F.max(F.struct(time, *order, *rest)).alias("_event")))
    asked = (rows.select(key, time).where(F.col(key).isNotNull() & F.col(time).isNotNull()).distinct()
             .withColumn("_event", F.lit(None).cast(at_time.schema["_event"].dataType)))
    # at one time the question comes before the event
    line = asked.unionByName(at_time).withColumn("_turn", F.col("_event").isNotNull())
    found = (running(line, [key], [time, "_turn"], block, {name: ("max", F.col("_event"))})
             .where(~F.col("_turn")).select(key, time, name))
    return rows.join(found, [key, time], "left")


def within_intervals(events: DataFrame, intervals: DataFrame, key: str, time: str, start: str, stop: str) -> DataFrame:
    """Each pair of an event and an interval of its key that holds the event's date, both ends included.

    An interval is entered once for each span of ``INTERVAL_DAYS`` days that
    it touches, so pairs are found by equality and only then checked.
    """
    def span(date: Column) -> Column:
        return F.floor(F.unix_date(date) / INTERVAL_DAYS)
    entered = intervals.withColumn("_span", F.explode(F.sequence(span(F.col(start)), span(F.col(stop)))))
    return (events.withColumn("_span", span(F.col(time))).join(entered, [key, "_span"])
            .where(F.col(time).between(F.col(start), F.col(stop))).drop("_span"))

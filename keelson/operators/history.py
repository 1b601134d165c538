"""Joins and versions along time: what was known when, and when it changed.

``as_of_join`` gives every event the state that held at its time.  Events and
states are dealt by their key once, put in time order, and the last state is
carried forward; nothing is joined, so a key with many of both costs one pass
over its rows.

``version_history`` folds the loads of each key into versions, each with the
time span in which it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import col, is_floating


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_id: str,
    event_time: str,
    state_time: str,
    carried: Sequence[str],
    later_name: str,
) -> DataFrame:
    """Every event with the ``carried`` columns of its key's latest state not after the event.

    A state at exactly the event's time counts.  ``state_time`` and the carried
    columns are null where no state was there yet.  ``later_name`` counts the
    key's states after the event.  Events count once per ``event_id`` and
    states once per key and time.
    """
    state = F.struct(col(state_time).alias(state_time), *[col(c).alias(c) for c in carried])
    other = [c for c in events.columns if c != key]
    event = F.struct(*[col(c).alias(c) for c in other])
    both = events.select(col(key).alias("_key"), col(event_time).alias("_time"), col(event_id).alias("_id"), event.alias("_event")).unionByName(
        states.select(col(key).alias("_key"), col(state_time).alias("_time"), state.alias("_state")), allowMissingColumns=True
    )
    # States have no event id; nulls first puts them before the events of the same moment.
    placed = both.repartition("_key").dropDuplicates(["_key", "_time", "_id"])
    per_key = Window.partitionBy("_key")
    so_far = per_key.orderBy("_time", F.col("_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = placed.select(
        "_key",
        "_event",
        F.last("_state", ignorenulls=True).over(so_far).alias("_state"),
        (F.count("_state").over(per_key) - F.count("_state").over(so_far)).alias(later_name),
    )
    return filled.where(F.col("_event").isNotNull()).select(
        F.col("_key").alias(key), *[F.col("_event")[c].alias(c) for c in other], *[F.col("_state")[c].alias(c) for c in [state_time, *carried]], later_name
    )


def _differs(now: Column, before: Column, floating: bool) -> Column:
    """Null equals null and NaN equals NaN, as ``<=>`` has it; 0.0 and -0.0 are equal too."""
    return ~now.eqNullSafe(before) if not floating else ~(now + F.lit(0.0)).eqNullSafe(before + F.lit(0.0))


def version_history(loads: DataFrame, key: str, time: str) -> DataFrame:
    """(key, version, valid_from, valid_to, n_loads, changed, other columns as loaded).

    A load whose other columns all equal those of the load just before it
    extends that version; any difference starts the next one, also when an
    earlier value returns.  Rows equal in key and time are one load.
    """
    values = [c for c in loads.columns if c not in (key, time)]
    once = loads.repartition(col(key)).dropDuplicates([key, time])
    in_time = Window.partitionBy(key).orderBy(time)
    before = F.lag(F.struct(*[col(c).alias(c) for c in values])).over(in_time)
    stepped = once.withColumn("_before", before)
    names = [F.when(_differs(col(c), F.col("_before")[c], is_floating(loads.schema[c].dataType)), F.lit(c)) for c in values]
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*names)))
    marked = stepped.withColumn("changed", changed).withColumn("_starts", first | (F.size("changed") > 0))
    # Loads counted at the start of each version; the next start ends it.
    counted = marked.withColumns({"_load": F.row_number().over(in_time), "_loads": F.count("*").over(Window.partitionBy(key))})
    starts = counted.where("_starts")
    following = F.lead(F.struct(col(time).alias("time"), F.col("_load").alias("load"))).over(in_time)
    spans = starts.withColumns({"version": F.row_number().over(in_time), "_next": following})
    return spans.select(
        col(key),
        "version",
        col(time).alias("valid_from"),
        F.col("_next.time").alias("valid_to"),
        (F.coalesce("_next.load", F.col("_loads") + 1) - F.col("_load")).cast("long").alias("n_loads"),
        "changed",
        *[col(c) for c in values],
    )

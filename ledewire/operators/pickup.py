"""News coverage of events: the headlines that mention all of an event's actors around its time.

A sweep-line algorithm avoids joining events to headlines directly. Rows with the same unordered
actor pair (``cast``) share one timeline (``line``). A headline increments the running totals at the
start of its tolerance window and decrements them at the end, and each event looks up the totals at
its own timestamp.

Time is bucketed into periods as wide as the full window. An event's window overlaps at most two
periods, and the windows of all sightings within one period overlap each other.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledewire.functions.times import to_micros
from ledewire.operators.entities import clean_entity_name
from ledewire.operators.events import filter_events_with_timestamp
from ledewire.operators.running import MAX, MIN, SUM, RunningTotal, with_running
from ledewire.operators.substring_join import build_matcher
from ledewire.workspace import (
    prepare_lookup,
    repartition_by_row_count,
    materialize,
    materialize_with_sum,
)

PICKUP_REACH = timedelta(hours=2)


def event_pickup(
    headlines: DataFrame, events: DataFrame, tolerance: timedelta = PICKUP_REACH
) -> DataFrame:
    """Return ``(globaleventid, added_at, headlines, sources, first_seen)`` for each event row.

    A headline covers an event if its title contains each of the event's one or two actors and it was
    polled at most ``tolerance`` before or after. Events without an actor or a valid time are dropped.
    """
    actors = [clean_entity_name("actor1name"), clean_entity_name("actor2name")]
    actor_pair = _actor_pair(F.least(*actors), F.greatest(*actors))
    events = filter_events_with_timestamp(events).select(
        "globaleventid", "added_at", actor_pair
    )
    events = materialize(events.filter(F.col("cast.first").isNotNull()))
    pair_ids = (
        events.select("cast")
        .distinct()
        .withColumn("line", F.monotonically_increasing_id())
    )
    events, event_count = materialize_with_sum(
        events.join(prepare_lookup(pair_ids), "cast"), F.lit(1)
    )

    sightings, sighting_count = materialize_with_sum(
        _actor_pair_sightings(headlines, events, to_micros(tolerance)), F.lit(1)
    )
    # Deltas get even sort keys and events odd ones, so events follow deltas with the same timestamp.
    event_sort_key = 2 * F.unix_micros("added_at") + 1
    query_points = events.select("line", event_sort_key.alias("moment")).distinct()
    entries = (
        _row_count_deltas(sightings, sighting_count, to_micros(tolerance))
        .unionByName(
            _outlet_count_deltas(sightings, sighting_count, to_micros(tolerance)),
            allowMissingColumns=True,
        )
        .unionByName(query_points, allowMissingColumns=True)
    )
    # Outlet deltas always coincide with row deltas, so a sighting adds at most two sort keys.
    timeline = _group_into_buckets(
        entries, 2 * sighting_count + event_count, "line", "moment"
    ).agg(
        *(F.sum(name).alias(name) for name in ("rows", "outlets")),
        F.min("seen").alias("seen")
    )
    totals = with_running(
        timeline,
        ["moment"],
        "line",
        headlines=RunningTotal(SUM, F.col("rows")),
        sources=RunningTotal(SUM, F.col("outlets")),
        next_to_end=RunningTotal(MIN, F.col("seen"), ahead=True),
    )
    first_seen = F.timestamp_micros("next_to_end").alias("first_seen")
    coverage = totals.filter(
        (F.col("moment") % 2 != 0) & (F.col("headlines") > 0)
    ).select("line", "moment", "headlines", "sources", first_seen)
    return (
        events.withColumn("moment", event_sort_key)
        .join(prepare_lookup(coverage), ["line", "moment"], "left")
        .drop("cast", "line", "moment")
        .fillna(0, ["headlines", "sources"])
    )


def _actor_pair(first: Column, second: Column) -> Column:
    """Build a struct from two actors given in code-point order; a single actor appears twice."""
    return F.struct(first.alias("first"), second.alias("second")).alias("cast")


def _period_start(time_us: Column, tolerance_us: int) -> Column:
    """Floor a timestamp to the start of its period."""
    return time_us - F.pmod(time_us, F.lit(2 * tolerance_us + 1))


def _group_into_buckets(rows: DataFrame, max_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys``, repartitioning for up to ``max_groups`` groups to limit groups per task."""
    return repartition_by_row_count(rows, max_groups, *keys).groupBy(*keys)


def _actor_pair_sightings(
    headlines: DataFrame, events: DataFrame, tolerance_us: int
) -> DataFrame:
    """Return ``(line, source, at, period, part)`` for each headline and actor pair it mentions.

    Only periods that overlap one of the pair's event windows are kept, and names are paired only
    within a title. ``part`` is the input partition ID. It salts the grouping key, so a burst of
    identical sightings is not shuffled to a single task before it is counted.
    """
    names = events.select(
        F.explode(F.array("cast.first", "cast.second")).alias("name")
    ).distinct()
    periods = (
        _period_start(F.unix_micros("added_at") + offset, tolerance_us)
        for offset in (-tolerance_us, tolerance_us)
    )
    event_periods = events.select(
        "cast", "line", F.explode(F.array(*periods)).alias("period")
    ).distinct()
    polled_titles = headlines.select(
        "title", "source", F.unix_micros("polled_at").alias("at")
    )
    remaining_hits = F.slice("hits", F.col("index") + 1, F.size("hits"))
    return (
        build_matcher(names)(polled_titles.dropna(subset="at"), F.lower("title"))
        .select("source", "at", "hits", F.posexplode("hits").alias("index", "first"))
        .select("source", "at", "first", F.explode(remaining_hits).alias("second"))
        .select("source", "at", _actor_pair(F.col("first"), F.col("second")))
        .withColumn("period", _period_start(F.col("at"), tolerance_us))
        .join(
            prepare_lookup(event_periods, otherwise="shuffle_hash"), ["cast", "period"]
        )
        .select("line", "source", "at", "period", F.spark_partition_id().alias("part"))
    )


def _row_count_deltas(
    sightings: DataFrame, sighting_count: int, tolerance_us: int
) -> DataFrame:
    """Return the deltas to each timeline's headline count (``rows``), by ``moment``."""
    seen_at, row_count = F.col("at"), F.col("rows")
    counts = _group_into_buckets(sightings, sighting_count, "line", "at", "part").agg(
        F.count("*").alias("rows")
    )
    deltas = F.array(
        _delta_struct(seen_at - tolerance_us, rows=row_count, seen=None),
        _delta_struct(seen_at + tolerance_us + 1, rows=-row_count, seen=seen_at),
    )
    return counts.select("line", F.inline(deltas))


def _outlet_count_deltas(
    sightings: DataFrame, sighting_count: int, tolerance_us: int
) -> DataFrame:
    """Return the deltas to each timeline's distinct source count (``outlets``), by ``moment``.

    A source's first and last sightings in a period define one interval. Each interval is clipped so
    that it does not overlap the source's earlier ones, so repeated sightings count only once.
    """
    first = F.col("first")
    last = F.col("last")
    previous = F.col("previous")
    intervals = (
        _group_into_buckets(
            sightings.dropna(subset="source"),
            sighting_count,
            "line",
            "source",
            "period",
            "part",
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .select(F.struct("line", "source").alias("key"), first, last, "part")
    )
    deltas = F.array(
        _delta_struct(
            F.greatest(first - tolerance_us, previous + tolerance_us + 1), outlets=1
        ),
        _delta_struct(last + tolerance_us + 1, outlets=-1),
    )
    return (
        with_running(
            intervals, ["first", "part"], "key", previous=RunningTotal(MAX, last)
        )
        .filter(previous.isNull() | (previous < last))
        .select("key.line", F.inline(deltas))
    )


def _delta_struct(time_us: Column, **values: Column | int | None) -> Column:
    fields = {"moment": 2 * time_us, **values}
    return F.struct(
        *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
    )

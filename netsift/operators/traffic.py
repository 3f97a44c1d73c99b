"""Traffic features of connections, counted over the connections shortly before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.frames import number_rows
from netsift.functions.labels import service_key

#: Flags of connections that were never set up properly, and of those that were refused.
SYN_ERRORS = ["S0", "S1", "S2", "S3"]
REJECTED = "REJ"
#: Length of the recent past: two seconds, and as many connections.
RECENT_MICROS = 2_000_000
RECENT_CONNECTIONS = 100
#: Stretches that one group of rows covers: ten seconds, and as many connections.
STRETCH_MICROS = 10_000_000
STRETCH_CONNECTIONS = 20_000
#: Connections that one task walks through, so that its memory doesn't grow with the log.
CONNECTIONS_PER_TASK = 50_000

_COUNTS = {"host_n": "1", "host_s": "syn_error", "host_r": "rejected", "service_n": "1", "service_s": "syn_error",
           "service_r": "rejected", "both_n": "1"}
_GROUPS = {"host": ["dst_ip"], "service": ["service"], "both": ["dst_ip", "service"]}


def count_recent(conns: DataFrame, place: str, width: int, stretch: int, tasks: int | None = None) -> DataFrame:
    """Add counts of the connections whose ``place`` is at most the row's, by less than ``width``.

    They are counted by host, by service and by both, and of the first two also the SYN errors
    and rejections. Every connection enters the recent past at its place and leaves it ``width``
    later, so running sums of both give the counts, in one walk however much traffic there is.
    The walk starts anew every ``stretch`` (at least ``width``) with the connections still recent
    there. A busy host or service is thus spread over many tasks, whose number may be given.
    """
    if stretch < width:
        raise ValueError("a stretch must be at least as long as the recent past")
    at = F.col(place)
    number = lambda x: F.floor(x / F.lit(stretch)).cast("long")

    def event(part: Column, when: Column, change: int, own: bool) -> Column:
        return F.struct(part.alias("_part"), when.alias("_at"), F.lit(change).alias("_change"), F.lit(own).alias("_own"))

    leaving = number(at + width)
    events = F.concat(
        F.array(event(number(at), at, 1, True), event(leaving, at + width, -1, False)),
        F.when(leaving > number(at), F.array(event(leaving, leaving * stretch, 1, False))).otherwise(F.array()))
    walked = conns.select("*", F.inline(events)).repartition(*([tasks] if tasks else []), "_part")
    sums = {}
    for name, value in _COUNTS.items():
        so_far = Window.partitionBy("_part", *_GROUPS[name.split("_")[0]]).orderBy("_at")
        sums[name] = F.sum(F.col("_change") * F.expr(value)).over(so_far)
    return walked.withColumns(sums).where("_own").drop("_part", "_at", "_change", "_own")


def _measures(prefix: str) -> list[Column]:
    """The nine counts and rates that follow from the columns of :func:`count_recent`."""
    host, service, both = F.col("host_n"), F.col("service_n"), F.col("both_n")
    found = {
        "count": host, "srv_count": service,
        "serror_rate": F.col("host_s") / host, "srv_serror_rate": F.col("service_s") / service,
        "rerror_rate": F.col("host_r") / host, "srv_rerror_rate": F.col("service_r") / service,
        "same_srv_rate": both / host, "diff_srv_rate": (host - both) / host,
        "srv_diff_host_rate": (service - both) / service,
    }
    return [value.alias(prefix + name) for name, value in found.items()]


def traffic_features(conns: DataFrame) -> DataFrame:
    """Counts and rates over the last two seconds, and (``dst_host_``) over the last 100 connections.

    ``conns`` has one row per ``conn_id`` with ``ts``, ``dst_ip``, ``service`` and ``flag``. Connections of
    the same microsecond all count in the two seconds; among the last 100, ids decide their
    order. A missing service is a service of its own, and a missing flag is no error.
    """
    plain = conns.select(
        "conn_id", F.unix_micros("ts").alias("micros"), "dst_ip", service_key("service").alias("service"),
        F.coalesce(F.col("flag").isin(SYN_ERRORS), F.lit(False)).cast("int").alias("syn_error"),
        F.coalesce(F.col("flag") == REJECTED, F.lit(False)).cast("int").alias("rejected"))
    placed = number_rows(plain, [], [F.asc("micros"), F.asc("conn_id")], "place")
    tasks = 1 + placed.count() // CONNECTIONS_PER_TASK
    timed = count_recent(placed, "micros", RECENT_MICROS, STRETCH_MICROS, tasks).select(*placed.columns, *_measures(""))
    return count_recent(timed, "place", RECENT_CONNECTIONS, STRETCH_CONNECTIONS, tasks).select(
        *timed.columns, *_measures("dst_host_")).drop(*[c for c in placed.columns if c != "conn_id"])

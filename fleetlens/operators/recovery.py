"""Spans of time that no chain of a database's backups can restore."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.sources.tables import read_table

ship_by_value(__name__)


class LargestBefore:
    """The largest value filed under any place up to a given one."""

    def __init__(self, places: int):
        self.values = [None] * (places + 1)

    def add(self, place: int, value) -> None:
        place += 1
        while place < len(self.values):
            if self.values[place] is None or value > self.values[place]:
                self.values[place] = value
            place += place & -place

    def upto(self, place: int):
        best, place = None, place + 1
        while place:
            if self.values[place] is not None and (best is None or self.values[place] > best):
                best = self.values[place]
            place -= place & -place
        return best


def latest_starts(logs: list[tuple], bases: list) -> list:
    """For each base LSN, when the last log backup started that a chain of log backups from there reaches.

    ``logs`` holds (first LSN, last LSN, start).  A log backup continues a chain
    that ends within it, so they are worked off from the highest last LSN down.
    """
    firsts = sorted({first for first, _, _ in logs})
    place = {first: i for i, first in enumerate(firsts)}
    marks = sorted({*firsts, *(last for _, last, _ in logs), *bases})
    # The highest place whose first LSN is no higher than each LSN.
    upto, at = {}, -1
    for lsn in marks:
        while at + 1 < len(firsts) and firsts[at + 1] <= lsn:
            at += 1
        upto[lsn] = at
    reached, found = LargestBefore(len(firsts)), {}
    steps = sorted([(last, 1, i) for i, (_, last, _) in enumerate(logs)] + [(lsn, 0, i) for i, lsn in enumerate(bases)],
                   key=lambda s: s[0], reverse=True)
    for lsn, same in groupby(steps, key=lambda s: s[0]):
        onward, added = reached.upto(upto[lsn]), []
        for _, is_log, i in same:
            if is_log:
                first, _, start = logs[i]
                added.append((place[first], start if onward is None else max(start, onward)))
            else:
                found[i] = onward
        for where, start in added:
            reached.add(where, start)
    return [found[i] for i in range(len(bases))]


def spans(backups: list[dict]) -> Iterator[tuple]:
    """(last restorable moment before, first restorable moment after) of each span of one database."""
    fulls = [b for b in backups if b["type"] == "D" and not b["is_copy_only"]]
    if not fulls:
        yield None, None
        return
    finished = {}
    for b in fulls:
        finished[b["first_lsn"]] = min(finished.get(b["first_lsn"], b["finish"]), b["finish"])
    bases = [(b["last_lsn"], b["finish"]) for b in fulls]
    bases += [(b["last_lsn"], max(b["finish"], finished[b["base_lsn"]])) for b in backups
              if b["type"] == "I" and b["base_lsn"] in finished]
    logs = [(b["first_lsn"], b["last_lsn"], b["start"]) for b in backups if b["type"] == "L"]
    ends = latest_starts(logs, [lsn for lsn, _ in bases])
    restorable = sorted((begin, end) for (_, begin), end in zip(bases, ends) if end is not None and end >= begin)
    until = min(finished.values())
    for begin, end in restorable:
        if begin > until:
            yield until, begin
        until = max(until, end)
    yield until, None


def unrecoverable_spans(backup_sets: DataFrame) -> DataFrame:
    """One row per span of time that can't be restored, from each database's first full backup on.

    A chain is a full backup (not copy-only), perhaps a differential based on it,
    and log backups that continue each other by LSN.  It restores any moment from
    when its full and differential finished to when its last log backup started.
    ``lost_from`` is the last restorable moment before the span, or when the first
    full backup finished; ``lost_to`` is the first one after it, NULL for the span
    that goes on.  A database without a full backup has one row without times.
    One database's backup history is worked off at a time.
    """
    rows = backup_sets.where("type in ('D', 'I', 'L')").select(
        "server_name", "database_name", "type", "is_copy_only", F.col("backup_start_date").alias("start"),
        F.col("backup_finish_date").alias("finish"), *[F.col(c).cast("string").alias(a) for c, a in (
            ("first_lsn", "first_lsn"), ("last_lsn", "last_lsn"), ("database_backup_lsn", "base_lsn"))])

    def work_off(key, pdf: pd.DataFrame) -> pd.DataFrame:
        # LSNs pass 64 bits: Python's integers hold them exactly.
        for name in ("first_lsn", "last_lsn", "base_lsn"):
            pdf[name] = pd.Series([int(v) for v in pdf[name]], dtype=object)
        found = pd.DataFrame(spans(pdf.to_dict("records")), columns=["lost_from", "lost_to"])
        return pd.DataFrame({"server_name": key[0], "database_name": key[1], "lost_from": pd.to_datetime(found["lost_from"]),
                             "lost_to": pd.to_datetime(found["lost_to"])})

    found = rows.groupBy("server_name", "database_name").applyInPandas(
        work_off, "server_name string, database_name string, lost_from timestamp_ntz, lost_to timestamp_ntz")
    # Databases with no backup of these kinds appear as well.
    every = backup_sets.select("server_name", "database_name").distinct()
    return every.join(found, ["server_name", "database_name"], "left")


def unrecoverable_spans_from(spark: SparkSession, root: str) -> DataFrame:
    """Spans of every exported database that its backups can't restore."""
    return unrecoverable_spans(read_table(spark, root, "backup_sets"))

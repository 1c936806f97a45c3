"""Unrecoverable spans against a search of every chain of backups."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlens.operators import recovery


def every_chain(backups):
    """Restorable intervals by following all chains, then the gaps between them."""
    fulls = [b for b in backups if b["type"] == "D" and not b["is_copy_only"]]
    if not fulls:
        return {(None, None)}
    logs, found = [b for b in backups if b["type"] == "L"], []
    starts = [(f["finish"], f["last_lsn"]) for f in fulls] + [
        (max(f["finish"], d["finish"]), d["last_lsn"]) for f in fulls for d in backups
        if d["type"] == "I" and d["base_lsn"] == f["first_lsn"]]
    for begin, lsn in starts:
        seen, ahead = set(), [lsn]
        while ahead:
            at = ahead.pop()
            for i, log in enumerate(logs):
                if i not in seen and log["first_lsn"] <= at < log["last_lsn"]:
                    seen.add(i)
                    ahead.append(log["last_lsn"])
                    if log["start"] >= begin:
                        found.append((begin, log["start"]))
    out, until = set(), min(f["finish"] for f in fulls)
    for begin, end in sorted(found):
        if begin > until:
            out.add((until, begin))
        until = max(until, end)
    return out | {(until, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spans_match_a_search_of_all_chains(spark, data_dir, scale):
    databases = defaultdict(list)
    for b in pq.read_table(os.path.join(data_dir, scale, "backup_sets.parquet")).to_pylist():
        databases[b["server_name"], b["database_name"]].append(
            {**b, "start": b["backup_start_date"], "finish": b["backup_finish_date"], "base_lsn": b["database_backup_lsn"]})
    want = {(*key, *span) for key, backups in databases.items() for span in every_chain(backups)}
    got = list(map(tuple, recovery.unrecoverable_spans_from(spark, os.path.join(data_dir, scale)).collect()))
    assert len(got) == len(want) and set(got) == want
    assert sum(r[3] is None for r in got) == len(databases) < len(got)


def test_made_up_histories_with_overlaps_and_ties():
    draw = random.Random(4)
    for _ in range(2000):
        backups = []
        for _ in range(draw.randint(1, 9)):
            first, start = draw.randint(0, 9), draw.randint(0, 20)
            backups.append({"type": draw.choice("DILLL"), "is_copy_only": draw.random() < 0.2, "first_lsn": first,
                            "last_lsn": first + draw.randint(0, 5), "base_lsn": draw.randint(0, 9), "start": start,
                            "finish": start + draw.randint(0, 3)})
        got = list(recovery.spans(backups))
        assert set(got) == every_chain(backups) and len(got) == len(set(got)), backups

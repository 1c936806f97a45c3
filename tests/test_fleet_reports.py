"""Restore plans, role membership, incidents and statement shapes on small made-up rows."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from fleetlens.operators import access, backups, incidents, workload
from fleetlens.schemas import BACKUP_MEDIA, BACKUP_SETS, REQUESTS, SERVERS, XE_EVENTS

NOON = dt.datetime(2026, 3, 8, 12)


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in given], schema)


def backup(number, kind, first, last, hour, base=0, copy_only=False, database="db"):
    at = NOON + dt.timedelta(hours=hour)
    return {"backup_set_id": number, "media_set_id": number, "server_name": "s", "database_name": database,
            "type": kind, "is_copy_only": copy_only, "backup_start_date": at, "backup_finish_date": at,
            "first_lsn": Decimal(first), "last_lsn": Decimal(last), "database_backup_lsn": Decimal(base)}


def test_a_restore_plan_takes_the_furthest_log_and_stops_at_the_target(spark):
    big = 10 ** 24
    sets = rows(spark, BACKUP_SETS,
                backup(1, "D", big, big + 1, -9), backup(2, "D", big + 5, big + 6, -8, copy_only=True),
                backup(3, "I", big + 9, big + 10, -7, base=big), backup(4, "L", big + 8, big + 11, -6),
                backup(5, "L", big + 10, big + 20, -5), backup(6, "L", big + 20, big + 30, 0),
                backup(7, "L", big + 30, big + 40, 1),
                backup(8, "D", 1, 2, -9, database="DB"), backup(9, "L", 3, 4, -8, database="DB"),
                backup(10, "L", 1, 2, -8, database="no full backup"))
    media = rows(spark, BACKUP_MEDIA, *[
        {"server_name": "s", "media_set_id": 5, "family_sequence_number": n, "physical_device_name": f"disk{n}"}
        for n in (2, 1, 2)])
    got = {(r.database_name, r.step): (r.backup_set_id, r.devices, r.reaches_target)
           for r in backups.point_in_time_restore(sets, media).collect()}
    assert got == {("db", 1): (1, [], True), ("db", 2): (3, [], True), ("db", 3): (5, ["disk1", "disk2"], True),
                   ("db", 4): (6, [], True), ("DB", 1): (8, [], False)}


def test_roles_reached_through_a_long_chain_and_a_cycle(spark):
    chain = [(n, n + 1) for n in range(1, 40)] + [(40, 20), (1, 3)]
    one = spark.createDataFrame([(
        "s", NOON, [("ann", "S", b"\x01", 1), *[(f"r{n}", "R", b"", n) for n in range(2, 41) if n != 5]],
        [(role, member) for member, role in chain],
        [("user", "S", b"\x01", 7, 9), ("owner", "R", None, 7, 8), ("other", "S", None, 7, 10)], [(7, 8, 9), (7, 8, 10)])],
        "server_name string, captured_at timestamp_ntz, server_principals array<struct<name: string, type: string, "
        "sid: binary, principal_id: long>>, server_role_members array<struct<role_principal_id: long, "
        "member_principal_id: long>>, db_principals array<struct<name: string, type: string, sid: binary, "
        "database_id: long, principal_id: long>>, db_role_members array<struct<database_id: long, "
        "role_principal_id: long, member_principal_id: long>>")
    got = {(r.database_id, r.role_name): r.depth for r in access.effective_access(one).collect()}
    assert got == {(None, f"r{n}"): max(n - 2, 1) for n in range(2, 41) if n != 5} | {(7, "owner"): 1}


def test_signals_exactly_at_the_gap_stay_in_one_incident(spark):
    def blocked(minute, micro=0, blocker=-2):
        at = NOON + dt.timedelta(minutes=minute, microseconds=micro)
        return {"server_name": "s", "captured_at": at, "session_id": 60, "request_id": 0, "blocking_session_id": blocker}

    servers = rows(spark, SERVERS, *[{"server_name": "s", "sqlserver_start_time": NOON + dt.timedelta(minutes=m)}
                                     for m in (-9000, 20, 20)])
    requests = rows(spark, REQUESTS, blocked(0), blocked(10), blocked(30, 1), blocked(35, blocker=0))
    got = incidents.incident_windows(rows(spark, XE_EVENTS), servers, requests).orderBy("started_at").collect()
    assert [(r.ended_at.minute, r.restarts, r.blocked_requests) for r in got] == [(20, 1, 2), (30, 0, 1)]


def shape(text):
    """The shape of a statement, read character by character."""
    out, i = [], 0
    while i < len(text):
        rest = text[i:]
        if rest.startswith("--"):
            i, new = (text.find("\n", i) if "\n" in rest else len(text)), " "
        elif rest.startswith("/*"):
            end = text.find("*/", i + 2)
            i, new = (len(text) if end < 0 else end + 2), " "
        elif rest[0] == "'" or rest[:2].upper() == "N'":
            i = text.index("'", i) + 1
            while i < len(text) and (text[i] != "'" or text[i:i + 2] == "''"):
                i += 2 if text[i] == "'" else 1
            i, new = i + 1, "?"
        elif rest[0] == "[":
            end = text.find("]", i)
            end = len(text) if end < 0 else end + 1
            new, i = ("name", text[i:end]), end
        elif rest[0].isalpha() or rest[0] in "_@#$":
            new = re.match(r"(?:[^\W\d]|[0-9_@#$])+", rest)[0]
            i += len(new)
        elif rest[0] in "0123456789":
            i, new = i + len(re.match(r"[0-9]+(\.[0-9]+)?", rest)[0]), "?"
        else:
            i, new = i + 1, rest[0]
        out.append(new)
    names = [p[1] for p in out if isinstance(p, tuple)]
    plain = "".join("\x00" if isinstance(p, tuple) else p for p in out)
    plain = re.sub(r"\s*([,()])\s*", r"\1", re.sub(r"\s+", " ", plain)).strip()
    plain = re.sub(r"\?(,\?)+", "?", plain)
    return re.sub("\x00", lambda _: names.pop(0), plain).lower()


@pytest.mark.parametrize("text,want", [
    ("SELECT  1 , N'it''s' -- 'x\n FROM [My  T1, 2] WHERE a1=@p2 AND b IN ( 1.5, 2 ,'' )",
     "select ? from [my  t1, 2] where a1=@p2 and b in(?)"),
    ("x = 'open /* ", "x = ?"), ("a/* open 'b'", "a"), ("'--'/**/+''''", "? +?"), ("", ""),
    ("$1 #2 tab3.4 5e6 columnN'a'", "$1 #2 tab3.? ?e6 columnn?"),
])
def test_statement_shapes(spark, text, want):
    assert shape(text) == want
    assert spark.createDataFrame([(text,)], "t string").select(workload.statement_shape("t")).first()[0] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_workload_matches_a_count_by_hand(spark, data_dir, scale):
    from fleetlens.operators.activity import request_statements_from
    root = os.path.join(data_dir, scale)
    requests = {(r.server_name, r.captured_at, r.session_id, r.request_id): r for r in
                spark.read.parquet(f"{root}/requests.parquet").collect()}
    texts = {(r.server_name, r.captured_at, r.session_id, r.request_id): r.statement
             for r in request_statements_from(spark, root).collect()}
    latest = {}
    for key, r in requests.items():
        run = (r.server_name, r.session_id, r.request_id, r.start_time)
        latest[run] = max(latest.get(run, key), key, key=lambda k: k[1])
    want = {}
    for key in latest.values():
        if texts.get(key) is not None:
            found = want.setdefault(shape(texts[key]), [0, set(), set(), 0])
            found[0] += 1
            found[1].add(key[0])
            found[2].add(texts[key])
            found[3] += requests[key].cpu_time
    got = {r["shape"]: (r.executions, r.servers, r.statements, r.cpu_ms)
           for r in workload.workload_by_shape_from(spark, root).collect()}
    assert got == {s: (n, len(a), len(b), cpu) for s, (n, a, b, cpu) in want.items()}

"""Backup chains and login plans on small made-up histories and logins."""

import datetime as dt
from decimal import Decimal

from fleetlens.operators import backups, security
from fleetlens.plans import logins
from fleetlens.schemas import BACKUP_MEDIA, BACKUP_SETS, SERVERS, SQL_LOGINS

D0 = dt.datetime(2026, 3, 2, 0, 0)
BIG = 10 ** 24


def bset(bid, typ, hours, first, last, db="it's]db", model="FULL", copy_only=False, media=None):
    start = D0 + dt.timedelta(hours=hours)
    return (bid, "s1", media or bid, db, model, typ, copy_only, 2_500_000, start,
            start + dt.timedelta(seconds=90061, milliseconds=5), Decimal(BIG + first),
            Decimal(BIG + last), Decimal(0))


def test_restore_chain_uses_exact_lsns_and_quotes(spark):
    sets = spark.createDataFrame([
        bset(1, "D", 0, 10, 20), bset(2, "D", 10, 30, 40), bset(3, "L", 1, 20, 41),
        bset(4, "L", 2, 20, 20), bset(5, "L", 3, 41, 42), bset(6, "L", 11, 42, 43),
        bset(7, "L", 12, 43, 44, model="SIMPLE")], BACKUP_SETS)
    media = spark.createDataFrame([(5, "s1", 2, "D:\\b'2.trn", 2), (5, "s1", 1, "D:\\b1.trn", 2),
                                   (3, "s1", 1, "x", 2), (4, "s1", 1, "y", 2),
                                   (6, "s1", 1, "z", 2)], BACKUP_MEDIA)
    out = backups.log_restore_chain(sets, media).orderBy("seq").collect()
    assert [(r.seq, r.backup_set_id) for r in out] == [(1, 3), (2, 5), (3, 6)]
    assert out[1].restore_statement == (
        "RESTORE LOG [it's]]db] FROM DISK = N'D:\\b1.trn', DISK = N'D:\\b''2.trn' "
        "WITH NORECOVERY, STATS = 5")
    assert out[0].last_lsn == str(BIG + 41)
    assert out[0].duration_ms == 90061005


def test_no_base_gives_no_chain(spark):
    sets = spark.createDataFrame([bset(1, "D", 0, 10, 20), bset(3, "L", 1, 20, 41)], BACKUP_SETS)
    media = spark.createDataFrame([(3, "s1", 1, "x", 2)], BACKUP_MEDIA)
    assert backups.log_restore_chain(sets, media).count() == 0


def test_history_time_taken_wraps_at_a_day(spark):
    sets = spark.createDataFrame([bset(1, "D", 0, 10, 20)], BACKUP_SETS)
    media = spark.createDataFrame([(1, "s1", 1, "x", 2)], BACKUP_MEDIA)
    r = backups.backup_history(sets, media).first()
    assert (r.time_taken, r.size_mb, r.backup_type) == ("01:01:01.005", 2, "Full")


def test_chain_breaks(spark):
    sets = spark.createDataFrame([bset(1, "L", 0, 1, 5), bset(2, "L", 1, 5, 9),
                                  bset(3, "L", 2, 11, 12), bset(4, "L", 3, 12, 13, copy_only=True)],
                                 BACKUP_SETS)
    out = backups.log_chain_breaks(sets).collect()
    assert [(r.backup_set_id, r.prev_backup_set_id, r.gap) for r in out] == [(3, 2, Decimal(2))]


def server(name, group):
    return (name, D0, "i", "16", D0, 1, 8, 1, False, True, group, "c", 60, None)


def login(srv, name, hash_, modified, disabled=False, policy=True, sid=b"\x01"):
    return (srv, D0, name, "S", sid, hash_, disabled, policy, False, D0,
            D0 + dt.timedelta(hours=modified))


def test_newest_peer_wins_one_action(spark):
    servers = spark.createDataFrame([server("a", "ag"), server("b", "ag"), server("c", "ag"),
                                     server("d", None)], SERVERS)
    rows = [login("a", "App ", b"\x0a", 1), login("b", "app", b"\x0b", 2),
            login("c", "APP", b"\x0c", 3, disabled=True), login("b", "only_peer", b"\x0d", 1),
            login("a", "##MS_x##", b"\x00", 9), login("b", "sa", b"\x00", 9)]
    drift = security.login_drift(spark.createDataFrame(rows, SQL_LOGINS), servers).cache()
    a_rows = drift.where("server_name = 'a'").collect()
    assert sorted((r.peer_server, r.peer_login) for r in a_rows) == [
        ("b", "app"), ("b", "only_peer"), ("c", "APP")]
    assert {r.max_peer_modify_date for r in a_rows if r.peer_login.lower() == "app"} == {
        D0 + dt.timedelta(hours=3)}
    pw = logins.login_password_plan(drift).where("server_name = 'a'").collect()
    assert [(r.login, r.source_peer, r.peer_hash) for r in pw] == [("App ", "c", "0x0c")]
    assert pw[0].statement.startswith("ALTER LOGIN [App ] WITH CHECK_EXPIRATION = OFF")
    st = logins.login_state_plan(drift).where("server_name = 'a'").collect()
    assert [(r.login, r.statement) for r in st] == [("App ", "ALTER LOGIN [App ] DISABLE;")]
    cr = logins.login_create_plan(drift).where("server_name = 'a'").collect()
    assert [r.login for r in cr] == ["only_peer"]
    assert "SID = 0x01" in cr[0].statement and "CHECK_POLICY = ON" in cr[0].statement
    plan = logins.login_sync_plan(drift).where("server_name = 'a'").orderBy("seq").collect()
    assert [(r.seq, r.step, r.login) for r in plan] == [(1, 1, "App "), (2, 2, "App "),
                                                       (3, 3, "only_peer")]
    assert drift.where("server_name = 'd'").count() == 0


def test_replica_links_prefer_shortest_prefix(spark):
    servers = spark.createDataFrame([server("a", "ag"), server("b", "ag"), server("c", "ag")],
                                    SERVERS)
    linked = spark.createDataFrame([("a", "B.corp.example"), ("a", "b.corp"), ("a", "x")],
                                   "server_name string, name string")
    got = {r.peer_name: r.link_name for r in
           security.replica_links(servers, linked).where("server_name = 'a'").collect()}
    assert got == {"b": "b.corp", "c": "c"}

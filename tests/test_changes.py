"""Changes between exports, replica differences and object access against plain Python over the sample exports."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlens.operators import access, changes


def exports(data_dir, scale, name):
    return pq.read_table(os.path.join(data_dir, scale, f"{name}.parquet")).to_pylist()


def text(v):
    return None if v is None else v.hex() if isinstance(v, bytes) else str(v).lower() if isinstance(v, bool) else str(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_change_between_two_exports(spark, data_dir, scale):
    want = set()
    for kind, (export, keys, fields) in changes.WATCHED.items():
        states = defaultdict(dict)
        for e in exports(data_dir, scale, export):
            states[e["server_name"]][e["captured_at"]] = {
                "/".join(str(i[k]) for k in keys): ["true"] if fields == ["member"] else [text(i[f]) for f in fields] for i in e[kind]}
        for server, seen in states.items():
            times = sorted(seen)
            for a, b in zip(times, times[1:]):
                for item in seen[a].keys() | seen[b].keys():
                    old, new = (seen[t].get(item, [None] * len(fields)) for t in (a, b))
                    want |= {(server, a, b, kind, item, f, x, y) for f, x, y in zip(fields, old, new) if x != y}
    got = list(map(tuple, changes.change_history_from(spark, os.path.join(data_dir, scale)).collect()))
    assert len(got) == len(want) and set(got) == want and len({w[3] for w in want}) > 3


def latest(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["captured_at"]):
        out[r["server_name"]] = r
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_differences_between_replicas(spark, data_dir, scale):
    servers, settings, catalogs = (latest(exports(data_dir, scale, n)) for n in ("servers", "settings_exports", "catalog_exports"))
    groups, low = defaultdict(list), lambda *names: " / ".join(n.lower().rstrip(" ") for n in names)
    for name, s in servers.items():
        if s["availability_group"] is not None and name in settings and name in catalogs:
            groups[s["availability_group"]].append(name)
    found = defaultdict(dict)
    for name in (n for g in groups.values() for n in g):
        s, c = settings[name], catalogs[name]
        known = {p["principal_id"]: p["name"] for p in c["server_principals"]}
        rows = [("configurations", low(i["name"]), text(i["value_in_use"])) for i in s["configurations"]]
        rows += [("jobs", low(i["name"]), text(i["enabled"])) for i in s["jobs"]]
        rows += [("server_principals", low(p["name"]), text(p["is_disabled"])) for p in c["server_principals"] if p["type"] in "UG"]
        rows += [("server_role_members", low(known[m["role_principal_id"]], known[m["member_principal_id"]]), "true")
                 for m in c["server_role_members"] if {m["role_principal_id"], m["member_principal_id"]} <= known.keys()]
        rows += [("server_permissions", low(known[p["grantee_principal_id"]], p["permission_name"]), text(p["state_desc"]))
                 for p in c["server_permissions"] if p["grantee_principal_id"] in known]
        for kind, item, value in sorted(rows, key=str, reverse=True):
            found[kind, item][name] = value
    want = {(g, kind, item, n, by.get(n)) for g, members in groups.items() for (kind, item), by in found.items()
            if len({by.get(n) for n in members}) > 1 for n in members}
    got = list(map(tuple, changes.failover_readiness_from(spark, os.path.join(data_dir, scale)).collect()))
    assert len(got) == len(want) and set(got) == want and want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_who_may_use_which_object(spark, data_dir, scale):
    want = set()
    for server, c in latest(exports(data_dir, scale, "catalog_exports")).items():
        roles, given = defaultdict(set), defaultdict(set)
        for m in c["db_role_members"]:
            roles[m["database_id"], m["member_principal_id"]].add(m["role_principal_id"])
        for p in c["db_permissions"]:
            if p["class"] in (0, 3) or p["class"] == 1 and p["minor_id"] == 0:
                target = 0 if p["class"] == 0 else p["major_id"]
                given[p["database_id"], p["grantee_principal_id"]].add((p["class"], target, p["permission_name"], p["state_desc"]))
        for p in c["db_principals"]:
            for permission in access.FIXED_ROLES.get(p["name"], []) if p["type"] == "R" else []:
                given[p["database_id"], p["principal_id"]].add((0, 0, permission, "GRANT"))
        schemas = {(s["database_id"], s["schema_id"]): s["name"] for s in c["schemas"]}
        for u in c["db_principals"]:
            if u["type"] == "R":
                continue
            db, reached, ahead = u["database_id"], set(), [u["principal_id"]]
            while ahead:
                if (one := ahead.pop()) not in reached:
                    reached.add(one)
                    ahead += roles[db, one]
            held = set().union(*(given[db, r] for r in reached))
            login = min((p["name"] for p in c["server_principals"] if p["type"] != "R" and p["sid"] == u["sid"] is not None), default=None)
            for o in (o for o in c["objects"] if o["database_id"] == db):
                for permission in ["EXECUTE"] if o["type"] == "P" else access.PERMISSIONS[:4]:
                    states = {s for k, t, p, s in held if p == permission and (k, t) in ((0, 0), (3, o["schema_id"]), (1, o["object_id"]))}
                    if states and "DENY" not in states:
                        want.add((server, db, u["principal_id"], u["name"], login, o["object_id"], schemas.get((db, o["schema_id"])),
                                  o["name"], permission))
    got = list(map(tuple, access.object_access_from(spark, os.path.join(data_dir, scale)).collect()))
    assert len(got) == len(want) and set(got) == want and want

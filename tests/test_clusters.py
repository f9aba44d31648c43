"""Duplicate clusters equal a brute-force union-find over the same made-up rows."""

from __future__ import annotations

from deskpulse.operators.clusters import duplicate_ticket_clusters
from tests.rows import export_rows


def _brute(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def key(r):
        s = (r.get("sys_id") or "").strip(" ").lower()
        n = (r.get("number") or "").strip(" ")
        return s, n

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            (sa, na), (sb, nb) = key(a), key(b)
            if (sa and sa == sb) or (na and na == nb):
                parent[find(i)] = find(j)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r["load_seq"])
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_clusters_follow_links_transitively(spark):
    rows = [
        dict(sys_id="abc", number="INC1"),
        dict(sys_id="ABC ", number="INC2"),
        dict(sys_id="xyz", number=" INC2"),
        dict(sys_id="xyz", number="INC3"),
        dict(sys_id="lonely", number="INC4"),
        dict(sys_id="", number=""),
        dict(sys_id=None, number=None),
        dict(sys_id="  ", number="INC4"),
        dict(sys_id="q", number="INC5"),
        dict(sys_id="r", number="INC6"),
        dict(sys_id="r", number="INC5"),
        dict(sys_id="s", number=None),
    ]
    rows = [dict(r, load_seq=100 - i) for i, r in enumerate(rows)]
    got = {tuple(r) for r in duplicate_ticket_clusters(export_rows(spark, rows)).collect()}
    assert got == _brute(rows)
    assert len({c for _, c, _ in got}) == 3


def test_long_chain_is_one_cluster(spark):
    # A made-up chain: row i shares its key with row i-1 and its number with row i+1.
    rows = []
    for i in range(64):
        rows.append(dict(sys_id=f"k{(i + 1) // 2}", number=f"N{i // 2}", load_seq=1000 - i))
    got = {tuple(r) for r in duplicate_ticket_clusters(export_rows(spark, rows)).collect()}
    assert got == _brute(rows)
    assert {c for _, c, _ in got} == {1000 - 63}

"""Duplicate patient clusters against union-find on made-up contacts."""

from __future__ import annotations

from clinicflow.operators.clusters import duplicate_patient_clusters


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for pid, email, phone in rows:
        keys = []
        if email and email.strip():
            keys.append("e" + email.strip().lower())
        digits = "".join(c for c in (phone or "") if c.isdigit())
        if len(digits) >= 7:
            keys.append("p" + digits)
        for k in keys:
            if k in seen:
                a, b = find(pid), find(seen[k])
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {p: (min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g}


def test_clusters_chain_through_email_and_phone(spark):
    # Contact details are made up for the test.
    rows = [
        (1, "a@x.org", "555-0100-11"), (2, " A@X.org ", None), (3, "c@x.org", "(555) 010011"),
        (4, "d@x.org", "123"), (5, "e@x.org", "12-3"), (6, "c@x.org", None), (7, None, "5550100"),
        (8, "h@x.org", "5550100"), (9, "i@x.org", ""),
    ]
    df = spark.createDataFrame(rows, "patient_id bigint, email string, phone string")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in duplicate_patient_clusters(df).collect()}
    assert got == _union_find(rows)


def test_a_chain_of_a_thousand_patients_is_one_cluster(spark):
    # Contact details are made up: each patient shares an email or a phone with the next.
    rows = [(i, f"p{i // 2}@x.org", f"555{(i + 1) // 2:07d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "patient_id bigint, email string, phone string")
    got = duplicate_patient_clusters(df).groupBy("cluster_id", "cluster_size").count().collect()
    assert [tuple(r) for r in got] == [(0, 1000, 1000)]

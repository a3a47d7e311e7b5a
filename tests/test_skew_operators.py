"""Ranking and positions that spread a hot key over many tasks, against brute force."""

import datetime as dt
import random
from collections import Counter

from ordertrail.operators import dedup
from ordertrail.operators.keys import repeated_key_records
from ordertrail.operators.ordering import with_position
from ordertrail.schemas import ORDER_RECORDS


def made_up_records(n_hot=3000, n_keys=400, seed=7):
    """Records where one key holds most rows, with exact timestamp ties (made up for the test)."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 9, 1)
    rows = []
    ident = 0
    for k in range(n_keys):
        key = "HOT" if k == 0 else f"K{k:04d}"
        for _ in range(n_hot if k == 0 else rnd.randint(1, 4)):
            ident += 1
            delivered = base + dt.timedelta(hours=rnd.randint(0, 50)) if rnd.random() < 0.5 else None
            updated = base + dt.timedelta(hours=rnd.randint(0, 30))
            rows.append((ident, key, base, "web", 1, "paid", updated, delivered))
    rnd.shuffle(rows)
    return rows


def brute_ranks(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[7] is None, -(r[7].timestamp()) if r[7] else 0, -r[6].timestamp(), r[0]))
        for pos, r in enumerate(rs, 1):
            out[r[0]] = (pos, rs[0][0])
    return out


def test_rank_records_matches_brute_force_with_hot_key(spark):
    rows = made_up_records()
    df = spark.createDataFrame(rows, ORDER_RECORDS).repartition(5)
    got = {r.id: (r.rn, r.winner_id) for r in dedup.rank_records(df).collect()}
    brute = brute_ranks(rows)
    assert got == brute
    best = {r.external_id: r.id for r in dedup.best_records(df).collect()}
    assert best == {r[1]: r[0] for r in rows if brute[r[0]][0] == 1}


def test_with_position_is_a_gap_free_total_order(spark):
    rnd = random.Random(3)
    values = [(rnd.randint(0, 50), f"s{rnd.randint(0, 9)}", i) for i in range(5000)]
    df = spark.createDataFrame(values, "a int, b string, c int").repartition(7)
    out = with_position(df, [df.a.desc(), df.b.asc(), df.c.asc()]).collect()
    ordered = sorted(values, key=lambda v: (-v[0], v[1], v[2]))
    got = sorted(((r.position, r.a, r.b, r.c) for r in out))
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [g[1:] for g in got] == ordered


def test_joins_back_to_keys_split_a_hot_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    rows = made_up_records(n_hot=20_000, n_keys=8_000)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        records = spark.createDataFrame(rows, ORDER_RECORDS).repartition(8)
        found = repeated_key_records(records)
        repeated = {k for k, n in Counter(r[1] for r in rows).items() if n > 1}
        assert sorted(r["id"] for r in found.collect()) == sorted(r[0] for r in rows if r[1] in repeated)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""The delivery stream, the incremental rating store and ALS sweeps, on
small deliveries built here. The listener and song ids are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from encore.operators import ratings as R
from encore.plans import incremental
from encore.plans.ingest import typed_plays
from encore.sources import play_log as P
from encore.streaming import play_log_stream as S


def deliveries(spark):
    t0 = dt.datetime(2026, 1, 2, 3, 0, 0)
    later = dt.datetime(2026, 1, 9, 3, 0, 0)
    first = [("train/2026-01-01/c-0.txt", 1, t0, "u1\ts1\t3"), ("train/2026-01-01/c-0.txt", 2, t0, "u1\ts2\t6"),
             ("train/2026-01-01/c-0.txt", 3, t0, "user_id song_id play_count"),
             ("train/2026-01-01/c-0.txt", 3, t0, "user_id song_id play_count")]
    second = [("train/2026-01-02/c-0.txt", 1, t0 + dt.timedelta(days=1), " u2 s1 0"),
              ("train/2026-01-02/c-0.txt", 2, t0 + dt.timedelta(days=1), "u1\ts3\t12")]
    resent = [(f, n, later, line) for f, n, _, line in first]
    late = [("test/2025-12-20/c-0.txt", 1, later, "u3\ts1\t2.0")]
    schema = "file_name string, line_no bigint, arrived_at timestamp, line string"
    return [spark.createDataFrame(rows, schema) for rows in (first, second, resent, late)]


def land(parts, landing, first=0):
    for i, df in enumerate(parts, start=first):
        staging = tempfile.mkdtemp(prefix="encore-land-")
        df.coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"{i:04d}.parquet")
        os.replace(os.path.join(staging, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_equals_batch_ingest_and_resumes(spark):
    parts = deliveries(spark)
    work = tempfile.mkdtemp(prefix="encore-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    counts = S.RatingCounts(f"{work}/counts")
    maxima = S.ListenerMaxima(f"{work}/maxima")
    ingest = S.PlayLogIngest(f"{work}/out", consumers=[counts, maxima])
    land(parts[:2], landing)
    S.run_stream(spark, landing, f"{work}/checkpoint", ingest)
    land(parts[2:], landing, first=2)
    S.run_stream(spark, landing, f"{work}/checkpoint", ingest)
    S.run_stream(spark, landing, f"{work}/checkpoint", ingest)

    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    want = sorted(tuple(r) for r in typed_plays(whole).collect())
    got = sorted(tuple(r) for r in ingest.plays(spark).collect())
    assert got == want
    assert len(got) == 5
    assert ingest.quarantine(spark).count() == 1
    assert tuple(counts.totals(spark).first()) == (5, 3, 3)
    batch_max = {r["user_id"]: (r["max_plays"], r["n_lines"])
                 for r in R.user_max_plays(P.good_plays(whole)).collect()}
    assert {r["user_id"]: (r["max_plays"], r["n_lines"]) for r in maxima.current(spark).collect()} == batch_max


def test_incremental_store_equals_full_rebuild(spark):
    parts = deliveries(spark)
    log = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    store = incremental.RatingsStore(tempfile.mkdtemp(prefix="encore-store-"))
    days = incremental.arrival_days(log)
    incremental.refresh(spark, log, store, batch_days=1, until=days[0])
    incremental.refresh(spark, log, store, batch_days=1)
    incremental.refresh(spark, log, store, batch_days=1)
    got = sorted(tuple(r) for r in store.ratings(spark).collect())
    full = R.normalize_ratings(P.good_plays(log, P.TRAIN))
    want = sorted(tuple(r) for r in full.select(*incremental.RATING_COLUMNS).collect())
    assert got == want
    assert {r[5] for r in got if r[2] == "u1"} == {2.5, 5.0, 10.0}


def test_store_rewrites_only_listeners_whose_maximum_rose(spark):
    def delivery(day, lines):
        at = dt.datetime(2026, 1, day + 1, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(f"train/2026-01-0{day}/a.txt", i, at, line) for i, line in enumerate(lines)],
                                     "file_name string, line_no bigint, arrived_at timestamp, line string")

    store = incremental.RatingsStore(tempfile.mkdtemp(prefix="encore-store-"))
    log = delivery(5, ["u\ts\t4", "u\tt\t2", "v\ts\t5"])
    for day, lines in ((6, ["u\tr\t1", "v\tr\t10"]), (7, ["u\tq\t8", "v\tq\t1"])):
        incremental.refresh(spark, log, store)
        log = log.unionByName(delivery(day, lines))
    incremental.refresh(spark, log, store)
    written = spark.read.parquet(f"{store.path}/batches/*/ratings")
    # 3 lines, then 2 new and v's earlier one, then 2 new and u's three earlier ones.
    assert written.count() == 3 + 3 + 5
    assert sorted((r["user_id"], r["item_id"], r["rating"]) for r in store.ratings(spark).collect()) == [
        ("u", "q", 10.0), ("u", "r", 1.25), ("u", "s", 5.0), ("u", "t", 2.5), ("v", "q", 1.0), ("v", "r", 10.0), ("v", "s", 5.0)]

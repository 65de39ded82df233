"""The delivery log against a plain replay, and the kept images of entries, on made-up changes."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendlens.session import work_dir
from spendlens.streaming import changes, deliveries, restatements


def feed_of(spark, rows):
    """Changes (sequence, entry, year, net) taken in during 2026, with all other columns null."""
    made = spark.createDataFrame(rows, "change_seq long, entry_id long, period_year int, net int").withColumn("ingested_at", F.lit(datetime(2026, 5, 1)))
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in changes.CHANGE_SCHEMA.fields])


def replay(rows, sent):
    images, table, cursor, log = {r[0]: r for r in rows}, {}, None, []
    for delivery in sorted({d for d, _ in sent}):
        received = {s for d, s in sent if d == delivery and s in images}
        applied = sorted(s for s in received if cursor is None or s > cursor)
        new = {images[s][1]: images[s] for s in applied}
        known = set(new) & set(table)
        table.update(new)
        cursor = max(received | ({cursor} if cursor is not None else set()), default=None)
        log.append((delivery, len(received), len(applied), len(set(new) - known), len(known), sum(r[2] < 2026 for r in new.values()), cursor,
                    len(table), sum(r[3] for r in table.values())))
    return log, sorted((r[1], r[2], r[3]) for r in table.values())


def state(spark, target):
    return sorted((r["entry_id"], r["period_year"], int(r["net"])) for r in changes.read_target(spark, f"{target}/table").collect())


def as_rows(log):
    return sorted((*r[:8], int(r[8])) for r in log.collect())


@pytest.mark.parametrize("per_batch", [1, 3, 500])
def test_stopping_and_resuming_gives_the_same_log_and_table(spark, per_batch):
    made = random.Random(3)
    rows = [(s, made.randrange(9), made.choice([2023, 2025, 2026]), made.randrange(-50, 99)) for s in range(1, 41)]
    sent = [(1, 99), *[(2 + s // 8, s) for s in range(1, 41)], (4, 9), (4, 8), (8, 39), (8, 40), (6, 99)]  # 99 is in no feed, 8 only resends
    feed, table = feed_of(spark, rows + rows[:5]), spark.createDataFrame(sent, "delivery_id long, change_seq long")
    log, entries = replay(rows, sent)
    target = work_dir(spark, "deliveries")
    assert as_rows(deliveries.apply_deliveries(feed, table, target, last_delivery=4, per_batch=per_batch)) == [r for r in log if r[0] <= 4]
    assert as_rows(deliveries.apply_deliveries(feed, table, target, per_batch=per_batch)) == log
    assert state(spark, target) == entries
    assert as_rows(deliveries.apply_deliveries(feed, table, target)) == log


def test_a_run_that_stops_after_merging_is_logged_as_planned(spark, monkeypatch):
    rows, sent = [(1, 7, 2023, 10), (2, 8, 2026, 20), (3, 7, 2025, 5)], [(1, 1), (1, 2), (2, 3)]
    feed, table, target = feed_of(spark, rows), spark.createDataFrame(sent, "delivery_id long, change_seq long"), work_dir(spark, "stopped")
    merge = changes.merge_changes

    def merge_and_stop(*args):
        merge(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(changes, "merge_changes", merge_and_stop)
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.apply_deliveries(feed, table, target)
    monkeypatch.setattr(changes, "merge_changes", merge)
    log, entries = replay(rows, sent)
    assert as_rows(deliveries.apply_deliveries(feed, table, target)) == log and state(spark, target) == entries


def test_images_are_kept_once_over_several_runs(spark):
    source, target = work_dir(spark, "feed"), work_dir(spark, "images")
    feed_of(spark, [(2, 7, 2025, 12), (1, 7, 2024, 10), (3, 8, 2024, 1)]).write.parquet(source)
    restatements.stream_images(spark, source, target).awaitTermination()
    feed_of(spark, [(4, 8, 2024, 5), (1, 7, 2024, 10)]).write.mode("append").parquet(source)
    restatements.stream_images(spark, source, target).awaitTermination()
    assert restatements.read_images(spark, target).count() == 5
    got = {r["period_year"]: [int(v) for v in r[3:]] for r in restatements.restated_spend(restatements.read_images(spark, target)).collect()}
    assert got == {2024: [2, 11, 1, 5, -6, 1], 2025: [0, 0, 1, 12, 12, 1]}

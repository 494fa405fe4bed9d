"""A link history that grows one snapshot at a time."""

from __future__ import annotations

import datetime

import pytest

from topiclinks.plans import link_history

DAYS = [datetime.date(2020 + i, 1, 1) for i in range(5)]
SNAPSHOTS = [[(1, 2), (1, 2), (3, 3)], [(1, 2)], [(3, 3), (4, 1)], [], [(1, 2), (4, 1), (3, 3)]]
PERIODS = {(1, 2, 0, 1), (3, 3, 0, 0), (3, 3, 2, 2), (4, 1, 2, 2), (1, 2, 4, None), (4, 1, 4, None), (3, 3, 4, None)}


def _periods(history) -> set:
    return {(r.src, r.dst, DAYS.index(r.first_date), r.last_date and DAYS.index(r.last_date)) for r in history.collect()}


def test_snapshots_one_by_one(spark, tmp_path):
    folder = str(tmp_path / "history")
    assert link_history.read_history(spark, folder).isEmpty()
    for n, (day, edges) in enumerate(zip(DAYS, SNAPSHOTS)):
        link_history.add_snapshot(spark.createDataFrame(edges, "src long, dst long"), day, folder)
        history = link_history.read_history(spark, folder)
        for earlier, then in zip(DAYS[:n + 1], SNAPSHOTS):
            assert sorted(map(tuple, link_history.links_on(history, earlier).collect())) == sorted(set(then))
    assert _periods(history) == PERIODS and history.count() == len(PERIODS)
    with pytest.raises(ValueError):
        link_history.add_snapshot(spark.createDataFrame([], "src long, dst long"), DAYS[3], folder)


def test_an_update_reads_no_older_snapshot(spark, tmp_path, tiny):
    """Extended from a table without the older dates, a history equals one built from all dates at once."""
    page, snapshots = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("page", "link_snapshots"))
    days = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    at_once = link_history.extend(page, snapshots, str(tmp_path / "at-once"))
    for day in days:
        step = link_history.extend(page, snapshots.where(snapshots.snapshot_date == day), str(tmp_path / "stepwise"))
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, step.collect()))

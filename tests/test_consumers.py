"""Consumer groups read each message once, also after a stop between the writes."""

from __future__ import annotations

import datetime as dt

import pytest

from nordpulse import schemas
from nordpulse.plans import consumers
from nordpulse.sinks import commits as log

T = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def tables(spark, offsets, commits):
    messages = [("t", p, o, None if o == 4 else f"k{o}", "" if o == 2 else "v", T) for p in (0, 1) for o in offsets]
    return (spark.createDataFrame(messages + messages[:3], schemas.RAW_MESSAGES),
            spark.createDataFrame(commits, schemas.CONSUMER_COMMITS))


COMMITS = [("t", "a", 0, 2), ("t", "a", 1, 99), ("t", "b", 0, None)]


def archived(spark, root):
    return sorted((r.consumer_group, r.partition_id, r.msg_offset) for r in consumers.archived_messages(spark, root).collect())


@pytest.mark.parametrize("stops_at", ["offsets", "commit"])
def test_a_stop_between_the_writes_repeats_and_loses_nothing(spark, tmp_path, monkeypatch, stops_at):
    root = str(tmp_path / "groups")
    messages, commits = tables(spark, [0, 2, 4, 7], COMMITS)

    class Stopped(Exception):
        pass

    def stop(self, table=None, *args):
        if stops_at in (table, "commit" if table is None else None):
            raise Stopped
        write(self, table, *args)

    write = log.Batch.write
    with monkeypatch.context() as patch:
        patch.setattr(log.Batch, "write" if stops_at == "offsets" else "commit", stop)
        with pytest.raises(Stopped):
            consumers.catch_up(spark, messages, commits, root)
    assert archived(spark, root) == []
    rows = {tuple(r)[1:3]: tuple(r)[3:] for r in consumers.catch_up(spark, messages, commits, root).collect()}
    assert rows == {("a", 0): (2, 3, 1, 2, 8), ("a", 1): (99, 0, 0, 0, 99),
                    ("b", 0): (0, 4, 1, 3, 8), ("b", 1): (0, 4, 1, 3, 8)}
    want = [("a", 0, 2), ("a", 0, 7)] + [("b", p, o) for p in (0, 1) for o in (0, 2, 7)]
    assert archived(spark, root) == want
    assert {r.n_read for r in consumers.catch_up(spark, messages, commits, root).collect()} == {0}
    more, _ = tables(spark, [7, 8], [])
    again = {(r.consumer_group, r.partition_id): r.n_read for r in consumers.catch_up(spark, more, commits, root).collect()}
    assert again == {("a", 0): 1, ("a", 1): 0, ("b", 0): 1, ("b", 1): 1}
    assert archived(spark, root) == sorted(want + [("a", 0, 8), ("b", 0, 8), ("b", 1, 8)])


def test_no_messages(spark, tmp_path):
    messages, commits = tables(spark, [], COMMITS)
    assert consumers.catch_up(spark, messages, commits, str(tmp_path / "none")).count() == 0
    assert archived(spark, str(tmp_path / "none")) == []

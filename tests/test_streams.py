"""Each stream job, fed in several batches with late and replayed rows and a restart, equals its batch twin."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helixnet.operators import maintenance, messaging, notifications as note_ops, search
from helixnet.plans import post_index
from helixnet.plans import streams
from helixnet.sources.tables import read_table
from helixnet.streaming import follows, home_feeds, notifications, search_index, unread
from tests.compare import assert_same, duckdb_rows, rows_of


def feed(spark, tables, name, target, part, parts=3):
    """Write part ``part`` of table ``name`` (rows spread by a hash, so times arrive out of order)."""
    df = read_table(spark, tables, name)
    chunk = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    os.makedirs(os.path.join(target, f"{name}.parquet"), exist_ok=True)
    chunk.write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def replay(spark, tables, name, target, fraction=0.1):
    df = read_table(spark, tables, name)
    df.sample(fraction=fraction, seed=5).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def staged_run(spark, tables, scratch, names, run, finish):
    """Feed two thirds, run; feed the rest plus replays, run again from the same checkpoint."""
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    for n in names:
        feed(spark, tables, n, src, 0)
        feed(spark, tables, n, src, 1)
    run(src, out)
    for n in names:
        feed(spark, tables, n, src, 2)
        replay(spark, tables, n, src)
    run(src, out)
    return finish(out)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_notification_stream_equals_batch(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    got = staged_run(spark, tables, scratch, ["notification_events"],
                     lambda s, o: notifications.run_notification_stream(spark, s, o),
                     lambda o: notifications.current_notifications(spark, o))
    assert_same(rows_of(got), rows_of(note_ops.latest_notifications(read_table(spark, tables, "notification_events"))))


def test_notification_poll_by_cursor(spark, small, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    feed(spark, small, "notification_events", src, 0)
    notifications.run_notification_stream(spark, src, out)
    first = notifications.changes_after(spark, out, -1).count()
    assert notifications.changes_after(spark, out, 0).count() == 0
    feed(spark, small, "notification_events", src, 1)
    notifications.run_notification_stream(spark, src, out)
    assert notifications.changes_after(spark, out, 0).count() > 0 and first > 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_task_progress_stream_equals_batch(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    tasks = read_table(spark, tables, "tasks")
    got = staged_run(spark, tables, scratch, ["notification_events"],
                     lambda s, o: notifications.run_task_progress_stream(spark, s, o),
                     lambda o: notifications.current_task_progress(spark, o, tasks))
    assert_same(rows_of(got), rows_of(note_ops.task_progress(tasks, read_table(spark, tables, "notification_events"))))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unread_stream_equals_markers_then_counts(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    researchers = read_table(spark, tables, "researchers")
    got = staged_run(spark, tables, scratch, ["messages", "activity_events"],
                     lambda s, o: unread.run_unread_stream(spark, s, researchers, o),
                     lambda o: unread.current_unread(spark, o, researchers))
    advanced = maintenance.advance_markers(researchers, read_table(spark, tables, "activity_events"))
    twin = messaging.unread_counts(advanced, read_table(spark, tables, "messages"))
    assert_same(rows_of(got), rows_of(twin))


def test_unread_read_arriving_after_later_messages(spark, scratch):
    import datetime as dt
    utc = dt.timezone.utc
    src = os.path.join(scratch, "src")
    people = spark.createDataFrame([(1, None)], "id long, last_message_read_time timestamp")
    def t(h):
        return dt.datetime(2024, 1, 1, h, tzinfo=utc)
    msgs = spark.createDataFrame([(1, 2, 1, "a", t(1)), (2, 2, 1, "b", t(3))],
                                 "id long, sender_id long, recipient_id long, body string, timestamp timestamp")
    msgs.write.parquet(os.path.join(src, "messages.parquet"))
    spark.createDataFrame([], "id long, researcher_id long, kind string, target_id long, ts timestamp") \
        .write.parquet(os.path.join(src, "activity_events.parquet"))
    out = os.path.join(scratch, "out")
    unread.run_unread_stream(spark, src, people, out)
    assert unread.current_unread(spark, out, people).collect()[0].unread == 2
    spark.createDataFrame([(9, 1, "inbox_read", None, t(2))], "id long, researcher_id long, kind string, target_id long, ts timestamp") \
        .write.mode("append").parquet(os.path.join(src, "activity_events.parquet"))
    unread.run_unread_stream(spark, src, people, out)
    assert unread.current_unread(spark, out, people).collect()[0].unread == 1


class _Entries(dict):
    """A stand-in for the state of one researcher that counts the entries touched."""

    touched = 0

    def exists(self):
        return bool(self)

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value

    def containsKey(self, key):
        self.touched += 1
        return key in self

    def updateValue(self, key, value):
        self[key] = value

    def removeKey(self, key):
        del self[key]

    def iterator(self):
        self.touched += len(self)
        return iter(list(self.items()))


def test_a_message_touches_its_own_entry_only():
    processor = unread.UnreadMessages()
    processor.summary, processor.times = _Entries(), _Entries()

    def send(*rows):
        frame = pd.DataFrame(rows, columns=["kind", "id", "t"]).assign(stored_read=None)
        return next(processor.handleInputRows((1,), iter([frame]), None))["unread"][0]

    assert send(*[("m", i, i) for i in range(1, 1001)]) == 1000
    processor.times.touched = 0
    assert send(("m", 2000, 2000), ("m", 7, 7)) == 1001 and processor.times.touched == 2
    assert send(("r", 1, 900)) == 101 and send(("r", 2, 800), ("m", 3, 3)) == 101 and len(processor.times) == 101


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_follow_stream_equals_batch(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    researchers, start = read_table(spark, tables, "researchers"), read_table(spark, tables, "follows")
    got = staged_run(spark, tables, scratch, ["activity_events"],
                     lambda s, o: follows.run_follow_stream(spark, s, researchers, o),
                     lambda o: follows.current_edges(spark, o, start))
    screened = maintenance.screen_follow_requests(maintenance.follow_requests(read_table(spark, tables, "activity_events")),
                                               researchers)
    assert_same(rows_of(got), rows_of(maintenance.apply_follow_requests(start, screened)))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_search_index_stream_equals_update(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    posts = read_table(spark, tables, "posts")
    got = staged_run(spark, tables, scratch, ["change_log"],
                     lambda s, o: search_index.run_search_index_stream(spark, s, posts, o),
                     lambda o: post_index.stored_postings(spark, o))
    changes = search.post_changes(read_table(spark, tables, "change_log"))
    assert_same(rows_of(got), rows_of(search.postings(search.apply_post_changes(posts, changes))))


def test_registered_streams_run_over_tables(spark, small):
    assert_same(rows_of(streams.stream_notifications(spark, small)),
                rows_of(note_ops.latest_notifications(read_table(spark, small, "notification_events"))))
    assert streams.stream_run_imports(spark, small).count() >= 0


def _compacting_run(spark, tables, scratch, names, run, compact, finish):
    """Feed in three parts with replays, compacting after the first two runs; read the result."""
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    for part in range(3):
        for n in names:
            feed(spark, tables, n, src, part)
            replay(spark, tables, n, src, 0.05)
        run(src, out)
        if part < 2:
            compact(out)
    return finish(out)


def test_compacted_streams_read_the_same(spark, odd, scratch):
    researchers, start = read_table(spark, odd, "researchers"), read_table(spark, odd, "follows")
    got = _compacting_run(spark, odd, os.path.join(scratch, "n"), ["notification_events"],
                          lambda s, o: notifications.run_notification_stream(spark, s, o),
                          lambda o: notifications.compact_notifications(spark, o),
                          lambda o: notifications.current_notifications(spark, o))
    assert_same(rows_of(got), rows_of(note_ops.latest_notifications(read_table(spark, odd, "notification_events"))))
    tasks = read_table(spark, odd, "tasks")
    got = _compacting_run(spark, odd, os.path.join(scratch, "t"), ["notification_events"],
                          lambda s, o: notifications.run_task_progress_stream(spark, s, o),
                          lambda o: notifications.compact_task_progress(spark, o),
                          lambda o: notifications.current_task_progress(spark, o, tasks))
    assert_same(rows_of(got), rows_of(note_ops.task_progress(tasks, read_table(spark, odd, "notification_events"))))
    got = _compacting_run(spark, odd, os.path.join(scratch, "u"), ["messages", "activity_events"],
                          lambda s, o: unread.run_unread_stream(spark, s, researchers, o),
                          lambda o: unread.compact_unread(spark, o),
                          lambda o: unread.current_unread(spark, o, researchers))
    advanced = maintenance.advance_markers(researchers, read_table(spark, odd, "activity_events"))
    assert_same(rows_of(got), rows_of(messaging.unread_counts(advanced, read_table(spark, odd, "messages"))))
    got = _compacting_run(spark, odd, os.path.join(scratch, "f"), ["activity_events"],
                          lambda s, o: follows.run_follow_stream(spark, s, researchers, o),
                          lambda o: follows.compact_edges(spark, o),
                          lambda o: follows.current_edges(spark, o, start))
    screened = maintenance.screen_follow_requests(maintenance.follow_requests(read_table(spark, odd, "activity_events")),
                                               researchers)
    assert_same(rows_of(got), rows_of(maintenance.apply_follow_requests(start, screened)))


def test_compacted_search_index_reads_the_same(spark, odd, scratch):
    posts = read_table(spark, odd, "posts")
    got = _compacting_run(spark, odd, scratch, ["change_log"],
                          lambda s, o: search_index.run_search_index_stream(spark, s, posts, o),
                          lambda o: post_index.merge_segments(spark, o),
                          lambda o: post_index.stored_postings(spark, o))
    changes = search.post_changes(read_table(spark, odd, "change_log"))
    assert_same(rows_of(got), rows_of(search.postings(search.apply_post_changes(posts, changes))))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_home_feed_stream_equals_feeds_of_the_final_state(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    start = [read_table(spark, tables, name) for name in ("researchers", "follows", "posts")]

    def run(source, out):
        home_feeds.run_home_feed_stream(spark, source, *start, out)
        if folder == "odd":
            home_feeds.compact_feeds(spark, out)
    got = staged_run(spark, tables, scratch, ["activity_events", "change_log"], run, lambda out: home_feeds.current_feeds(spark, out))
    assert_same(rows_of(got), duckdb_rows(streams.STREAMED_HOME_FEEDS_SQL, tables))


def test_home_feed_update_that_broke_off_is_applied_again(spark, scratch, monkeypatch):
    people = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    follows = spark.createDataFrame([(2, 1)], "follower_id long, followed_id long")
    posts = spark.createDataFrame([(i, 1, dt.datetime(2024, 1, i)) for i in range(1, 13)], "id long, researcher_id long, timestamp timestamp")
    feeds = home_feeds.HomeFeeds(spark, people, scratch)
    feeds.start(follows, posts)
    # Made-up events: post 12 is deleted, post 11 becomes researcher 3's, and a late change of post 12 has no effect.
    batch = spark.createDataFrame([("delete", None, 12, dt.datetime(2024, 2, 1), 9), ("add", 3, 11, dt.datetime(2024, 2, 2), 8),
                                   ("add", 1, 12, dt.datetime(2024, 2, 3), 7)], "kind string, who long, target long, ts timestamp, id long")

    def broken(*args):
        raise OSError("lost")
    with monkeypatch.context() as patch:
        patch.setattr(home_feeds, "write_batch_once", broken)
        with pytest.raises(OSError):
            feeds.apply(batch, 0)
    for _ in range(2):
        feeds.apply(batch, 0)
    shown = {}
    for r in sorted(home_feeds.current_feeds(spark, scratch).collect()):
        shown.setdefault(r.viewer_id, []).append(r.post_id)
    assert shown == {1: list(range(10, 0, -1)), 2: list(range(10, 0, -1)), 3: [11]}

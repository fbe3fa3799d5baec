import datetime as dt

from helixnet.operators import messaging, network

UTC = dt.timezone.utc


def people(spark):
    return spark.createDataFrame([(1, "john", "j@x.org", None), (2, "susan", "s@x.org", None), (3, "mary", "m@x.org", None)],
                                 "id long, researcher_name string, email string, last_message_read_time timestamp")


def edges(spark, rows):
    return spark.createDataFrame(rows, "follower_id long, followed_id long")


def test_follow_then_unfollow_counts(spark):
    start = edges(spark, [])
    followed = network.add_follows(start, edges(spark, [(1, 2), (1, 2), (1, 1), (1, 9)]), people(spark))
    assert sorted(map(tuple, followed.collect())) == [(1, 2)]
    deg = {r.id: (r.followers, r.following) for r in network.follow_degrees(people(spark), followed).collect()}
    assert deg[1] == (0, 1) and deg[2] == (1, 0)
    removed = network.remove_follows(followed, edges(spark, [(1, 2), (3, 1)]))
    deg = {r.id: (r.followers, r.following) for r in network.follow_degrees(people(spark), removed).collect()}
    assert deg[1] == (0, 0) and deg[2] == (0, 0)


def test_is_following_and_lists(spark):
    e = edges(spark, [(1, 2), (2, 3)])
    flags = {(r.follower_id, r.followed_id): r.following for r in
             network.is_following(edges(spark, [(1, 2), (2, 1)]), e).collect()}
    assert flags == {(1, 2): True, (2, 1): False}
    following = sorted((r.researcher_id, r.followed_name) for r in network.following_lists(people(spark), e).collect())
    assert following == [(1, "susan"), (2, "mary")]


def test_lookup_by_key_reports_misses(spark):
    keys = spark.createDataFrame([("susan",), ("nobody",), ("susan",), (None,)], "researcher_name string")
    got = {r.researcher_name: (r.found, r.id) for r in network.lookup_by_key(keys, people(spark), "researcher_name").collect()}
    assert got == {"susan": (True, 2), "nobody": (False, None)}


def test_append_messages_and_refresh_unread(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    stored = spark.createDataFrame([(1, 1, 2, "hi", t)], "id long, sender_id long, recipient_id long, body string, timestamp timestamp")
    # Made-up new messages: one good, one blank, one to an unknown recipient, one reusing a stored id.
    new = spark.createDataFrame([(2, 3, 2, "hello", t + dt.timedelta(hours=1)), (3, 1, 2, "  ", t),
                                 (4, 1, 9, "who", t), (1, 3, 2, "again", t)],
                                "id long, sender_id long, recipient_id long, body string, timestamp timestamp")
    screened = messaging.screen_new_messages(stored, people(spark), new)
    assert {r.id: r.refusal for r in screened.collect()} == {2: None, 3: "blank_body", 4: "unknown_recipient", 1: "duplicate_id"}
    assert messaging.append_messages(stored, screened).count() == 2
    note = messaging.refreshed_unread_notifications(people(spark), stored, screened).collect()
    assert [(r.researcher_id, r.payload_json) for r in note] == [(2, "2")]

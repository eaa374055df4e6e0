"""Grading replay against a row-at-a-time model evaluated at every ten-minute
poll. Briefings and results are made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from crewbrief.plans.grading import grading_replay

RUN = datetime(2024, 1, 30, 20, 30)
D30, D29 = date(2024, 1, 30), date(2024, 1, 29)
# id, member, designer, date, stored status, server start
BRIEFINGS = [(1, 101, 1, D30, None, None), (2, 102, 2, D30, 4, None), (3, 103, 1, D29, 4, None),
             (4, 104, None, D30, 4, None), (5, 105, 1, D30, 4, None), (6, 106, 1, D30, 3, None),
             (7, 107, 1, D30, 4, datetime(2024, 1, 30, 7, 0, 30))]
# seq, member, received, status, percent, start
RESULTS = [(1, 101, datetime(2024, 1, 30, 10, 5), 3, 0, datetime(2024, 1, 30, 10, 0)),
           (2, 101, datetime(2024, 1, 30, 10, 12), 1, 95, datetime(2024, 1, 30, 10, 0)),
           (3, 102, datetime(2024, 1, 30, 10, 3), 1, 99, None),
           (4, 104, datetime(2024, 1, 30, 9, 0), 1, 50, datetime(2024, 1, 30, 8, 59)),
           (5, 105, datetime(2024, 1, 30, 11, 0), 3, 0, datetime(2024, 1, 30, 10, 59)),
           (6, 105, datetime(2024, 1, 30, 11, 10, 0, 500000), 3, 0, datetime(2024, 1, 30, 10, 59)),
           (7, 107, datetime(2024, 1, 30, 7, 5), 3, 0, None)]


def model(briefing, results, poll):
    """(new status, persist) of one briefing at one poll, from the grading rules."""
    _, member, designer, day, stored, server = briefing
    old = 4 if stored is None else stored
    landed = [r for r in results if r[1] == member and r[2] <= poll]
    latest = max(landed, key=lambda r: (r[2], r[0])) if landed else None
    date_past = day < poll.date()
    if latest is None:
        return (0, True) if date_past else (old, False)
    _, _, _, lms, percent, start = latest
    if lms == 1 and old != 1:
        if designer == 1:
            return (1 if percent >= 90 else 0), True
        if designer == 2:
            return (1 if percent == 100 else 0), True
        return 1, False
    begun = start or server or poll
    if (poll - begun).total_seconds() // 1 > 1200 or date_past:
        return 0, True
    return lms, False


def test_replay_matches_every_poll(spark):
    briefings = spark.createDataFrame(
        [(i, 1 + (i % 3), i, m, d, s, None, None, None, None, sv, None) for i, m, _, d, s, sv in BRIEFINGS],
        "jp_instructions_id bigint, jp_id bigint, personal_id bigint, sdo_mmember_id bigint, date date, "
        "sdo_status_id int, sdo_evaluation int, sdo_points int, sdo_duration int, sdo_time_begin timestamp_ntz, "
        "sdo_time_begin_server timestamp_ntz, sdo_time_end timestamp_ntz")
    plan_rows = [(b[0], f"JP-{b[0]}", "", "", 1, b[2]) for b in BRIEFINGS]
    plans = spark.createDataFrame(plan_rows, "jp_id bigint, jpnum string, name string, description string, "
                                             "sdo_content_id bigint, sdo_content_designer int")
    briefings = briefings.withColumn("jp_id", briefings["jp_instructions_id"])
    results = spark.createDataFrame(
        [(seq, received, m, True, m, lms, 0, pct, 0, start, None) for seq, m, received, lms, pct, start in RESULTS],
        "seq bigint, received_ts timestamp_ntz, member_id bigint, found boolean, mmid bigint, status int, "
        "points int, percent int, duration int, start timestamp_ntz, finish timestamp_ntz")
    got = {}
    for r in grading_replay(briefings, plans, results, RUN).collect():
        got.setdefault(r["jp_instructions_id"], []).append((r["poll_ts"], r["new_status"], r["store"]))

    polls = [datetime(2024, 1, 29) + timedelta(minutes=10 * k) for k in range(0, 6 * 24 * 2)]
    polls = [p for p in polls if p <= RUN]
    for b in BRIEFINGS:
        old = 4 if b[4] is None else b[4]
        rows = sorted(got.get(b[0], []))
        # Every replayed poll agrees with the model at that poll.
        for poll, new, store in rows:
            assert model(b, RESULTS, poll) == (new, store), (b[0], poll)
        # The model's outcome never changes between replayed polls, up to the first stored outcome.
        listed = {p for p, _, _ in rows}
        last = (old, False)
        for poll in polls:
            outcome = model(b, RESULTS, poll)
            if outcome[0] != old and outcome != last:
                assert poll in listed, (b[0], poll, outcome)
            if outcome[0] != old:
                last = outcome
            if outcome[1] and outcome[0] != old:
                break
        stored = [p for p, _, s in rows if s]
        assert len(stored) <= 1 and (not stored or stored[0] == max(listed))
    t = lambda h, m: datetime(2024, 1, 30, h, m)
    assert sorted(got[1]) == [(t(10, 10), 3, False), (t(10, 20), 1, True)]
    assert sorted(got[2]) == [(t(10, 10), 0, True)]
    assert sorted(got[3]) == [(t(0, 0), 0, True)]
    assert sorted(got[4]) == [(t(9, 0), 1, False)]
    assert sorted(got[5]) == [(t(11, 0), 3, False), (t(11, 20), 0, True)]
    assert 6 not in got
    assert sorted(got[7]) == [(t(7, 10), 3, False), (t(7, 30), 0, True)]

"""Event documents. All deadlock reports and events here are made up for the test."""

import datetime as dt

from fleetlens.operators import events

NOON = dt.datetime(2024, 3, 31, 12)
SCHEMA = "server_name string, event_time timestamp, event_name string, xml string"
GRAPH = """<deadlock><victim-list><victimProcess id="p2"/><victimProcess id="p1"/></victim-list><process-list>
<process id="p1" spid="51" loginname="app"><inputbuf>UPDATE a SET x = 1</inputbuf></process>
<process id="p2" spid="52" loginname="CORP\\ops"><inputbuf>
 UPDATE b  SET y = '&lt;2'\tWHERE z &gt; 1
</inputbuf></process></process-list></deadlock>"""
EVENT = f'<event name="xml_deadlock_report"><data name="other"><value>5</value></data><data name="xml_report"><value>{GRAPH}</value></data></event>'


def reports(spark, *docs):
    rows = [("s", NOON + dt.timedelta(minutes=i), "xml_deadlock_report", doc) for i, doc in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMA)


def test_deadlock_reports_name_the_first_victim(spark):
    rows = events.deadlock_events(reports(spark, EVENT, GRAPH).union(reports(spark, EVENT))).collect()
    assert [(r.event_time.minute, r.position) for r in rows] == [(1, 1), (0, 2)]  # the copy counts once
    for r in rows:
        assert (r.process_count, r.victim_process, r.victim_session, r.victim_login) == (2, "p2", 52, "CORP\\ops")
        assert r.victim_statement == "  UPDATE b  SET y = '<2'\tWHERE z > 1 "


def test_unreadable_deadlock_reports_keep_their_row(spark):
    no_victim = GRAPH.replace('id="p2"/>', 'id="p9"/>')
    rows = events.deadlock_events(reports(spark, EVENT[:-20], "", None, no_victim, "<deadlock/>")).orderBy("event_time").collect()
    assert [(r.process_count, r.victim_process, r.victim_session) for r in rows] == [
        (None, None, None), (None, None, None), (None, None, None), (2, "p9", None), (0, None, None)]


def test_deadlock_summary_keeps_the_latest(spark):
    rows = events.deadlock_events(reports(spark, *[EVENT] * 5), latest=2).collect()
    assert sorted(r.event_time.minute for r in rows) == [3, 4]


def test_trace_activity_prefers_the_domain_user(spark):
    doc = ('<event name="login"><action name="nt_username"><value>CORP\\ann</value></action>'
           '<action name="username"><value>ann</value></action><action name="database_name"><value>sales</value></action></event>')
    rows = [("s", NOON, "login", doc), ("s", NOON + dt.timedelta(hours=3), "login", doc), ("s", NOON, "login", "<event"),
            ("s", NOON, "login", '<event name="login"><action name="username"><value>bob</value></action></event>')]
    out = {r.user_name: r for r in events.trace_activity(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out["CORP\\ann"].events, out["CORP\\ann"].span_h, out["CORP\\ann"].database_name) == (2, 3.0, "sales")
    assert out["bob"].database_name is None and out[None].events == 1

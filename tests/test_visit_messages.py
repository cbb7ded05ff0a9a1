"""Site-visit messages, worked by hand."""

from __future__ import annotations

from eventide.sources import sitevisits


def test_repeated_fields_do_not_reject_a_message(spark):
    payloads = ['{"siteid":"3","note":1,"note":2,"pv":"4"}', '{"siteid":"3","siteid":5}', '{"siteid":"x","siteid":"y"}',
                '{"siteid":"3"} {"siteid":"4"}', '{"siteid":"3"']
    before = spark.conf.get(sitevisits.REPEATED_FIELDS)
    messages = spark.createDataFrame(list(enumerate(payloads)), "msg_id long, payload string")
    parsed = sitevisits.parse_visit_messages(messages)
    assert spark.conf.get(sitevisits.REPEATED_FIELDS) == before
    accepted = sitevisits.accepted_visits(parsed).select("msg_id", "siteid", "pv").collect()
    assert sorted(map(tuple, accepted)) == [(0, 3, 4), (1, 5, None)]
    assert sorted(r["msg_id"] for r in sitevisits.rejected_messages(parsed).collect()) == [2, 3, 4]

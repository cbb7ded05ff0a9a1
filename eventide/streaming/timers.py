"""Follow-ups of clicks by timers that Spark keeps for each user.

Every timer is an entry of its own in the state store, next to be looked at when
it is due. So a busy user's pending follow-ups are never read and written again
with each micro-batch, and a restarted query goes on with the timers that it had.
Times enter and leave as epoch milliseconds, whatever the session's time zone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

FOLLOWUPS = "kind string, user_id string, event_id long, at_ms long"
CLOCK_FOLLOWUPS = "user_id string, event_id long, due_ms long, fired_ms long"


class EventTimeFollowUps(StatefulProcessor):
    """An arrival row for each click at once, and a timer row ``delay_ms`` after
    it in event time. Clicks that ask for the same instant share a timer."""

    def __init__(self, delay_ms: int) -> None:
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for clicks in rows:
            for instant in clicks["ts_ms"].unique().tolist():
                self.handle.registerTimer(instant + self.delay_ms)
            yield pd.DataFrame({"kind": "arrival", "user_id": key[0], "event_id": clicks["event_id"].astype("Int64"),
                                "at_ms": clicks["ts_ms"]})

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["timer"], "user_id": [key[0]], "event_id": pd.array([None], "Int64"),
                            "at_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


class ClockFollowUps(StatefulProcessor):
    """For each click, a row ``delay_ms`` after it was processed, on the wall
    clock. The clicks of one micro-batch are due together."""

    def __init__(self, delay_ms: int) -> None:
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "due_ms long", "event_ids array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        due = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        ids = [i for clicks in rows for i in clicks["event_id"].tolist()]
        held = list(self.waiting.getValue((due,))[0]) if self.waiting.containsKey((due,)) else []
        self.waiting.updateValue((due,), (held + ids,))
        self.handle.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        ids = list(self.waiting.getValue((due,))[0])
        self.waiting.removeKey((due,))
        yield pd.DataFrame({"user_id": key[0], "event_id": ids, "due_ms": due,
                            "fired_ms": timerValues.getCurrentProcessingTimeInMs()})

    def close(self) -> None:
        pass

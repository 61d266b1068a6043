"""Keyed streaming state: what every member of a group chose last.

Votes on a bout, votes on a post and results of an athlete's bouts follow one
rule: of all that was said about one member of a group only the newest entry
counts, whatever order the entries arrive in, and totals over the members are
wanted at any time. A new entry touches its own member and the totals of its
group, so a batch costs what it brings and not what went before.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import TimestampType

#: Members of a group are dealt to so many keys, so that no task holds a popular group alone.
PARTS = 8
CHANGES = "group string, value long, change long"


class Members(StatefulProcessor):
    """Keeps ``members`` (member -> its newest entry) and ``totals`` (value ->
    number of members), and returns by how much each total changed.

    ``order`` declares the columns that say which entry is newer. A group that
    was closed forgets its members and takes no more. ``idle`` and ``keep`` are
    in milliseconds: groups without entries for ``idle`` are forgotten, and
    members are after ``keep``, though these stay in the totals.
    """

    def __init__(self, order: str, idle: int | None = None, keep: int | None = None):
        self.order, self.idle, self.keep = order, idle, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.members = handle.getMapState("members", "member string", f"{self.order}, value long", self.keep)
        self.totals = handle.getMapState("totals", "value long", "members long")
        self.closed = handle.getValueState("closed", "closed boolean")
        self.active = handle.getValueState("active", "at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        newest, closing = {}, False
        for row in rows:
            if row.member is None:
                closing = True
                continue
            entry = tuple(row)[3:]
            if row.member not in newest or newest[row.member] < entry:
                newest[row.member] = entry
        if self.closed.exists():
            return
        if closing:
            yield from self._forget(key[0])
            self.closed.update((True,))
            return
        if self.idle is not None:
            now = timerValues.getCurrentProcessingTimeInMs()
            if not self.active.exists():
                self.handle.registerTimer(now + self.idle)
            self.active.update((now,))
        known, change = self.totals.exists(), {}
        for member, entry in newest.items():
            old = self.members.getValue((member,)) if known else None
            if old is not None and tuple(old) >= entry:
                continue
            self.members.updateValue((member,), entry)
            change[entry[-1]] = change.get(entry[-1], 0) + 1
            if old is not None:
                change[old[-1]] = change.get(old[-1], 0) - 1
        for value, more in change.items():
            if more or not known:
                old = self.totals.getValue((value,)) if known else None
                self.totals.updateValue((value,), ((old[0] if old else 0) + more,))
                yield Row(group=key[0], value=value, change=more)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due = self.active.get()[0] + self.idle if self.active.exists() else 0
        if due > timerValues.getCurrentProcessingTimeInMs():
            self.handle.registerTimer(due)
        else:
            yield from self._forget(key[0])

    def _forget(self, group: str) -> Iterator[Row]:
        if self.totals.exists():
            for (value,), (members,) in list(self.totals.iterator()):
                yield Row(group=group, value=value, change=-members)
        for variable in (self.members, self.totals, self.active):
            variable.clear()


def entries(rows: DataFrame, group: Column, member: Column, order: list[str], value: Column) -> DataFrame:
    """``rows`` in the form that :func:`kept` takes: group, part, member, the
    columns that order the entries (times in microseconds), and the value. All null members are one."""
    member = F.coalesce(member.cast("string"), F.lit(""))
    # As numbers, since state and rows hand times to Python in different forms.
    order = [F.unix_micros(c).alias(c) if rows.schema[c].dataType == TimestampType() else F.col(c) for c in order]
    return rows.select(group.cast("string").alias("group"), F.pmod(F.xxhash64(member), F.lit(PARTS)).alias("part"),
                       member.alias("member"), *order, value.cast("long").alias("value"))


def closings(groups: DataFrame, like: DataFrame) -> DataFrame:
    """Rows that close every ``group``; ``like`` has entries of the same stream."""
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")
    return groups.select("group", part, *[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema[2:]])


def kept(rows: DataFrame, idle: int | None = None, keep: int | None = None) -> DataFrame:
    """The changes of totals (group, value, change) that a stream of entries brings."""
    order = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[3:-1])
    return rows.groupBy("group", "part").transformWithState(Members(order, idle, keep), CHANGES, "append", "none" if idle is keep is None else "processingTime")

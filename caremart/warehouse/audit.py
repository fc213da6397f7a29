"""Audit logging for loads. A load is a unit of work with a timestamp, a set of deliveries and audit events."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, date, datetime
from threading import RLock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from caremart.functions.dates import timestamp_ntz_literal
from caremart.operators.ranking import assign_keys
from caremart.sources.scratch import materialize_counted, scratch_scope
from caremart.sources.table import CommitMetadata, Table
from caremart.warehouse.layout import Warehouse

# Row counts by delivery date; the ``None`` key counts rows not tied to a specific delivery.
Counts = Mapping[date | None, int]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


class AuditEvent(NamedTuple):
    """An audit log row without its ID."""

    snapshot_date: date | None
    process_name: str
    target_table: str
    action_type: str
    rows_processed: int
    status: str
    message: str
    source_file: str | None
    log_tms: datetime


class GroupedRowCounts:
    """Row counts grouped by delivery and a ``kind`` column. On stored data, only those two columns are read."""

    def __init__(
        self,
        rows: DataFrame,
        deliveries: Sequence[date],
        kind: str | None = None,
        day: str = "snapshot_date",
    ):
        self._deliveries = deliveries
        self._groups = rows.groupBy(day, kind or F.lit(None)).count().collect()

    def of(self, *kinds: str) -> Counter[date]:
        """Return row counts per delivery for ``kinds`` (all kinds by default), including zeros."""
        counts = Counter(dict.fromkeys(self._deliveries, 0))
        for day, kind, row_count in self._groups:
            if day in counts and (kind in kinds or not kinds):
                counts[day] += row_count
        return counts


class WriteMetrics:
    """Row counts per delivery, observed while ``rows`` is written to avoid an extra Spark job.

    Each keyword argument maps a metric name to the SQL condition it counts.
    """

    def __init__(
        self,
        rows: DataFrame,
        deliveries: Sequence[date],
        day: str = "snapshot_date",
        **conditions: str,
    ):
        self._deliveries = deliveries
        self._observation = Observation()

        def build_counts_column(condition: str) -> Column:
            delivery_exprs = (
                f"count_if(`{day}` = DATE'{delivery}' AND ({condition}))"
                for delivery in deliveries
            )
            return F.expr(
                f"array({', '.join([*delivery_exprs, f'count_if({condition})'])})"
            )

        self.rows = rows.observe(
            self._observation,
            *(build_counts_column(sql).alias(name) for name, sql in conditions.items()),
        )

    def of(self, name: str) -> Counter[date]:
        """Return a metric's row counts per delivery, including zeros. The write must have finished."""
        return Counter(
            dict(zip(self._deliveries, self._observation.get[name], strict=False))
        )

    def total(self, name: str) -> int:
        """Return a metric's total row count, regardless of date."""
        return self._observation.get[name][-1]


class Step:
    """Audit logger for one step of a load."""

    def __init__(
        self,
        record_events: Callable[[list[AuditEvent]], None],
        process: str,
        table: Table,
    ):
        self._note = record_events
        self._process = process
        self._table = table

    def log(
        self,
        action: str,
        status: str,
        counts: Counts,
        message: str,
        skip_zero: bool = False,
    ) -> None:
        """Record one audit event per delivery."""
        self._note(
            [
                AuditEvent(
                    day,
                    self._process,
                    self._table.name,
                    action,
                    row_count,
                    status,
                    message,
                    None,
                    utc_now(),
                )
                for day, row_count in counts.items()
                if row_count or not skip_zero
            ]
        )


class Load:
    """Context manager for processing a set of deliveries in a warehouse.

    The first step's start event is written immediately, so a killed load still appears in the audit log. The
    other events are buffered and appended in one write when the block exits, even on error, and the block's
    scratch folders are deleted. ``now`` is the load timestamp written to rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: Iterable[date],
        now: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.deliveries = sorted(set(deliveries))
        self.now = now or utc_now()
        self._events: list[AuditEvent] = []
        self._begun = False
        self._lock = RLock()
        self._on_exit = ExitStack()

    def __enter__(self) -> Load:
        self._on_exit.enter_context(scratch_scope())
        self._on_exit.callback(self._flush)
        return self

    def __exit__(self, *exc_info) -> None:
        self._on_exit.close()

    @property
    def clock(self) -> Column:
        """The load timestamp ``now`` as a literal column."""
        return timestamp_ntz_literal(self.now)

    @contextmanager
    def step(self, process: str, table: Table, action: str) -> Iterator[Step]:
        """Log the start of a step, and its error if it fails."""
        step = Step(self._note, process, table)
        zero_counts = dict.fromkeys(self.deliveries or [None], 0)
        step.log(action, "started", zero_counts, "started")
        try:
            yield step
        except Exception as error:
            step.log(action, "error", zero_counts, f"{type(error).__name__}: {error}")
            raise

    def tally(self, table: Table, kind: str | None = None) -> GroupedRowCounts:
        """Count the stored rows for this load's deliveries in a table partitioned by delivery date."""
        return GroupedRowCounts(table.read(self.deliveries), self.deliveries, kind)

    def log_all(
        self, events: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Flush the buffered events, then append a DataFrame of events, such as one per file."""
        self._flush()
        log = self.warehouse.log
        last_id = log.mark("last_key", 0)
        events, count = materialize_counted(
            events.selectExpr("*", "bigint(NULL) AS log_id")
        )
        sort_columns = ["snapshot_date", "target_table", "process_name"]
        events_with_ids = assign_keys(events, "log_id", sort_columns, last_id, count)
        log.append(events_with_ids, {**(metadata or {}), "last_key": last_id + count})

    def _note(self, events: list[AuditEvent]) -> None:
        with self._lock:
            self._events += events
            if not self._begun:
                self._begun = True
                self._flush()

    def _flush(self) -> None:
        with self._lock:
            if self._events:
                log = self.warehouse.log
                rows = [
                    (log_id, *event)
                    for log_id, event in enumerate(
                        self._events, log.mark("last_key", 0) + 1
                    )
                ]
                log.append_few(rows, {"last_key": rows[-1][0]})
                self._events.clear()

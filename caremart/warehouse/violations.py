"""The declared constraints of the dimensions. A member that breaks one is reported, never dropped or cut."""

from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caremart.functions.dates import date_literal
from caremart.operators.constraints import Constraints, list_violations
from caremart.warehouse.audit import Load, WriteMetrics
from caremart.warehouse.layout import Dimension, Warehouse

PROCESS = "constraint_check"


class ConstraintMonitor:
    """Checks the members that date from ``since`` or later while ``rows`` are on their way to storage.

    A load whose members are all in order pays for no job beyond its own write.
    """

    def __init__(self, dimension: Dimension, rows: DataFrame, since: date):
        self._dimension = dimension
        self._since = since
        self._observation = Observation()
        self._watched = F.col(dimension.first_date) >= date_literal(since)
        offends = self._watched & reduce(or_, dimension.constraints.breaches().values())
        days = F.collect_set(
            F.when(offends, F.col(dimension.first_date).cast("string"))
        )
        self.rows = rows.observe(
            self._observation, F.array_join(days, " ").alias("days")
        )

    def record(self, load: Load, members: DataFrame | None = None) -> None:
        """Once ``rows`` are written: replace the stored violations of the watched members, and log their count.

        They are looked for among ``members``, or else in the whole dimension as it is stored.
        """
        dimension = self._dimension
        table = self._dimension.violations
        found = map(
            date.fromisoformat,
            {*self._observation.get["days"].split(), *table.partitions()},
        )
        if days := sorted(day for day in found if day >= self._since):
            with load.step(PROCESS, dimension, "check") as step:
                members = dimension.read() if members is None else members
                members = members.filter(
                    F.col(dimension.first_date).isin(*map(date_literal, days))
                )
                meter = WriteMetrics(
                    _find_violations(dimension, members, dimension.constraints),
                    days,
                    "first_date",
                    all="true",
                )
                table.replace(meter.rows, days)
                step.log(
                    "check",
                    "warning",
                    meter.of("all"),
                    "constraints broken",
                    skip_zero=True,
                )


def read_recorded_violations(warehouse: Warehouse) -> DataFrame:
    """What the loads have found, with the name of each ``dimension``."""
    return _union_by_dimension(
        {
            name: dimension.violations.read()
            for name, dimension in warehouse.dimensions.items()
        }
    )


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check the stored dimensions afresh, without their feeds; also their primary keys and current flags."""
    found = {}
    for name, dimension in warehouse.dimensions.items():
        flags = {
            flag: ("Y", "N") for flag in dimension.schema if flag == "current_flag"
        }
        not_null = [
            dimension.key,
            dimension.natural_key,
            *flags,
            *dimension.constraints.not_null,
        ]
        rules = replace(
            dimension.constraints,
            not_null=not_null,
            allowed=flags,
            unique=[dimension.key],
        )
        found[name] = _find_violations(dimension, dimension.read(), rules)
    return _union_by_dimension(found)


def _find_violations(
    dimension: Dimension, members: DataFrame, rules: Constraints
) -> DataFrame:
    identity = F.col(dimension.natural_key).alias("natural_key"), F.col(
        dimension.first_date
    ).alias("first_date")
    return list_violations(members, rules, *identity)


def _union_by_dimension(found: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            rows.select(F.lit(name).alias("dimension"), "*")
            for name, rows in found.items()
        ),
    )

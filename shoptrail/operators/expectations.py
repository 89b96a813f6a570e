"""Data quality expectations. Each suite is evaluated in a single pass over the table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when a table fails one or more expectations."""


@dataclass(frozen=True)
class Expectation:
    """A check that the ``observed`` aggregate is within inclusive bounds. None means unbounded."""

    name: str
    observed: Column
    minimum: int | None = None
    maximum: int | None = None


def row_count_between(
    name: str, minimum: int | None = None, maximum: int | None = None
) -> Expectation:
    """Expect the row count to be within the bounds."""
    return Expectation(name, F.count("*"), minimum, maximum)


def unique(name: str, column: str) -> Expectation:
    """Expect unique non-null values. Each occurrence after the first counts as a duplicate."""
    return Expectation(name, F.count(column) - F.count_distinct(column), maximum=0)


@dataclass(frozen=True)
class RowRule:
    """A row-level check. A row fails if ``offends`` is true and passes if it is false or null."""

    name: str
    offends: Column

    def expectation(self) -> Expectation:
        return Expectation(self.name, F.count_if(self.offends), maximum=0)


def not_null(name: str, column: str) -> RowRule:
    """Expect non-null values. Empty strings and structs with only null fields pass."""
    return RowRule(name, F.col(column).isNull())


def values_between(
    name: str, column: str, minimum: float | None = None, maximum: float | None = None
) -> RowRule:
    """Expect every value to be within the bounds. NaN compares greater than any number."""
    return RowRule(name, ~_within_bounds(F.col(column), minimum, maximum))


def values_in(name: str, column: str, allowed_values: Sequence[str]) -> RowRule:
    """Expect every value to exactly match one of ``allowed_values``."""
    return RowRule(name, ~F.col(column).isin(*allowed_values))


def values_match(name: str, column: str, pattern: str) -> RowRule:
    """Expect every value to fully match the regular expression."""
    return RowRule(name, ~F.col(column).rlike(rf"\A(?:{pattern})\z"))


Suite = Sequence[Expectation | RowRule]


def evaluate(df: DataFrame, suite: Suite) -> DataFrame:
    """Return a report with one row per expectation, even if the input is empty or checks fail.

    Columns: expectation, checked_rows, observed, success and suite_passed.
    """
    checks = [
        check.expectation() if isinstance(check, RowRule) else check for check in suite
    ]
    results = [
        F.struct(
            F.lit(check.name).alias("expectation"),
            F.count("*").alias("checked_rows"),
            check.observed.alias("observed"),
            _within_bounds(check.observed, check.minimum, check.maximum).alias(
                "success"
            ),
        )
        for check in checks
    ]
    return df.agg(F.array(*results).alias("results")).select(
        F.inline("results"),
        F.forall("results", lambda result: result["success"]).alias("suite_passed"),
    )


def failed_rules(suite: Suite) -> Column:
    """Return an array column with the names of the suite's row rules that each row violates."""
    rules = (check for check in suite if isinstance(check, RowRule))
    return F.array_compact(
        F.array(*(F.when(rule.offends, rule.name) for rule in rules))
    )


@dataclass(frozen=True)
class ValidationResult:
    """The result of a suite: the row count and the observed value of each failed expectation."""

    table: str
    checked_rows: int
    failures: dict[str, int]

    @classmethod
    def of(cls, table_name: str, report_df: DataFrame) -> Self:
        """Build a result by collecting an `evaluate` report, which has one row per expectation."""
        results = report_df.collect()
        failures = {row.expectation: row.observed for row in results if not row.success}
        return cls(table_name, results[0].checked_rows, failures)

    @property
    def passed(self) -> bool:
        return not self.failures

    def enforce(self) -> None:
        """Raise `DataQualityError` on failure, listing each failed expectation and its count."""
        if not self.passed:
            raise DataQualityError(str(self))

    def __str__(self) -> str:
        if self.passed:
            return f"{self.table} passed its checks on {self.checked_rows} rows"
        failure_summary = ", ".join(
            f"{name} (observed {count})" for name, count in self.failures.items()
        )
        return f"{self.table} failed its checks on {self.checked_rows} rows: {failure_summary}"


def _within_bounds(
    value: Column, minimum: float | None, maximum: float | None
) -> Column:
    meets_minimum = F.lit(True) if minimum is None else value >= minimum
    meets_maximum = F.lit(True) if maximum is None else value <= maximum
    return meets_minimum & meets_maximum

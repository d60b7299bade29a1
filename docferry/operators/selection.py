"""Filters that select which records of the collection a run processes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docferry.functions import predicates
from docferry.functions.nested import Field
from docferry.layout import ACTIVITY_DATES, DOCUMENT, HOME_COUNTRY


def activity_dates() -> list[Column]:
    return [F.col(f"{DOCUMENT}.{name}") for name in ACTIVITY_DATES]


class Selection(ABC):
    """An ordered set of named filter conditions, all of which a record must satisfy."""

    @abstractmethod
    def tests(self, records: DataFrame) -> dict[str, Column]:
        """Return the filter conditions by name, in the order in which reports apply them."""

    def predicate(self, records: DataFrame) -> Column:
        return predicates.all_of(self.tests(records).values())

    def apply(self, records: DataFrame) -> DataFrame:
        return records.filter(self.predicate(records))

    def first_failed_test(self, records: DataFrame) -> Column:
        """Return the name of the first condition a record fails, or null if it is selected."""
        conditions = self.tests(records).items()
        return F.coalesce(
            *[
                F.when(predicates.is_false_or_null(condition), name)
                for name, condition in conditions
            ]
        )


@dataclass(frozen=True)
class NestedSelection(Selection):
    """Filter on the state, country and activity dates nested in the document.

    `countries` may include `ROW`, and None allows every country. The bounds use the same unit as
    the stored dates. Each bound may be met by either date, so a record with one date before the
    window and one after it is selected, and adjacent windows can select the same record.
    """

    states: tuple[str, ...]
    countries: tuple[str, ...] | None = None
    active_from: int | None = None
    active_before: int | None = None
    home: str = HOME_COUNTRY

    def tests(self, records: DataFrame) -> dict[str, Column]:
        document = F.col(DOCUMENT)
        fields = Field.of(records, DOCUMENT)
        dates = [
            date.whole_number() if isinstance(date.dtype, StringType) else date.column
            for date in (fields[name] for name in ACTIVITY_DATES)
        ]
        return {
            "state": predicates.is_allowed(document["state"], self.states),
            "country": predicates.in_countries(
                document["country"], self.countries, self.home
            ),
            "from": predicates.active_since(dates, self.active_from),
            "to": predicates.active_before(dates, self.active_before),
        }


@dataclass(frozen=True)
class TopLevelSelection(Selection):
    """Filter on the top-level copies of the document's state, country and modification time.

    No country value gets special handling. The bounds are inclusive ISO timestamps.
    """

    states: tuple[str, ...]
    countries: tuple[str, ...] | None = None
    modified_from: str | None = None
    modified_to: str | None = None

    def tests(self, records: DataFrame) -> dict[str, Column]:
        conditions = {
            "state": predicates.is_allowed(F.col("state"), self.states),
            "country": predicates.is_allowed(F.col("country"), self.countries),
        }
        if self.modified_from or self.modified_to:
            modified = F.col("lastModifiedDate")
            if isinstance(records.schema["lastModifiedDate"].dataType, StringType):
                modified = modified.try_cast("timestamp_ntz")
            bounds = self.modified_from, self.modified_to
            conditions["date"] = predicates.modified_between(modified, *bounds)
        return conditions

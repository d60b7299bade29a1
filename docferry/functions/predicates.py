"""Filter predicates that select the records for a run.

Strings are matched exactly and nulls never satisfy a comparison. Each predicate is a simple
comparison on a stored field, so it can be pushed down to the data source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.layout import HOME_COUNTRY, REST_OF_WORLD, VISIBLE_STATES


def all_of(predicates: Iterable[Column]) -> Column:
    return reduce(and_, list(predicates) or [F.lit(True)])


def any_of(predicates: Iterable[Column]) -> Column:
    return reduce(or_, list(predicates) or [F.lit(False)])


def is_false_or_null(predicate: Column) -> Column:
    """Return true where the predicate is false or null."""
    return ~predicate.eqNullSafe(True)


def matching_predicate_names(predicates: Mapping[str, Column]) -> Column:
    """Return an array of the names of the predicates that evaluate to true."""
    return F.array_compact(
        F.array(*[F.when(pred, name) for name, pred in predicates.items()])
    )


def is_visible(state: Column) -> Column:
    return state.isin(*VISIBLE_STATES)


def is_allowed(value: Column, allowed: Sequence[str] | None) -> Column:
    """Check that the value is in `allowed`. None allows every value, including null."""
    return F.lit(True) if allowed is None else value.isin(list(allowed))


def in_countries(
    country: Column, countries: Sequence[str] | None, home_country: str = HOME_COUNTRY
) -> Column:
    """Like `is_allowed`, but a `ROW` entry matches every non-null country except `home_country`.

    `ROW` overrides the other entries, so `ROW,US` still excludes the home country.
    """
    if countries is not None and REST_OF_WORLD in countries:
        return country != home_country
    return is_allowed(country, countries)


def active_since(dates: Sequence[Column], start: int | None) -> Column:
    """Check whether any date is at or after `start`. None means no lower bound."""
    return F.lit(True) if start is None else any_of(date >= start for date in dates)


def active_before(dates: Sequence[Column], end: int | None) -> Column:
    """Check whether any date is before `end`, not necessarily the one matching `active_since`."""
    return F.lit(True) if end is None else any_of(date < end for date in dates)


def modified_between(modified: Column, start: str | None, end: str | None) -> Column:
    """Check that `modified` is between two optional ISO timestamps, both inclusive."""
    at_or_after_start = modified >= start if start else F.lit(True)
    at_or_before_end = modified <= end if end else F.lit(True)
    return at_or_after_start & at_or_before_end

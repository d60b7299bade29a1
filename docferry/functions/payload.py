"""Build the eight-field resume payload for the embedding model.

There are two layouts. `parallel` reads the work history from three arrays aligned by position;
`structured` reads it from `allAttrs.experiences`. They also use different education field names.
In both, missing strings become '', missing arrays become empty, null array elements get default
values, and order, duplicates and spelling are preserved.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.nested import Field, record
from docferry.layout import ACCOUNT, HELPER_LISTS

PayloadLayout = Literal["parallel", "structured"]


def skills(document: Field) -> Column:
    return document["allAttrs"]["skills"].each(
        lambda skill: record(
            label=skill["label"].text(),
            monthsOfExperience=F.coalesce(
                skill["monthsOfExperience"].typed("int"), F.lit(0)
            ),
        )
    )


def labels(document: Field, attribute: str) -> Column:
    """Extract the labels from an attribute array, such as `occupations`."""
    return document["allAttrs"][attribute].each(lambda entry: entry["label"].text())


def educations(document: Field, formatter: Callable[[Field], Column]) -> Column:
    return document["allAttrs"]["educations"].each(formatter)


def parallel_education(education: Field) -> Column:
    return record(
        degreeName=education["label"].text(),
        schoolName=education["schoolName"].text(),
        fieldOfStudy=education["fieldOfStudy"].text(),
    )


def structured_education(education: Field) -> Column:
    return record(
        **{name: education[name].text() for name in ("degree", "field", "school")}
    )


def get_job_lists(document: Field) -> list[Field]:
    """Return the job description, title and company arrays."""
    return [document[name] for name in (*HELPER_LISTS, "anycompany")]


def has_matching_job_lists(document: Field) -> Column:
    """Check that the description and title arrays are non-empty and of equal length."""
    descriptions, titles, _ = get_job_lists(document)
    return (descriptions.length() == titles.length()) & (descriptions.length() > 0)


def parallel_experiences(document: Field) -> Column:
    """Zip the three job arrays without padding or truncating them.

    Companies are included only if there is one per job. If descriptions and titles are empty or
    differ in length, experiences are built from the companies only. Null elements stay null.
    """
    descriptions, titles, companies = (
        items.as_list().column for items in get_job_lists(document)
    )
    blank = F.lit("")
    one_company_per_job = F.size(companies) == F.size(descriptions)
    zipped = F.transform(
        descriptions,
        lambda description, index: record(
            jobDescription=description,
            jobTitle=F.get(titles, index),
            company=F.when(one_company_per_job, F.get(companies, index)).otherwise(
                blank
            ),
        ),
    )
    companies_only = F.transform(
        companies,
        lambda company: record(jobDescription=blank, jobTitle=blank, company=company),
    )
    return F.when(has_matching_job_lists(document), zipped).otherwise(companies_only)


def structured_experiences(document: Field) -> Column:
    """Extract the structured work history. Dates are left unparsed, and are null if missing."""
    return document["allAttrs"]["experiences"].each(
        lambda job: record(
            **{name: job[name].text() for name in ("title", "company", "description")},
            **{name: job[name].typed("string") for name in ("startDate", "endDate")},
            isCurrent=F.coalesce(job["isCurrent"].typed("boolean"), F.lit(False)),
        )
    )


_LAYOUTS = {
    "parallel": (parallel_experiences, parallel_education),
    "structured": (structured_experiences, structured_education),
}


def build_model_payload(document: Field, layout: PayloadLayout = "parallel") -> Column:
    """Build a document's model payload. The parallel layout requires the `HELPER_LISTS` fields."""
    if layout not in _LAYOUTS:
        raise ValueError(f"layout must be one of {sorted(_LAYOUTS)}, not {layout!r}")
    build_experiences, format_education = _LAYOUTS[layout]
    account_id = document[ACCOUNT]
    return record(
        accountId=(
            account_id.typed("bigint") if account_id.is_absent else account_id.column
        ),
        experiences=build_experiences(document),
        summary=document["summary"].text(),
        additionalInfo=document["additionalInfo"].text(),
        skills=skills(document),
        educations=educations(document, format_education),
        occupationNames=labels(document, "occupations"),
        certificationsTitles=labels(document, "certifications"),
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, writing null fields as `null` instead of omitting them."""
    return F.to_json(value, {"ignoreNullFields": "false"})

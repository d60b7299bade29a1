"""Small test tables in which nearly every row is an edge case. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "accounts",
    "account_updates",
    "account_dump",
    "resume_index",
    "upsert_index",
    "write_results",
    "model_calls",
    "reindex_runs",
    "source_schemas",
    "account_corrections",
    "late_updates",
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HOT_ACCOUNT = 350
ACCOUNTS = [LOWEST, -50, -7, 0, HOT_ACCOUNT, HIGHEST, *range(1, 70)]
VERSIONS = [None, LOWEST, -1, 0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 9]
STATES = [None, "", "public", " PUBLIC", "PRIVATE", "DRAFT", *["PUBLIC", "LIMITED"] * 5]
COUNTRIES = [None, "", "us", "US ", "ROW", "all", "DE", *["US", "CA", "GB"] * 3]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "é",
    "é",
    'say "hi"\\\n\t',
    "\U0001f600",
    "null",
    "x:1",
]
SUMMARIES = [
    *TEXTS * 6,
    "\U0001f600" * 2000,
    "b" * 2001,
    "\U0001f600" * 10_000,
    "c" * 10_001,
]
BOUNDS = [1704067200000, 1711929600000, 1727740800000, 1735689600000, 1736035200000]
DATES = [
    None,
    None,
    LOWEST,
    -1,
    1720000000,
    HIGHEST,
    *[b + d for b in BOUNDS for d in (-1, 0)],
]
STATUSES = [None, 199, 200, 200, 201, 201, 299, 300, 400, 409, 409, 429, 500, 599, 600]
TIME_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 2, 24, 26, 72, 74, 144, 146, 500)
]
TIME_JITTERS = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 0, 1, 1999)]

# Intentionally malformed export lines and model responses.
MALFORMED_LINES = [
    "",
    " \t ",
    "null",
    "7",
    "[]",
    "{}",
    "plain text\r",
    ' {"record_id": 1, "esDocument": null}\r',
    '{"record_id": 2} trailing',
    '{"record_id": 3}{"record_id": 4}',
    '{"record_id": 5},{"record_id": 6}',
    '{"record_id": 7}]',
    '[{"record_id": 8}]',
    "{'record_id': 9}",
    '{"record_id": 10, "accountId": "7", "version": "x"}',
    '{"record_id": 11, "state": 5}',
    '{"record_id": 12, "esDocument": {"summary": {"a": 1}}}',
    '{"record_id": 13, "esDocument": {"anycompany": "alone"}}',
    '{"record_id": 14, "esDocument": {"anycompany": ["a", true]}}',
    '{"record_id": 15, "esDocument": {"lastModified": 1.5}}',
    '{"record_id": 16, "esDocument": {"allAttrs": {"skills": [{"monthsOfExperience": "3"}]}}}',
    '{"record_id": 17, "esDocument": {"extra": 5, "headline": "h", "desiredPay": {"amount": 2}}}',
    '{"record_id": 18, "migrated": true, "esDocument": {"desiredPay": "open"}}',
    '{"record_id": 19, "esDocument": {"desiredPay": {"amount": 2.5}}, "with space": [1]}',
    '{"record_id": 20, "esDocument": {"state": "PUB',
    '{"record_id": "", "Version": 3, "esDocument": {"STATE": "x", "jsLastAppliedDate": ""}}',
    '{"record_id": 22, "a`b: VOID": {}, "OBJECT": 1e3, "": [], "a.b": 99999999999999999999}',
    '{"record_id": 23, "esDocument": "withheld"}',
    '{"record_id":24}],"x":[2',
    '{"record_id":25}],"end":true}',
    '{"record_id":26,"version":"3","x":{"k":1,"k":1}}',
    '{"record_id":27,"esDocument":{"state":"DRAFT","state":"DRAFT","headline":"twice"}}',
]
# Visible records whose value types do not match the index schema.
MIXED_TYPE_LINES = [
    {
        "accountId": "2001",
        "version": "7",
        "esDocument": {"anycompany": "alone", "summary": 5},
    },
    {
        "accountId": 2001,
        "record_id": "9",
        "esDocument": {"lastModified": "-12", "headline": "new"},
    },
    {
        "accountId": 2001,
        "record_id": 10,
        "version": 1,
        "esDocument": {"anycompany": '["a"]'},
    },
    {
        "accountId": 2002,
        "esDocument": {"allJobDescs": 7, "desiredPay": {"amount": "2.5"}},
    },
    {"accountId": 2003, "version": 1.5},
    {"accountId": 2004, "version": True},
    {"accountId": 2005, "esDocument": "withheld"},
    {"accountId": 2006, "esDocument": {"anycompany": 7}},
    {"accountId": 2007, "esDocument": {"jsLastAppliedDate": "last week"}},
    {"accountId": 2008, "esDocument": {"allAttrs": {"skills": ["bare"]}}},
    {
        "accountId": 2009,
        "esDocument": {"allAttrs": {"experiences": [{"isCurrent": "true"}]}},
    },
    {"accountId": 2**63},
    {"accountId": 2010, "record_id": "first", "version": 4},
]
MALFORMED_LINES += [json.dumps(line | {"state": "PUBLIC"}) for line in MIXED_TYPE_LINES]
MALFORMED_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    "[1]",
    '[["1"]]',
    "[[1,null]]",
    "[[[1]]]",
    "[[true]]",
]
MALFORMED_RESPONSES += [
    "[[1]] x",
    "[[1]]]",
    "[[1]",
    "[[NaN]]",
    '{"vectors":[[1]]}',
    "[[1]],[[2]]",
]
MALFORMED_RESPONSES += ['[[1.0]]],"end":true}']


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def account(self):
        return self.pick([None, *[HOT_ACCOUNT] * 4, *self.random.sample(ACCOUNTS, 7)])

    def version(self):
        return self.pick([HIGHEST, *VERSIONS * 12])

    def ids(self, count):
        return [
            LOWEST,
            HIGHEST,
            *self.random.sample(range(-10 * count, 10 * count), count),
        ]

    def moment(self):
        return datetime(2025, 1, 1) + self.pick(TIME_OFFSETS) + self.pick(TIME_JITTERS)

    def some(self, factory):
        length = self.pick([None, 0, 1, 2, 2, 2, 3])
        return (
            None if length is None else [self.mostly(factory()) for _ in range(length)]
        )

    def mostly(self, value):
        return value if self.random.random() < 0.9 else None

    def texts(self, *names):
        return {name: self.pick(TEXTS) for name in names}

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=20) + [rows[5]] * 40
        return self.random.sample(rows, len(rows))

    def document(self, account_id):
        education_fields = (
            "label",
            "schoolName",
            "fieldOfStudy",
            "degree",
            "field",
            "school",
        )
        job_fields = ("title", "company", "description", "startDate", "endDate")
        month_values = [None, -3, 0, 12]
        is_current_values = [None, True, False]
        attributes = {
            "skills": self.some(
                lambda: self.texts("label")
                | {"monthsOfExperience": self.pick(month_values)}
            ),
            "educations": self.some(lambda: self.texts(*education_fields)),
            "occupations": self.some(lambda: self.texts("label")),
            "certifications": self.some(lambda: self.texts("label")),
            "experiences": self.some(
                lambda: self.texts(*job_fields)
                | {"isCurrent": self.pick(is_current_values)}
            ),
        }
        array_fields = ("allJobDescs", "allNormalizedJobTitles", "anycompany")
        full_content = {
            "summary": self.pick(SUMMARIES),
            "allAttrs": self.mostly(attributes),
            **self.texts("additionalInfo", "extra"),
            **{name: self.some(lambda: self.pick(TEXTS)) for name in array_fields},
        }
        sparse_content = self.pick([{}, {"summary": ""}, {"allAttrs": {"skills": []}}])
        return {
            "accountId": self.pick(
                [account_id, account_id, account_id, self.account()]
            ),
            "state": self.pick(STATES),
            "country": self.pick(COUNTRIES),
            "lastModified": self.pick(DATES),
            "jsLastAppliedDate": self.pick(DATES),
            **self.pick([full_content, full_content, sparse_content]),
        }

    def record(self):
        account_id = self.account()
        modified_at = datetime(2024, self.pick([1, 5, 10]), 1) + self.pick(TIME_JITTERS)
        return {
            "accountId": account_id,
            "version": self.version(),
            "state": self.pick(STATES),
            "country": self.pick(COUNTRIES),
            "lastModifiedDate": self.mostly(modified_at),
            "esDocument": self.mostly(self.document(account_id)),
        }

    def vector(self):
        valid = [self.random.gauss(0, 1) for _ in range(16)]
        invalid = [[value, *valid[1:]] for value in (None, float("nan"), float("-inf"))]
        return self.pick(
            [None, [], valid[:8], [0.0] * 16, [0.5] * 16, *invalid, *[valid] * 14]
        )

    def body(self, account_id):
        return self.document(account_id) | {"resumeVector": self.vector()}

    def result(self, result_id):
        attempt = self.random.randint(1, 4)
        return {
            "result_id": result_id,
            "run_id": self.random.randint(1, 6 if attempt > 1 else 60),
            "action_id": self.random.randint(1, 200),
            "attempt": attempt,
            "logged_at": self.moment(),
            "account_id": self.account(),
            "version": self.version(),
            "status": self.pick(STATUSES),
            "error": self.pick([None, "", ":", "no colon", " kind : why: more\nlines"]),
        }

    def call(self, call_id):
        account_ids = [self.account() for _ in range(self.pick([0, 1, 1, 1, 2, 5]))]
        vectors = [
            self.pick([None, [], [1, -2e-3], [self.random.random()]])
            for _ in account_ids
        ]
        valid_response = json.dumps(vectors, indent=self.pick([None, 1]))
        return {
            "call_id": call_id,
            "run_id": self.random.randint(1, 5),
            "called_at": self.moment(),
            "account_ids": account_ids,
            "request_bytes": self.mostly(self.random.randint(0, 10**6)),
            "latency_ms": self.mostly(self.random.randint(-5, 10**4)),
            "status": self.pick([None, 201, 429, *[200] * 9]),
            "response": self.pick([valid_response, self.pick(MALFORMED_RESPONSES)]),
        }

    def run(self, run_id):
        numbers = [
            "",
            " 1",
            "1\n",
            "-1",
            "١",
            "1" * 19,
            "0",
            "00",
            *["007", "9" * 18] * 16,
        ]
        dates = [*numbers[:10], *[None] * 30, *map(str, BOUNDS * 4)]
        return {
            "run_id": run_id,
            "started_at": self.moment(),
            "states": self.pick(
                ["PUBLIC,LIMITED", "DRAFT", "", "PUBLIC,", "all", "x, PUBLIC"]
            ),
            "countries": self.pick(
                ["all", "all,CA", "ROW", "US,ROW", "", "US,CA", "row", "DE"]
            ),
            "from_date": self.pick(dates),
            "to_date": self.pick(dates),
            "mode": self.pick(["DRY", *["default", "dry", "fragile"] * 4]),
            "index_mode": self.pick([None, "DEFAULT", "WITH_EMBEDDING", "other"]),
            "batch_size": self.pick(numbers),
            "model_batch_size": self.pick([None, self.pick(numbers)]),
        }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    export_records = [
        gen.record() | {"record_id": record_id} for record_id in range(100, 250)
    ]
    lines = [
        json.dumps(
            record, default=datetime.isoformat, ensure_ascii=gen.pick([False, True])
        )
        for record in export_records
    ]
    updates = [
        gen.record() | {"update_id": i, "received_at": gen.moment()}
        for i in gen.ids(400)
    ]
    rows_by_table = {
        "accounts": [gen.record() | {"record_id": i} for i in gen.ids(400)],
        "account_updates": gen.with_copies(updates),
        "account_dump": [
            {"line_id": line_id, "raw_line": line}
            for line_id, line in enumerate(gen.with_copies(lines + MALFORMED_LINES))
        ],
        "resume_index": [
            {"_id": key, "version": gen.version() or 0, "_source": gen.body(key)}
            for key in gen.random.sample(ACCOUNTS, 50) + list(range(1000, 1030))
        ],
        "upsert_index": [
            {
                "accountId": key,
                "version": gen.version(),
                "doc": gen.mostly(gen.body(key)),
            }
            for key in gen.random.sample(ACCOUNTS, 40) + list(range(1020, 1040))
        ],
        "write_results": gen.with_copies([gen.result(i) for i in gen.ids(500)]),
        "model_calls": gen.with_copies([gen.call(i) for i in gen.ids(300)]),
        "reindex_runs": [gen.run(run_id) for run_id in range(-120, 4)],
    }
    late_updates = [
        gen.record() | {"update_id": i, "received_at": gen.moment()}
        for i in gen.ids(300)
    ]
    edits = [
        {},
        {"state": "DRAFT"},
        {"extra": None},
        {"summary": "edited"},
        {"anycompany": [None]},
    ]
    corrections = [
        {
            "correction_id": correction_id,
            "accountId": index_row["_id"],
            "version": index_row["version"],
            "esDocument": gen.mostly(index_row["_source"] | gen.pick(edits)),
        }
        for correction_id, index_row in enumerate(
            gen.random.choices(rows_by_table["resume_index"], k=90), -20
        )
    ]
    return rows_by_table | {
        "late_updates": gen.with_copies(late_updates),
        "account_corrections": corrections,
    }


def write_tables(
    output_dir: Path, template_dir: Path, rows_by_table: dict[str, list[dict]]
) -> None:
    """Write tables using the schemas in `template_dir`. Tables with no rows provided are empty."""
    for name in TABLES:
        template = pq.read_table(template_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(rows_by_table.get(name, []), template.schema)
        pq.write_table(
            template if name == "source_schemas" else table,
            output_dir / f"{name}.parquet",
        )

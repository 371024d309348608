"""Generate small source tables with edge cases: blanks, whitespace padding, duplicates, ties, cycles and key skew.

All people, applications and malformed documents are synthetic. Values are drawn from short lists to force key
collisions and timestamp ties, and they cover both sides of every policy threshold.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from accessgov.policy import GAP_TYPES, INVENTORY_SOURCE, LOG_SOURCE
from accessgov.sources.schemas import APP_FIELDS, CONNECTION_COLUMNS

TODAY = datetime(2026, 3, 9)
EMAILS = [f"p{number}@corp.example" for number in range(30)]
PRODUCT_IDS = [f"IAM00{number}" for number in range(1, 9)]
DEPARTMENTS = [
    "Finance",
    "Finance",
    "finance",
    " Finance\t",
    "R&D / 100%: É",
    "UNKNOWN",
    "..",
    "<b>Ops</b>",
]
APP_NAMES = [
    "Payroll Hub",
    "payroll-hub",
    "Payroll Hub 2",
    "Payroll Hub 3",
    "Payroll Hub 33",
    "Payrol Hub",
    "Paxroll Hub",
    "Paryoll Hub",
    'Say "hi", \\ there',
    "two\nlines here",
    "cr\r\nlf and\rcr",
    " padded name ",
    "#hash first",
    "Short",
    "試験 \U0001f600 gateway one",
    "～ gateway one",
]
EDGE_CASE_DATES = [
    "2025-3-7",
    " 2026-01-01",
    "2026-01-01\n",
    "2025-02-30",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2026-01-01T00",
    "03/04/2025",
    "12/31/2025",
    "31/02/2025",
    "2025/03/04",
    "04.03.2025",
    "04-mAR-2025",
    "\xa020250304",
    "2025",
    "soon",
]


class _RandomDataGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def cell(self, *values: str) -> str | None:
        """Pick a random value, occasionally changing its case, padding it or replacing it with a null-like value."""
        value = self.one(*values)
        if self.random() < 0.8:
            return value
        return self.one(
            None,
            "",
            "N/A",
            "nan",
            " ",
            value.lower(),
            value.upper(),
            f" {value}\xa0",
            f"{value} ",
        )

    def app_id(self) -> str | None:
        return self.cell("A0", f"A{self.randrange(70)}", f"A{self.randrange(70)}")

    def connection_id(self) -> str | None:
        return self.cell("C0", f"C{self.randrange(12)}", f"C{self.randrange(200)}")

    def date_text(self) -> str | None:
        age_days = self.one(-3, 0, 20, 45, 46, 89, 90, 91, 153, 160, 174, 180, 181, 400)
        return self.cell(
            f"{TODAY - timedelta(age_days):%Y-%m-%d}"
            if self.random() < 0.8
            else self.choice(EDGE_CASE_DATES)
        )

    def instant(self, *day_offsets: int) -> datetime:
        minutes = self.one(0, 0, 30, 60, 91, 135, 1439)
        return TODAY + timedelta(
            days=self.one(*day_offsets),
            minutes=minutes,
            microseconds=self.one(0, 0, 0, 1),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12,
            len(rows) + len(rows) // 8 + 12,
        )


def _make_app(rng: _RandomDataGenerator) -> dict:
    return {
        "app_id": rng.cell(f"A{rng.randrange(75)}"),
        "app_name": rng.cell(*APP_NAMES),
        "owner": rng.cell(EMAILS[0], rng.choice(EMAILS), rng.choice(EMAILS), "UNKNOWN"),
        "department": rng.cell(*DEPARTMENTS),
        "sub_department": rng.cell("Core", "UNKNOWN", "null"),
        "environment": rng.cell("Production", "Production", "Development", "Sandbox"),
        "data_sensitivity": rng.cell("HIGH", "HIGH", "MEDIUM", "LOW", "LOW", "unknown"),
        "business_critical": rng.cell("Yes", "Yes", "No"),
        "region": rng.cell("North", "NA"),
        "last_updated": rng.date_text(),
    }


def _make_connection(rng: _RandomDataGenerator) -> dict:
    return {
        "connection_id": rng.connection_id(),
        "app_id": rng.app_id(),
        "iam_product_id": rng.one(
            None, "iam001", "N/A", "IAM099", *PRODUCT_IDS[:7] * 5
        ),
        "connection_status": rng.cell(
            "Active",
            "Active",
            "Active",
            "PENDING",
            "PENDING",
            "Undocumented",
            "Deleted",
        ),
        "last_reviewed": rng.date_text(),
        "reviewed_by": rng.cell(
            rng.choice(EMAILS),
            f"temp{rng.randrange(300)}@corp.example",
            "UNKNOWN",
            "null",
        ),
        "notes": rng.cell("null", 'a, "b"\nc'),
    }


def _make_product(rng: _RandomDataGenerator, product_id: str | None) -> dict:
    def make_nullable_array(*values):
        return (
            rng.choices([*values, None], k=rng.randrange(4))
            if rng.random() < 0.85
            else None
        )

    return {
        "product_id": product_id,
        "product_name": rng.one('Gate "é"', "Keep, 2", "", "N/A", None),
        "type": rng.one("Broker", "Vault", None),
        "coverage": make_nullable_array("login", "audit", "keys", "Keys", ""),
        "supported_environments": make_nullable_array("Production", "Development"),
        "required_for_sensitivity": make_nullable_array(
            "HIGH", "MEDIUM", "LOW", "UNKNOWN"
        ),
        "review_cycle_days": rng.one(45, 90, 365, None),
    }


def _make_draft(rng: _RandomDataGenerator) -> str:
    entries = [
        _make_product(rng, rng.one(None, "IAM099", *PRODUCT_IDS))
        for _ in range(rng.randrange(1, 7))
    ]
    entries[0] |= {
        "review_cycle_days": rng.one("monthly", "90", 9.5, {"days": 1}),
        "extra": {"product_id": "X"},
    }
    return json.dumps(
        {
            "iam_products": [
                dict(rng.sample(list(entry.items()), len(entry))) for entry in entries
            ]
        },
        indent=1,
    )


def _make_sheet(rng: _RandomDataGenerator) -> str:
    header = rng.sample([*CONNECTION_COLUMNS, "remark"], rng.one(8, 8, 7))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.one("\n", "\r\n"),
        quoting=rng.one(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
    )
    writer.writerow(header)
    for _ in range(rng.randrange(12)):
        cells = list(map(_make_connection(rng).get, header))
        writer.writerow(
            rng.one(cells, cells, cells, cells, cells[1:], [*cells, "x"], [])
        )
    return rng.one("", "\ufeff") + buffer.getvalue()


def _make_feed_metadata(
    rng: _RandomDataGenerator, update_id: int, *sources: str
) -> dict:
    changed_at = rng.instant(0, 1, 7, 8, 14, 21, 27)
    lag = timedelta(seconds=rng.one(0, 0.5, -0.5, 3600, 86400 * 9))
    return {
        "update_id": update_id,
        "source_system": rng.one(*sources),
        "changed_at": changed_at,
        "arrived_at": changed_at + lag,
    }


def _make_app_update(rng: _RandomDataGenerator, update_id: int) -> dict:
    return _make_app(rng) | _make_feed_metadata(
        rng, update_id, INVENTORY_SOURCE, INVENTORY_SOURCE, LOG_SOURCE, "discovery_scan"
    )


def _make_connection_update(rng: _RandomDataGenerator, update_id: int) -> dict:
    metadata = _make_feed_metadata(
        rng, update_id, LOG_SOURCE, LOG_SOURCE, LOG_SOURCE, "discovery_scan"
    )
    return (
        _make_connection(rng)
        | metadata
        | {"change_type": rng.one(*["UPSERT"] * 8, "DELETE", "upsert")}
    )


def _make_review(rng: _RandomDataGenerator, review_id: int) -> dict:
    completed_at = rng.instant(-800, -700, -400, -190, -189, -99, -98, -54, -9, -8, -1)
    return _make_connection(rng) | {
        "review_id": review_id,
        "reviewer": rng.cell(*EMAILS[:3]),
        "completed_at": completed_at,
        "recorded_at": rng.one(
            None,
            *(completed_at + timedelta(hours=hours) for hours in (-2, 1.5, 24, 24.001)),
        ),
        "accounts": rng.one(None, 0, 7, 2**31 - 1),
        "dormant_accounts": rng.one(None, 0, 3, -1),
        "outcome": rng.one("APPROVED", "APPROVED", "REVOKED", "CHANGED", None),
    }


def _make_ticket(
    rng: _RandomDataGenerator, ticket_id: int, connection_log: list[dict]
) -> dict:
    opened_at = rng.instant(-400, -366, -365, -190, -99, -30, -9, -8, -7, -2, -1, 2)
    event_times = [
        opened_at + timedelta(hours=hours)
        for hours in (-1, 0, 0.5, 24, 25, 72, 96, 168, 900)
    ]
    connection = rng.choice(connection_log)
    gap_type = rng.one("STALE_REVIEW", "STALE_REVIEW", "OTHER", *GAP_TYPES)
    subject_by_gap_type = {
        "MISSING_CONNECTION": rng.choice(PRODUCT_IDS),
        "UNKNOWN_OWNER": None,
    }
    return {
        "ticket_id": ticket_id,
        "gap_type": gap_type,
        "risk_range": rng.one("HIGH", "HIGH", "MEDIUM", "LOW", None),
        "app_id": connection["app_id"],
        "subject": subject_by_gap_type.get(gap_type, connection["connection_id"]),
        "assignee": rng.cell(EMAILS[0], rng.choice(EMAILS)),
        "opened_at": opened_at,
        "acknowledged_at": rng.one(None, rng.choice(event_times)),
        "closed_at": rng.one(None, rng.choice(event_times), rng.choice(event_times)),
    }


def _make_person(rng: _RandomDataGenerator, index: int) -> dict:
    # The hierarchy has a long chain of former employees, a 3-cycle with a tail, a self-loop and dangling references.
    managers = {n: n + 1 for n in range(11)} | {12: 13, 13: 14, 14: 12, 15: 12, 16: 16}
    if index in managers:
        manager = EMAILS[managers[index]]
        left_on = TODAY.date()
    else:
        manager = rng.one(None, "gone", rng.choice(EMAILS))
        left_on = rng.one(None, date(2026, 3, 10))
    return {
        "email": EMAILS[index],
        "department": rng.one(None, *DEPARTMENTS),
        "job_role": rng.one("staff", "department_head", None),
        "manager_email": manager,
        "left_on": date(2020, 1, 1) if index > 25 else left_on,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    connection_log = rng.with_copies([_make_connection(rng) for _ in range(400)])
    malformed_drafts = [
        None,
        "",
        '{"iam_products": []}',
        '{"iam_products": {}}',
        _make_draft(rng)[:-9],
        _make_draft(rng) + "}",
    ]
    source_by_field = dict.fromkeys(APP_FIELDS[:-1], INVENTORY_SOURCE) | dict.fromkeys(
        CONNECTION_COLUMNS[3:], LOG_SOURCE
    )
    return {
        "app_inventory": rng.with_copies(
            [_make_app(rng) | {"app_id": "A0"} for _ in range(3)]
            + [_make_app(rng) for _ in range(110)]
        ),
        "connection_log": connection_log,
        "iam_products": [_make_product(rng, product_id) for product_id in PRODUCT_IDS],
        "remediation_rules": [
            {
                "gap_type": gap_type,
                "risk_range": risk,
                "deadline_days": rng.one(0, 1, 3, 7),
                "priority": rng.one("CRITICAL", "CRITICAL", "HIGH", "LOW", "SOMEDAY"),
                "owner": rng.one(
                    "application_owner",
                    "application_owner",
                    "department_head",
                    "iam_team",
                    "vendor",
                ),
                "action": rng.one('Fix it, "now".', "It's 100% due: \\ yes", "no"),
            }
            for gap_type in GAP_TYPES
            for risk in rng.one(
                ("HIGH", "MEDIUM", "LOW"), ("HIGH", "MEDIUM"), ("HIGH",)
            )
        ],
        "field_rules": [
            {
                "field_name": name,
                "authoritative_source": rng.one(*[source] * 5, "discovery_scan"),
                "rule_type": "FALLBACK",
                "fallback_source": rng.one(None, "connection_log"),
                "update_mode": "MANUAL" if name == "app_name" else "SCHEDULED",
                "schedule_days": None if name == "owner" else rng.one(90, 180),
                "conflict_resolution": rng.one(
                    "use_most_recent", "use_most_recent", "flag_for_review", None
                ),
                "escalation": rng.one("iam_team", None),
                "sla_days": rng.one(None, 5),
            }
            for name, source in source_by_field.items()
        ],
        "registry_drafts": [
            {"draft_id": draft_id, "submitted_at": TODAY, "body": body}
            for draft_id, body in enumerate(
                [*(_make_draft(rng) for _ in range(8)), *malformed_drafts]
            )
        ],
        "review_sheets": [
            {"sheet_id": sheet_id, "uploaded_at": rng.instant(0, 1), "body": body}
            for sheet_id, body in enumerate(
                [None, "", "\r\n\n", *(_make_sheet(rng) for _ in range(40))]
            )
        ],
        "app_updates": rng.with_copies(
            [_make_app_update(rng, update_id) for update_id in range(200)]
        ),
        "connection_updates": rng.with_copies(
            [_make_connection_update(rng, update_id) for update_id in range(400)]
        ),
        "access_reviews": rng.with_copies(
            [_make_review(rng, review_id) for review_id in range(400)]
        ),
        "remediation_tickets": [
            _make_ticket(rng, ticket_id, connection_log) for ticket_id in range(400)
        ],
        "staff_directory": [_make_person(rng, index) for index in range(len(EMAILS))],
    }

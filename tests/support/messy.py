"""Generate small source tables dense in edge cases: ties, nulls, malformed text and boundary timestamps.

All IDs, names and malformed strings are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support.rows import account, at, change, delivery, organization, user

ORG_IDS = ["a", "A", "b", "c", "d", "e", "f", "g", "é", "𝒜", "ｚ"]
EDGE_CASE_SENDERS = [
    None,
    "",
    "org-",
    "org-org-a",
    "org-gone",
    "ORG-a",
    " u1",
    "U2",
    "nobody",
]
ANONYMOUS_IDS = [f"anon-{i}" for i in range(25)]
FUNNEL_EVENTS = [
    "issue:viewed",
    "ai_reply:suggested",
    "ai_reply:accepted",
    "issue:resolved",
]
COMMON_EVENTS = [
    *FUNNEL_EVENTS,
    *[
        "issue:opened",
        "issue:replied",
        "issue:reopened",
        "sla:breached",
        "frontend:view",
    ],
    *["knowledge_base:read", "identity:linked", "ai_a:b:suggested", "ai_a:b:accepted"],
]
EDGE_CASE_EVENTS = [
    None,
    "",
    "ai",
    "ai\n",
    "email:sent",
    "issue:ai_x",
    "knowledge-base:x",
    "𝒜",
    "ｚ",
]
AI_EVENTS = [f"ai_{i}:suggested" for i in range(13)]
EDGE_CASE_PROPERTIES = [
    None,
    "",
    "{}",
    " { } ",
    "[]",
    "7",
    '{"model":"sm',
    '{"a":1} x',
    "{'a':1}",
]
ARR_VALUES = [None, -5.0, 0.0, 9e4, 9e4, 15e4, 150_000.01, 25e4, 250_000.01, 4e5]

ONE_MICROSECOND = timedelta(microseconds=1)
EVENT_GAPS = [timedelta(minutes=n) for n in (0, 0, 5, 5, 10, 10, 20, 30)]
EVENT_GAPS += [
    ONE_MICROSECOND,
    timedelta(minutes=10) + ONE_MICROSECOND,
    timedelta(minutes=30) + ONE_MICROSECOND,
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=11, minutes=55),
    timedelta(hours=23, minutes=50),
]
# Cover window boundary dates, their adjacent dates, and all of June.
BOUNDARY_DAYS = [
    "01-31",
    "02-01",
    "02-02",
    "02-03",
    "03-01",
    "03-02",
    "03-31",
    "04-01",
    "04-08",
]
BOUNDARY_DAYS += [
    "04-30",
    "05-01",
    "05-03",
    "05-10",
    "05-17",
    "05-18",
    "05-24",
    "05-30",
    "05-31",
]
DAYS = [
    at(f"2025-{day}")
    for day in [*BOUNDARY_DAYS, *(f"06-{n:02}" for n in range(1, 31)), "07-01"]
]
CLOCK_SKEW_TIMESTAMPS = [
    at("1969-12-31"),
    at("2024-06-29"),
    at("2024-06-30"),
    at("2026-01-01"),
]
INGESTION_DELAYS = [timedelta(hours=n) for n in (-1, 0, 1, 1, 1, 24, 25, 400)]


def generate_messy_tables(seed: int, bursts: int = 700) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    users = [_random_user(rng, f"u{i}") for i in range(24)] + [user("org-b", "a")]
    events = _random_deliveries(rng, [row["id"] for row in users], bursts)
    return {
        "product_events": events,
        "product_users": users,
        "product_orgs": [
            _random_organization(rng, org_id) for org_id in [*ORG_IDS[:-1], "idle"]
        ],
        "crm_accounts": [
            _random_account(rng, f"{rng.choice('kK')}{i}") for i in range(20)
        ],
        "user_updates": _random_change_log(
            rng, lambda: _random_user(rng, rng.choice([*users, {"id": "nobody"}])["id"])
        ),
        "account_updates": _random_change_log(
            rng, lambda: _random_account(rng, f"k{rng.randrange(24)}")
        ),
        "event_feed_lines": _random_feed_lines(rng, events),
        "support_surveys": [
            _random_survey_response(rng, response_id) for response_id in range(150)
        ]
        * 2,
        "account_terms": [_random_contract_term(rng, term_id) for term_id in range(60)],
    }


def _random_survey_response(rng: random.Random, response_id: int) -> dict:
    timestamps = [
        None,
        "2025-03-31 23:59",
        "2025-04-01",
        "2025-06-30 23:59",
        "2025-07-01",
    ]
    return {
        "response_id": response_id,
        "organization_id": rng.choice([*ORG_IDS[:6], None, " a ", "gone"]),
        "responded_at": at(rng.choice(timestamps)),
        "score": rng.choice([None, 0, 1, 3, 4, 5, 6]),
    }


def _random_contract_term(rng: random.Random, term_id: int) -> dict:
    days_to_renewal = rng.choice([None, -40, -1, 0, 30, 31, 90, 91])
    return {
        "term_id": term_id,
        "account_id": rng.choice(
            [None, *(f"{prefix}{n}" for prefix in "kK" for n in range(20))]
        ),
        "renews_at": (
            None
            if days_to_renewal is None
            else at("2025-06-30") + timedelta(days=days_to_renewal)
        ),
        "is_cancelled": rng.choice([None, False, False, True]),
    }


def _random_user(rng: random.Random, user_id: str) -> dict:
    return user(
        user_id,
        rng.choice([*ORG_IDS, "a", "a", "a", None, "", "gone"]),
        name=rng.choice([None, "", "  ", "Name"]),
        is_deactivated=rng.choice([None, False, True]),
    )


def _random_organization(rng: random.Random, org_id: str) -> dict:
    creation_times = [
        None,
        "2024-02-29",
        "2024-05-31",
        "2024-06-30",
        "2025-02-01",
        "2025-05-30 23:59",
    ]
    return organization(
        org_id,
        name=rng.choice([None, "Org", " Org "]),
        domain=rng.choice(
            [None, "", " ", "x.example", " X.example", "y.example", "one"]
        ),
        created_at=at(rng.choice([*creation_times, "2025-07-01"])),
    )


def _random_account(rng: random.Random, account_id: str) -> dict:
    return account(
        account_id,
        rng.choice([*ORG_IDS, "idle", None, "", "gone"]),
        rng.choice(ARR_VALUES),
        name=rng.choice([None, "", "One", " one ", *(f"Firm {n}" for n in range(20))]),
        industry=rng.choice([None, None, None, "Retail"]),
        segment__c=rng.choice([None, "Unknown", "SMB", "SMB", "smb"]),
        annualrevenue=rng.choice([None, 1e5, 1e9]),
    )


def _random_change_log(rng: random.Random, row_factory) -> list[dict]:
    changes = [
        change(
            change_id,
            row_factory(),
            rng.choice(DAYS[25:31]) + rng.choice(TIMES_OF_DAY),
            rng.random() < 0.2,
        )
        for change_id in rng.sample(range(1000), 30)
    ]
    return changes + rng.sample(changes, 4)


def _random_properties(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_PROPERTIES)
    values = {
        "model": rng.choice(["small", "small", "", 7, None]),
        "latency_ms": rng.choice(
            [0, 5, 5, rng.randrange(999), -1, 2.5, "12", None, True]
        ),
        "previous_id": rng.choice([*ANONYMOUS_IDS, "u1", "", "org-a", 3]),
        "issue_no": rng.choice([1, 2, 3, "1"]),
        "Tags": rng.choice([[], {"model": "inner"}]),
    }
    return json.dumps(dict(rng.sample(sorted(values.items()), 3)))


def _random_deliveries(
    rng: random.Random, user_ids: list[str], bursts: int
) -> list[dict]:
    system_senders = [f"org-{org_id}" for org_id in ORG_IDS[:4]]
    senders = [
        *user_ids,
        *user_ids,
        *user_ids[:3] * 12,
        *system_senders,
        *EDGE_CASE_SENDERS,
        *ANONYMOUS_IDS[:5],
    ]
    event_names = [*COMMON_EVENTS * 3, *EDGE_CASE_EVENTS, *AI_EVENTS]
    rows = []
    for _ in range(bursts):
        sender = rng.choice(senders)
        current_time = rng.choice(DAYS * 3 + CLOCK_SKEW_TIMESTAMPS) + rng.choice(
            TIMES_OF_DAY
        )
        candidate_names = AI_EVENTS if sender == user_ids[0] else event_names
        for event_name in (
            FUNNEL_EVENTS
            if rng.random() < 0.2
            else rng.choices(candidate_names, k=rng.randint(1, 9))
        ):
            current_time += rng.choice(EVENT_GAPS)
            event_time = None if rng.random() < 0.02 else current_time
            extracted_at = max(current_time, DAYS[1]) + rng.choice(INGESTION_DELAYS)
            is_flagged = rng.random() < 0.05
            uuid = f"{rng.getrandbits(40):x}"
            rows.append(
                delivery(
                    uuid,
                    event_name,
                    sender,
                    event_time,
                    extracted_at,
                    is_flagged,
                    _random_properties(rng),
                )
            )
    for original in rng.choices(rows[: len(rows) // 5], k=len(rows) // 4):
        rows.append(_random_redelivery(rng, original, rng.choice(rows)))
    rng.shuffle(rows)
    return rows


def _random_redelivery(rng: random.Random, original: dict, other: dict) -> dict:
    """Duplicate an event, with up to two payload fields set to null or taken from ``other``."""
    fields = ["event", "distinct_id", "timestamp", "properties", "_airbyte_meta"]
    changed_fields = rng.sample(fields, rng.randrange(3))
    overrides = {name: rng.choice([other[name], None]) for name in changed_fields}
    extracted_at = rng.choice([original, other])["_airbyte_extracted_at"]
    return original | overrides | {"_airbyte_extracted_at": extracted_at}


def _random_feed_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    lines = [
        "",
        "  ",
        "[]",
        "null",
        "{}",
        '{"uuid":""}',
        '{"uuid":"x"}',
        '{"uuid":"x","ev',
    ]
    for i, event in enumerate(rng.sample(events, 60)):
        row = _random_redelivery(rng, event, rng.choice(events))
        row["uuid"] = rng.choice([row["uuid"], f"new-{i % 20}"])
        row["team_id"] = rng.choice([None, 7, "7"])
        row["_airbyte_meta"] = rng.choice(
            [None, {}, {"changes": []}, {"changes": ["x"]}]
        )
        utc_offset = rng.choice(["Z"] * 6 + ["+05:30", "-07:00", ""])
        lines.append(
            json.dumps(
                row,
                default=lambda ts, utc_offset=utc_offset: ts.isoformat() + utc_offset,
            )
        )
    return [
        {"line_id": line_id, "file_name": f"part-{line_id % 3}.jsonl", "line": line}
        for line_id, line in enumerate(lines + lines[-4:])
    ]

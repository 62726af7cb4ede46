"""Generate a small customer dataset dominated by edge cases.

Dates fall on window boundaries, scores on band boundaries, and amounts on rounding ties and type
limits. The data includes duplicate rows, orphaned foreign keys, and a hot key: one customer
accounts for a third of the activity.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from keepbook.drivers import DRIVER_FEATURES
from keepbook.functions.dates import month_ends
from keepbook.settings import REPORTING_DATE, SNAPSHOT_DATES
from tests import rows

# Synthetic strings that tend to break CSV handling and string comparisons.
EDGE_CASE_TEXT = (
    "",
    " ",
    " padded ",
    "comma, inside",
    'a "quoted" word',
    '"',
    '""',
    "back\\slash\\",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nbreaks",
    "#hash",
    "null",
    "tab\there",
    "CAFÉ Noir",
    "cafe\u0301 apart",
    "Labs of Lyon Ltd",
    "Labs\nLtd",
    "株式会社 🙂",
    "long " * 2000,
)
EDGE_CASE_AMOUNTS = (
    "0",
    "-250.50",
    "0.50",
    "12.50",
    "100.25",
    "4999.99",
    "80000",
    "2500000",
    "9999999999.99",
)
EDGE_CASE_SCORES = (
    "0",
    "0.0001",
    "0.05",
    "0.0501",
    "0.1499",
    "0.15",
    "0.2",
    "0.35",
    "0.3501",
    "0.9995",
    "1",
)
BOUNDARY_DAY_OFFSETS = (-91, -90, -1, 0, 1, 30, 31, 89, 90, 91, 92, 179, 180, 364, 365)
HOT_CUSTOMER_ID = 1


def make_edge_case_tables(
    seed: int = 1, num_accounts: int = 160
) -> dict[str, list[dict]]:
    """Generate source rows keyed by table name, excluding change records."""
    chance = Random(seed)
    ids = [HOT_CUSTOMER_ID, 0, -7, 2**40, *range(10, 6 + num_accounts)]
    return {
        "price_plans": [
            rows.plan(1),
            rows.plan(2, features_available=0),
            rows.plan(3, tier="Basic", plan_name="Small, yearly"),
            rows.plan(4, tier="basic", features_available=-3),
        ],
        "customers": [
            _generate_customer(chance, n) for n in ids if chance.random() < 0.9
        ],
        "subscriptions": [
            _generate_subscription(chance, n) for n in ids if chance.random() < 0.9
        ],
        "usage_monthly": _with_duplicates(
            chance, [row for n in ids for row in _generate_usage_rows(chance, n)]
        ),
        "support_tickets": _generate_activity_rows(
            chance, _generate_ticket, ids, 6 * num_accounts
        ),
        "invoices": _generate_activity_rows(
            chance, _generate_invoice, ids, 5 * num_accounts
        ),
        "offer_requests": _generate_activity_rows(
            chance, _generate_request, [*ids, None], 2 * num_accounts
        ),
        "churn_events": [
            rows.churn_event(
                n,
                _random_boundary_date(chance),
                chance.choice([None, "", "Price", "price"]),
            )
            for n in ids
            if chance.random() < 0.5
        ],
        "model_scores": [
            _score(chance, n, day)
            for day in month_ends(REPORTING_DATE, 10)
            for n in ids
            if chance.random() < 0.85
        ],
        "retention_offers": [
            rows.offer(
                n, chance.choice(ids), day, chance.choice([None, "0.05", "0.3", "-0.1"])
            )
            for n, day in enumerate(
                [*SNAPSHOT_DATES[:2], date(2026, 3, 31)] * (num_accounts // 2)
            )
        ],
    }


def _random_boundary_date(chance: Random) -> date:
    return chance.choice(SNAPSHOT_DATES) - timedelta(
        days=chance.choice(BOUNDARY_DAY_OFFSETS)
    )


def _with_duplicates(chance: Random, records: list[dict]) -> list[dict]:
    result = records + chance.choices(records, k=len(records) // 5) + records[:1] * 50
    chance.shuffle(result)
    return result


def _generate_activity_rows(
    chance: Random, make_row, ids: list, count: int
) -> list[dict]:
    skewed_ids = [
        HOT_CUSTOMER_ID if n % 3 == 0 else chance.choice(ids) for n in range(count)
    ]
    return _with_duplicates(
        chance,
        [make_row(chance, n, customer_id) for n, customer_id in enumerate(skewed_ids)],
    )


def _generate_customer(chance: Random, customer_id: int) -> dict:
    return rows.customer(
        customer_id,
        company_name=chance.choice(EDGE_CASE_TEXT),
        signup_date=_random_boundary_date(chance),
        segment=chance.choice(
            ["SMB", "SMB", "Mid-Market", "Enterprise", "smb", "", "É\n"]
        ),
        industry=chance.choice([None, *EDGE_CASE_TEXT]),
        state=chance.choice([None, "", "North", "north"]),
    )


def _generate_subscription(chance: Random, customer_id: int) -> dict:
    return rows.subscription(
        customer_id,
        plan_id=chance.randint(1, 5),
        start_date=_random_boundary_date(chance)
        - timedelta(days=chance.choice([0, 365, 365])),
        end_date=chance.choice([None, _random_boundary_date(chance)]),
        status=chance.choice(["Active", "Active", "Churned", "churned", ""]),
        mrr=Decimal(chance.choice(EDGE_CASE_AMOUNTS)),
        discount_pct=Decimal(
            chance.choice(["0", "0", "10", "12.25", "-5.05", "999.99"])
        ),
        billing_cycle=chance.choice(["Monthly", "Annual", "Annual", "Weekly"]),
        seats_licensed=chance.choice([-1, 0, 1, 7, 50, 2**31 - 1]),
    )


def _generate_usage_rows(chance: Random, customer_id: int) -> list[dict]:
    months = [day.replace(day=1) for day in month_ends(date(2026, 8, 31), 30)]
    return [
        rows.usage(
            customer_id,
            month,
            logins=chance.choice([-4, 0, 0, 1, 8, 200, 2**31 - 1]),
            active_days=chance.choice([-1, 0, 15, 31, 2**15 - 1]),
            seats_active=chance.choice([-2, 0, 3, 60]),
            features_used=chance.choice([-1, 0, 4, 12]),
            api_calls=chance.choice([0, 17, 2**40]),
            loaded_on=month + timedelta(days=chance.choice([29, 30, 150])),
        )
        for month in chance.sample(
            [date(2015, 1, 1), *months], chance.choice([0, 1, 3, 4, 15, 28])
        )
    ]


def _generate_ticket(chance: Random, ticket_id: int, customer_id: int) -> dict:
    return rows.ticket(
        ticket_id,
        customer_id,
        _random_boundary_date(chance),
        category=chance.choice([None, *EDGE_CASE_TEXT[:-1]]),
        severity=chance.choice([None, "Low", "High", "Critical", "high", "High "]),
        resolution_hours=chance.choice(
            [None, Decimal("-1.5"), Decimal(0), Decimal("9999999.9")]
        ),
        csat_score=chance.choice([None, 0, 1, 5, 10]),
        is_escalated=chance.choice([0, 1, 2]),
        loaded_on=_random_boundary_date(chance),
    )


def _generate_invoice(chance: Random, invoice_id: int, customer_id: int) -> dict:
    return rows.invoice(
        invoice_id,
        customer_id,
        _random_boundary_date(chance),
        amount=Decimal(chance.choice(EDGE_CASE_AMOUNTS)),
        days_late=chance.choice([-3, 0, 1, 45, 2**31 - 1]),
        status=chance.choice(["Paid", "Paid Late", "Failed", "failed", ""]),
        loaded_on=_random_boundary_date(chance),
    )


def _generate_request(chance: Random, request_id: int, customer_id: int | None) -> dict:
    seconds = chance.choice([0, 1799, 3599.999, 3600, 86_400])
    return rows.request(
        request_id,
        customer_id,
        requested_at=datetime(2026, 7, 1, tzinfo=UTC) + timedelta(seconds=seconds),
        discount_pct=chance.choice(
            [None, -0.01, 0.0, 0.05, 0.125, 0.6, 0.61, float("inf")]
        ),
        horizon_months=chance.choice([None, 0, 1, 12, 24, 36, 37]),
    )


def _score(chance: Random, customer_id: int, scored_at: date) -> dict:
    churn_score = chance.choice(
        [*EDGE_CASE_SCORES, f"{chance.random():.4f}", f"{chance.random():.4f}"]
    )
    lower_scores = [
        max(Decimal(churn_score) - Decimal(delta), 0)
        for delta in ("0.004", "0.0045", "0.0055")
    ]
    driver_scores = [
        (
            chance.choice([*DRIVER_FEATURES, "Discount_Pct", None]),
            chance.choice([None, *EDGE_CASE_SCORES, *map(str, lower_scores)]),
        )
        for _ in range(chance.choice([0, 1, 5, 20]))
    ]
    return rows.score(
        customer_id,
        churn_score,
        scored_at,
        driver_scores if chance.random() < 0.9 else None,
    )

"""Source row factories with defaults, so tests only need to specify the relevant fields."""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepbook.settings import REPORTING_DATE
from keepbook.sources.schemas import TABLE_SPECS


def plan(plan_id: int = 1, **changes) -> dict:
    return {
        "plan_id": plan_id,
        "plan_name": "Standard",
        "tier": "Team",
        "base_price_per_seat": Decimal(100),
        "features_available": 10,
    } | changes


def customer(customer_id: int = 1, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "company_name": f"Company {customer_id}",
        "signup_date": date(2024, 1, 1),
        "segment": "SMB",
        "industry": "Retail",
        "acquisition_channel": "Referral",
        "city": "Springfield",
        "state": "North",
    } | changes


def subscription(customer_id: int = 1, **changes) -> dict:
    return {
        "subscription_id": customer_id + 1000,
        "customer_id": customer_id,
        "plan_id": 1,
        "start_date": date(2024, 1, 1),
        "end_date": None,
        "status": "Active",
        "mrr": Decimal(1000),
        "discount_pct": Decimal(0),
        "billing_cycle": "Monthly",
        "seats_licensed": 10,
    } | changes


def usage(customer_id: int, month_start: date, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "month_start": month_start,
        "logins": 100,
        "active_days": 11,
        "seats_active": 5,
        "features_used": 4,
        "features_available": 10,
        "api_calls": 1000,
        "loaded_on": month_start,
    } | changes


def ticket(ticket_id: int, customer_id: int, created_at: date, **changes) -> dict:
    return {
        "ticket_id": ticket_id,
        "customer_id": customer_id,
        "created_at": created_at,
        "category": "Billing",
        "severity": "Low",
        "resolution_hours": Decimal(2),
        "csat_score": 3,
        "is_escalated": 0,
        "loaded_on": created_at,
    } | changes


def invoice(invoice_id: int, customer_id: int, invoice_date: date, **changes) -> dict:
    return {
        "invoice_id": invoice_id,
        "customer_id": customer_id,
        "invoice_date": invoice_date,
        "amount": Decimal(1000),
        "days_late": 0,
        "status": "Paid",
        "loaded_on": invoice_date,
    } | changes


def churn_event(
    customer_id: int, churn_date: date, churn_reason: str | None = None
) -> dict:
    return {
        "customer_id": customer_id,
        "churn_date": churn_date,
        "churn_reason": churn_reason,
    }


def score(
    customer_id: int,
    churn_score: str,
    scored_at: date = REPORTING_DATE,
    driver_scores: Sequence[tuple] | None = None,
) -> dict:
    entries = [
        {"feature": name, "score": value and Decimal(value)}
        for name, value in driver_scores or []
    ]
    return {
        "customer_id": customer_id,
        "scored_at": scored_at,
        "churn_score": Decimal(churn_score),
        "driver_scores": None if driver_scores is None else entries,
    }


def request(request_id: int, customer_id: int | None, **changes) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 7, 1, 9, 30, tzinfo=UTC),
        "customer_id": customer_id,
        "discount_pct": 0.1,
        "horizon_months": 12,
    } | changes


def offer(
    offer_id: int, customer_id: int, offered_on: date, rate: str | None, **changes
) -> dict:
    return {
        "offer_id": offer_id,
        "customer_id": customer_id,
        "offered_on": offered_on,
        "is_holdout": rate is None,
        "discount_rate": rate and Decimal(rate),
    } | changes


def record(
    record_id: int, target_table: str, record_text: str | None, day: int = 6
) -> dict:
    return {
        "record_id": record_id,
        "delivered_on": date(2026, 7, day),
        "target_table": target_table,
        "record_text": record_text,
    }


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLE_SPECS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def append_rows(folder: Path | str, name: str, rows: Sequence[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SPECS[name].ddl))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid.uuid4()}.parquet"
    )


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a source table as a list of dicts without using Spark."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()

"""Schemas and constraints for the source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition: name, Spark type, nullability and allowed values."""

    name: str
    type: str
    nullable: bool = False
    allowed: tuple = ()


@dataclass(frozen=True)
class TableSpec:
    """A table definition: columns in file order, primary key and foreign keys.

    ``dated_by`` names the event date column.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    references: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    def as_delivered(self) -> "TableSpec":
        """Return the spec for change records, omitting ``loaded_on``, which the warehouse adds."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name != "loaded_on")
        )


PRICE_PLANS = TableSpec(
    "price_plans",
    key=("plan_id",),
    fields=(
        Field("plan_id", "bigint"),
        Field("plan_name", "string"),
        Field("tier", "string"),
        Field("base_price_per_seat", "decimal(10,2)"),
        Field("features_available", "smallint"),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", "bigint"),
        Field("company_name", "string"),
        Field("signup_date", "date"),
        Field("segment", "string"),
        Field("industry", "string", nullable=True),
        Field("acquisition_channel", "string", nullable=True),
        Field("city", "string", nullable=True),
        Field("state", "string", nullable=True),
    ),
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    key=("subscription_id",),
    fields=(
        Field("subscription_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("plan_id", "bigint"),
        Field("start_date", "date"),
        Field("end_date", "date", nullable=True),
        Field("status", "string", allowed=("Active", "Churned")),
        Field("mrr", "decimal(12,2)"),
        Field("discount_pct", "decimal(5,2)"),
        Field("billing_cycle", "string", allowed=("Monthly", "Annual")),
        Field("seats_licensed", "int"),
    ),
    references={"customer_id": "customers", "plan_id": "price_plans"},
)

USAGE_MONTHLY = TableSpec(
    "usage_monthly",
    key=("customer_id", "month_start"),
    fields=(
        Field("customer_id", "bigint"),
        Field("month_start", "date"),
        Field("logins", "int"),
        Field("active_days", "smallint"),
        Field("seats_active", "int"),
        Field("features_used", "smallint"),
        Field("features_available", "smallint"),
        Field("api_calls", "bigint"),
        Field("loaded_on", "date"),
    ),
    references={"customer_id": "customers"},
    dated_by="month_start",
)

SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    key=("ticket_id",),
    fields=(
        Field("ticket_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("created_at", "date"),
        Field("category", "string", nullable=True),
        Field(
            "severity",
            "string",
            nullable=True,
            allowed=("Low", "Medium", "High", "Critical"),
        ),
        Field("resolution_hours", "decimal(8,1)", nullable=True),
        Field("csat_score", "smallint", nullable=True, allowed=(1, 2, 3, 4, 5)),
        Field("is_escalated", "smallint"),
        Field("loaded_on", "date"),
    ),
    references={"customer_id": "customers"},
    dated_by="created_at",
)

INVOICES = TableSpec(
    "invoices",
    key=("invoice_id",),
    fields=(
        Field("invoice_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("invoice_date", "date"),
        Field("amount", "decimal(12,2)"),
        Field("days_late", "int"),
        Field("status", "string", allowed=("Paid", "Paid Late", "Failed")),
        Field("loaded_on", "date"),
    ),
    references={"customer_id": "customers"},
    dated_by="invoice_date",
)

CHURN_EVENTS = TableSpec(
    "churn_events",
    key=("customer_id",),
    fields=(
        Field("customer_id", "bigint"),
        Field("churn_date", "date"),
        Field("churn_reason", "string", nullable=True),
    ),
    references={"customer_id": "customers"},
)

MODEL_SCORES = TableSpec(
    "model_scores",
    key=("customer_id", "scored_at"),
    fields=(
        Field("customer_id", "bigint"),
        Field("scored_at", "date"),
        Field("churn_score", "decimal(6,4)"),
        Field(
            "driver_scores",
            "array<struct<feature:string,score:decimal(6,4)>>",
            nullable=True,
        ),
    ),
)

OFFER_REQUESTS = TableSpec(
    "offer_requests",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint"),
        Field("requested_at", "timestamp"),
        Field("customer_id", "bigint", nullable=True),
        Field("discount_pct", "double", nullable=True),
        Field("horizon_months", "int", nullable=True),
    ),
)

RETENTION_OFFERS = TableSpec(
    "retention_offers",
    key=("offer_id",),
    fields=(
        Field("offer_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("offered_on", "date"),
        Field("is_holdout", "boolean"),
        Field("discount_rate", "decimal(3,2)", nullable=True),
    ),
)

CSV_RECORDS = TableSpec(
    "csv_records",
    key=("record_id",),
    fields=(
        Field("record_id", "bigint"),
        Field("delivered_on", "date"),
        Field("target_table", "string"),
        Field("record_text", "string", nullable=True),
    ),
)

WAREHOUSE_TABLES = (
    PRICE_PLANS,
    CUSTOMERS,
    SUBSCRIPTIONS,
    USAGE_MONTHLY,
    SUPPORT_TICKETS,
    INVOICES,
    CHURN_EVENTS,
)
FEEDS = (MODEL_SCORES, OFFER_REQUESTS, RETENTION_OFFERS, CSV_RECORDS)
TABLE_SPECS = {spec.name: spec for spec in WAREHOUSE_TABLES + FEEDS}

# Tables that incoming change records can target.
CHANGE_TARGETS = (CUSTOMERS, SUBSCRIPTIONS, USAGE_MONTHLY, SUPPORT_TICKETS, INVOICES)

REASONS_TYPE = "array<struct<feature:string,label:string,impact_pp:double>>"

SCORED_CUSTOMERS = TableSpec(
    "scored_customers",
    key=("customer_id", "scored_at"),
    fields=(
        Field("customer_id", "bigint"),
        Field("segment", "string", nullable=True),
        Field("industry", "string", nullable=True),
        Field("state", "string", nullable=True),
        Field("tier", "string", nullable=True),
        Field("billing_cycle", "string"),
        Field("mrr", "decimal(12,2)"),
        Field("arr", "decimal(14,2)"),
        Field("discount_pct", "decimal(5,2)"),
        Field("tenure_months", "double", nullable=True),
        Field("seats_licensed", "int"),
        Field("seat_utilisation", "double"),
        Field("feature_adoption", "double", nullable=True),
        Field("login_trend_pct", "double"),
        Field("t90_tickets", "bigint"),
        Field("t90_avg_csat", "double"),
        Field("late_payment_rate_180d", "double"),
        Field("months_since_activity", "double"),
        Field("churn_probability_90d", "decimal(6,4)"),
        Field("churn_probability_12m", "decimal(6,4)"),
        Field("risk_band", "string", allowed=("Low", "Watch", "High", "Critical")),
        Field("gross_margin_arr", "decimal(14,2)"),
        Field("revenue_at_risk", "decimal(14,2)"),
        Field("price_sensitivity", "decimal(5,3)"),
        Field("reasons", REASONS_TYPE),
        Field("primary_reason", "string"),
        Field("scored_at", "date"),
    ),
)

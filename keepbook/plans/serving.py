"""Process delivered changes end to end and register catalog tables for analysts and BI tools."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepbook.operators.frames import create_small_df
from keepbook.plans import dashboard, deliveries, nightly
from keepbook.session import run_concurrently
from keepbook.settings import REPORTING_DATE, TRAIN_DATE, VALID_DATE
from keepbook.sources import files, scored
from keepbook.sources.catalog import DEFAULT_DATABASE, register_view
from keepbook.sources.ledger import Ledger
from keepbook.sources.schemas import SCORED_CUSTOMERS, WAREHOUSE_TABLES, TableSpec
from keepbook.sources.workspace import resolve_output_dir

_WAREHOUSE_SPECS = {spec.name: spec for spec in WAREHOUSE_TABLES}


def delivery_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "keepbook",
    as_of: date = REPORTING_DATE,
    train_date: date = TRAIN_DATE,
    valid_date: date = VALID_DATE,
) -> DataFrame:
    """Load the warehouse, merge deliveries, run the nightly pipeline and register all tables.

    Returns all scored accounts, read from ``database`` in a separate session. Rerunning with the
    same ``output_dir`` only reprocesses data if a new delivery has arrived.
    """
    output_dir = resolve_output_dir(spark, output_dir, "dashboard")
    deliveries.warehouse_delivery_merge(spark, data_dir, output_dir)
    dates = as_of, train_date, valid_date
    nightly.nightly_refresh(spark, output_dir, output_dir, *dates, database=database)
    _register(Ledger(spark, output_dir), _WAREHOUSE_SPECS, database)

    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)
    return reader_session.sql("""
        SELECT customer_id, c.company_name, s.segment, s.mrr, s.seats_licensed, s.seat_utilisation,
               s.login_trend_pct, s.t90_tickets, s.t90_avg_csat, s.late_payment_rate_180d,
               s.churn_probability_90d, s.churn_probability_12m, s.revenue_at_risk, a.priority_rank
        FROM scored_customers AS s
        LEFT JOIN customers AS c USING (customer_id)
        LEFT JOIN v_action_list AS a USING (customer_id)
    """)


def register_tables(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Register the existing warehouse tables, scored table and views under ``data_dir``.

    Catalog entries persist if a metastore is configured; otherwise they last until Spark stops.
    """
    specs = {**_WAREHOUSE_SPECS, scored.run_name(as_of): SCORED_CUSTOMERS}
    registered_names = _register(Ledger(spark, data_dir), specs, database)
    if files.exists(spark, views_dir := files.join(data_dir, "views")):
        dashboard.register_views(spark, views_dir, database)
        registered_names += dashboard.CONTROL_COLUMNS
    return create_small_df(
        spark,
        [(database, name) for name in registered_names],
        "database string, name string",
    )


def _register(
    store: Ledger, specs: Mapping[str, TableSpec], database: str
) -> list[str]:
    def register_table(table_name: str) -> str:
        spec = specs[table_name]
        register_view(
            store.spark, database, spec.name, store.statement(table_name, spec.columns)
        )
        return spec.name

    return run_concurrently(
        store.spark, register_table, [name for name in specs if name in store]
    )

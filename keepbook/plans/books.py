"""Load scored accounts for reports, offers and BI tables."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from keepbook.functions.risk import is_at_risk
from keepbook.operators.book import PRICED_COLUMNS, build_external_book
from keepbook.sources.scored import read_scored_source
from keepbook.sources.tables import SourceTables


def load_scored_accounts(
    tables: SourceTables,
    as_of: date,
    scored_source: str | None,
    columns: Iterable[str] = (),
    at_risk_from: Decimal | None = None,
) -> DataFrame:
    """Load the accounts scored on ``as_of``, with ``PRICED_COLUMNS`` and any extra ``columns``.

    Read the persisted table at ``scored_source`` if given, otherwise the external model's run.
    If ``at_risk_from`` is set, only accounts at or above that churn probability are read.
    """
    if scored_source is None:
        risk_filter = (
            None if at_risk_from is None else is_at_risk(at_risk_from, "churn_score")
        )
        return build_external_book(tables, as_of, columns, only=risk_filter)
    selected_columns = {*PRICED_COLUMNS, *columns}
    scored_df = read_scored_source(tables.spark, scored_source, as_of)
    if at_risk_from is not None:
        scored_df = scored_df.filter(is_at_risk(at_risk_from))
    return scored_df.select(
        [name for name in scored_df.columns if name in selected_columns]
    )

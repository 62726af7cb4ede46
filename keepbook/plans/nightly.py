"""Entry point for the nightly pipeline: snapshots, model, scores, views and marts."""

import logging
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from keepbook.functions.numbers import zero_if_null, round_to_integer
from keepbook.functions.risk import MONEY_TYPE
from keepbook.models.churn import ChurnModel, TrainingSettings, current_version_dir
from keepbook.models.counterfactuals import score_and_explain
from keepbook.operators.features import SNAPSHOT_DDL
from keepbook.operators.frames import create_small_df, union_all
from keepbook.plans import bi, dashboard, modelling, snapshots
from keepbook.session import (
    run_concurrently,
    run_steps_concurrently,
    estimate_partition_count,
)
from keepbook.settings import (
    AT_RISK_THRESHOLD,
    GROSS_MARGIN,
    REPORTING_DATE,
    TRAIN_DATE,
    VALID_DATE,
)
from keepbook.sources import files
from keepbook.sources.catalog import DEFAULT_DATABASE, register_folder
from keepbook.sources.csv_files import read_csv
from keepbook.sources.ledger import Ledger
from keepbook.sources.progress import Progress
from keepbook.sources.schemas import SCORED_CUSTOMERS, WAREHOUSE_TABLES
from keepbook.sources.scored import read_scored, run_name, write_scored
from keepbook.sources.tables import SourceTables, compute_fingerprint
from keepbook.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# These stages depend on the scores but not on each other, so they can run concurrently.
CONCURRENT_STAGES = ("views", "marts")

# Scoring a row costs far more than shuffling it, so small partitions are worth the overhead.
MIN_ACCOUNTS_PER_TASK = 5_000


@dataclass(frozen=True)
class NightlyRefresh:
    """Resumable refresh pipeline for a single reporting date.

    Stages share data only through persisted outputs, and each overwrites its own, so a run can be
    interrupted and retried at any point. Each completion marker stores a fingerprint of the dates,
    settings and source tables. A stage is rerun when that fingerprint changes.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    as_of: date = REPORTING_DATE
    train_date: date = TRAIN_DATE
    valid_date: date = VALID_DATE
    threshold: Decimal = AT_RISK_THRESHOLD
    gross_margin: Decimal = GROSS_MARGIN
    settings: TrainingSettings = TrainingSettings()
    database: str = DEFAULT_DATABASE

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the stages that have not finished yet, and return their names."""
        stages = {
            "snapshots": self._build_snapshots,
            "model": self._train,
            "scores": self._score,
            "views": self._store_views,
            "marts": self._export_marts,
        }
        if stop_after not in (None, *stages):
            raise ValueError(
                f"Unknown stage {stop_after!r}; the stages are {', '.join(stages)}."
            )
        modelling.require_mature_labels([self.train_date, self.valid_date], self.as_of)
        dates = self.as_of, self.train_date, self.valid_date
        run_params = dates, self.threshold, self.gross_margin, self.settings
        fingerprint = compute_fingerprint(
            self.spark, self.data_dir, WAREHOUSE_TABLES, run_params
        )
        progress = Progress(self.spark, self.output_dir, "night")

        def run_stage(name: str) -> str | None:
            if progress.is_done(name, [fingerprint, self._version_of(name)]):
                return None
            log.info("Running stage %s of %s", name, self.as_of)
            progress.mark_begun(name)
            stages[name]()
            progress.mark_done(name, [fingerprint, self._version_of(name)])
            return name

        stage_names = list(stages)
        selected_stages = stage_names[
            : stage_names.index(stop_after or stage_names[-1]) + 1
        ]
        results = [
            run_stage(name) for name in selected_stages if name not in CONCURRENT_STAGES
        ]
        results += run_concurrently(
            self.spark,
            run_stage,
            [n for n in selected_stages if n in CONCURRENT_STAGES],
        )
        return [name for name in results if name]

    def summary(self) -> DataFrame:
        """Read the stored portfolio KPI row."""
        return self.spark.read.parquet(self._path("views", "v_portfolio_kpis"))

    def control_totals(self) -> DataFrame:
        """Return account counts and ARR per output; raise if the four ``as_of`` totals differ."""
        outputs = {
            "features_train": self._snapshots(self.train_date),
            "features_valid": self._snapshots(self.valid_date),
            "features_score": self._snapshots(self.as_of),
            "scored_customers": self._scored(),
            "fact_scored": read_csv(self.spark, self._path("marts", "fact_scored")),
        }
        total_arr = round_to_integer(F.sum(col("arr").cast(MONEY_TYPE)))
        totals = {name: df.agg(count("*"), total_arr) for name, df in outputs.items()}
        totals["v_portfolio_kpis"] = self.summary().select(
            "active_customers", "active_arr"
        )
        rows = union_all(
            totals_df.toDF("accounts", "arr").select(
                lit(name).alias("output_name"),
                "accounts",
                zero_if_null("arr").alias("arr"),
            )
            for name, totals_df in totals.items()
        ).collect()
        as_of_rows = [
            row
            for row in rows
            if row.output_name not in ("features_train", "features_valid")
        ]
        if len({(row.accounts, row.arr) for row in as_of_rows}) > 1:
            raise RuntimeError(
                f"The outputs in {self.output_dir} disagree: {as_of_rows}"
            )
        return create_small_df(
            self.spark, rows, "output_name string, accounts bigint, arr bigint"
        )

    def register(self) -> None:
        """Register the scored table and the views in the catalog."""
        [scored_dir] = self._version_of("scores")
        register_folder(self.spark, self.database, SCORED_CUSTOMERS.name, scored_dir)
        dashboard.register_views(self.spark, self._path("views"), self.database)

    def _version_of(self, stage: str) -> object:
        """Return the version of a stage's output, used to detect overwrites by other jobs."""
        if stage == "snapshots":
            table = snapshots.snapshot_table(self.spark, self.output_dir)
            return [
                *map(
                    table.partition_version,
                    (self.train_date, self.valid_date, self.as_of),
                )
            ]
        if stage == "model":
            return current_version_dir(self.spark, self._path("model"))
        if stage == "scores":
            store = Ledger(self.spark, self.output_dir)
            run_table = run_name(self.as_of)
            return store.folders(run_table) if run_table in store else None
        tables = sorted(files.list_entry_names(self.spark, self._path(stage)))
        return [
            files.compute_listing_checksum(self.spark, self._path(stage, table))
            for table in tables
        ]

    def _build_snapshots(self) -> None:
        dates = [self.train_date, self.valid_date, self.as_of]
        snapshots.feature_snapshots(
            self.spark, self.data_dir, self.output_dir, dates, self.as_of
        )

    def _train(self) -> None:
        dates = self.train_date, self.valid_date
        labelled_df = self._snapshots(self.train_date).unionByName(
            self._to_score(self.valid_date)
        )
        modelling.train_and_validate(
            labelled_df, self._path("model"), *dates, self.settings
        )

    def _score(self) -> None:
        model = ChurnModel.load(self.spark, self._path("model"))
        scored_df = score_and_explain(
            model, self._to_score(self.as_of), self.gross_margin
        )
        write_scored(scored_df, self.output_dir, self.as_of)

    def _store_views(self) -> None:
        tables = SourceTables(self.spark, self.data_dir)
        views_dir = self._path("views")
        dashboard.store_views(
            self._scored(), tables, views_dir, self.as_of, self.threshold
        )
        log.info("Portfolio: %s", self.summary().first().asDict())

    def _export_marts(self) -> None:
        tables = SourceTables(self.spark, self.data_dir)
        bi.export_star(self._scored(), tables, self._path("marts"), self.as_of)

    def _snapshots(self, *dates: date) -> DataFrame:
        snapshots_df = snapshots.snapshot_table(self.spark, self.output_dir).read(
            SNAPSHOT_DDL
        )
        return snapshots_df.filter(col("snapshot_date").isin(*dates))

    def _to_score(self, day: date) -> DataFrame:
        """Repartition a snapshot evenly; input splits from its small files leave cores idle."""
        snapshot = self._snapshots(day)
        num_partitions = estimate_partition_count(
            self.spark, snapshot.count(), MIN_ACCOUNTS_PER_TASK
        )
        return snapshot.repartition(num_partitions, "customer_id")

    def _scored(self) -> DataFrame:
        return read_scored(self.spark, self.output_dir, self.as_of)

    def _path(self, *parts: str) -> str:
        return files.join(self.output_dir, *parts)


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    train_date: date = TRAIN_DATE,
    valid_date: date = VALID_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    gross_margin: Decimal = GROSS_MARGIN,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run or resume the nightly pipeline, and return control totals for its outputs.

    The pipeline stops after training and resumes from persisted state, so scores always come
    from the saved model and every run exercises the failure recovery path.
    The scored table and the views are registered in ``database``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "night")
    dates = as_of, train_date, valid_date
    pipeline = NightlyRefresh(
        spark, data_dir, output_dir, *dates, threshold, gross_margin, database=database
    )
    pipeline.run(stop_after="model")
    pipeline.run()
    totals, _ = run_steps_concurrently(
        spark, pipeline.control_totals, pipeline.register
    )
    return totals

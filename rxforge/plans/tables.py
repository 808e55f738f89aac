"""Access to the tables that reports depend on, for a single data folder."""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.dates import Period
from rxforge.models import demand_model, segmentation
from rxforge.models.boosting import BoostedTrees
from rxforge.models.segmentation import SegmentModel
from rxforge.operators import cleaning, demand, prescribers, rep_scores, reps
from rxforge.plans import lineage
from rxforge.session import checkpoint
from rxforge.sources import datasets, filesystem
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import Folder

log = logging.getLogger(__name__)

# Default date range for sales that count towards quotas.
QUOTA_PERIOD = Period(date(2024, 1, 1), date(2026, 1, 1))

SEGMENT_MODEL = "segment_model.json"
DEMAND_MODEL = "demand_model"


class Source(NamedTuple):
    raw: Dataset
    cleaned: Dataset
    cleaner: cleaning.Cleaner


SOURCES = {
    source.raw.name: source
    for source in (
        Source(datasets.RAW_SALES, datasets.SALES, cleaning.clean_sales),
        Source(
            datasets.RAW_PRESCRIPTIONS,
            datasets.PRESCRIPTIONS,
            cleaning.clean_prescriptions,
        ),
        Source(
            datasets.RAW_ACTIVITIES, datasets.ACTIVITIES, cleaning.clean_rep_activity
        ),
        Source(datasets.RAW_HCPS, datasets.HCPS, cleaning.clean_hcps),
        Source(
            datasets.RAW_TERRITORIES, datasets.TERRITORIES, cleaning.clean_territories
        ),
        Source(datasets.RAW_CAMPAIGNS, datasets.CAMPAIGNS, cleaning.clean_campaigns),
    )
}

_FACT_TABLES = {
    "sales": "pharma_sales",
    "prescriptions": "prescriptions",
    "activities": "rep_activity",
}

# Outputs that share the lineage record of the stage that writes them.
_STAGE_BY_OUTPUT = {
    SEGMENT_MODEL: "segments",
    datasets.HCP_SEGMENTS.name: "segments",
    DEMAND_MODEL: "forecast",
    datasets.DEMAND_FORECASTS.name: "forecast",
    datasets.TERRITORY_FORECASTS.name: "forecast",
    datasets.REP_SCORECARD.name: "reps",
}


class Tables:
    """Cleaned tables, features and models, each computed lazily on first access.

    `data_dir` contains either raw sources, which are cleaned on the fly, or the output of
    earlier jobs. Results stored in an output folder are read instead of computed, so reports
    do not repeat cleaning or training. A stored result is recomputed only if it is stale, meaning
    it was built from different data than the folder currently contains.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self.is_output = self.folder.is_output

    def cleaned(self, name: str, period: Period | None = None) -> DataFrame:
        """Return a cleaned table, optionally filtered to `period` (fact tables only)."""
        raw, cleaned, cleaner = SOURCES[name]
        df = self.folder.read(cleaned if self.is_output else raw)
        if period:
            # Filter before cleaning, since a predicate on the parsed date cannot be pushed down.
            df = df.where(period.contains(datasets.FACT_DATES[name]))
        return df if self.is_output else cleaner(df)

    def within(self, name: str, period: Period) -> DataFrame:
        """Filter `sales`, `prescriptions` or `activities` to `period`; return others unfiltered."""
        return (
            self.cleaned(_FACT_TABLES[name], period)
            if name in _FACT_TABLES
            else getattr(self, name)
        )

    def versions(self, sources: Iterable[str]) -> dict[str, str]:
        """Return the version of each named source, as used by `rxforge.plans.lineage`."""
        if self.is_output:
            return {
                name: lineage.read_source_versions(self.folder, name).get(name, "")
                for name in sources
            }
        paths = {name: self.folder.require(SOURCES[name].raw) for name in sources}
        return {
            name: filesystem.fingerprint(self.spark, path)
            for name, path in paths.items()
        }

    def all_cleaned(self) -> dict[str, DataFrame]:
        return {name: self.cleaned(name) for name in SOURCES}

    @cached_property
    def sales(self) -> DataFrame:
        return self.cleaned("pharma_sales")

    @cached_property
    def prescriptions(self) -> DataFrame:
        return self.cleaned("prescriptions")

    @cached_property
    def activities(self) -> DataFrame:
        return self.cleaned("rep_activity")

    @cached_property
    def hcps(self) -> DataFrame:
        return self.cleaned("hcp_master")

    @cached_property
    def territories(self) -> DataFrame:
        return self.cleaned("territories")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.cleaned("promotion_campaigns")

    @cached_property
    def rep_features(self) -> DataFrame:
        return self._stored_or(
            datasets.REP_FEATURES,
            lambda: reps.features(self.activities, self.prescriptions, self.hcps),
        )

    @cached_property
    def scored_reps(self) -> DataFrame:
        return rep_scores.with_scores(self.rep_features)

    @cached_property
    def rep_scorecard(self) -> DataFrame:
        return self._stored_or(
            datasets.REP_SCORECARD, lambda: rep_scores.with_tiers(self.scored_reps)
        )

    @cached_property
    def _current_rfm(self) -> prescribers.RfmSnapshot:
        return prescribers.compute_current_rfm(self.prescriptions)

    @cached_property
    def latest_rx_date(self) -> date | None:
        if self.is_output:
            return self.prescriptions.agg(F.max("prescription_date")).first()[0]
        return self._current_rfm.day

    @cached_property
    def rfm(self) -> DataFrame:
        """RFM features derived from prescriptions only, without HCP profile attributes."""
        features_df = self._stored_or(
            datasets.RFM_FEATURES, lambda: self._current_rfm.features
        )
        return features_df.drop(*prescribers.PROFILE_ATTRIBUTES)

    @cached_property
    def rfm_features(self) -> DataFrame:
        return self._stored_or(
            datasets.RFM_FEATURES, lambda: prescribers.with_profile(self.rfm, self.hcps)
        )

    @cached_property
    def segment_model(self) -> SegmentModel:
        if (
            self.is_output
            and self.folder.has(SEGMENT_MODEL)
            and self._is_current(SEGMENT_MODEL)
        ):
            return SegmentModel.load(self.spark, self.folder.path(SEGMENT_MODEL))
        return segmentation.fit_segments(self.rfm)

    @cached_property
    def segments(self) -> DataFrame:
        return self._stored_or(
            datasets.HCP_SEGMENTS, lambda: self.segment_model.assign(self.rfm_features)
        )

    @cached_property
    def _stored_panel(self) -> DataFrame:
        return checkpoint(demand.build_monthly_panel(self.sales))

    @cached_property
    def demand_history(self) -> DataFrame:
        """Monthly panel for per-drug reports. Raw sales are cleaned once for it and the features."""
        if self.is_output:
            return demand.build_monthly_panel(self.sales, series=["drug_name"])
        return self._stored_panel

    @cached_property
    def demand_features(self) -> DataFrame:
        return self._stored_or(
            datasets.DEMAND_FEATURES,
            lambda: demand.build_panel_features(self._stored_panel),
        )

    @cached_property
    def demand_split(self) -> demand_model.Split:
        # Sorting reads its input twice, so checkpoint to avoid recomputing the window functions.
        features_df = self._stored_or(
            datasets.DEMAND_FEATURES, lambda: checkpoint(self.demand_features)
        )
        return demand_model.split_by_position(features_df)

    @cached_property
    def demand_model(self) -> BoostedTrees:
        if (
            self.is_output
            and self.folder.has(DEMAND_MODEL)
            and self._is_current(DEMAND_MODEL)
        ):
            return BoostedTrees.load(self.spark, self.folder.path(DEMAND_MODEL))
        return demand_model.train(self.demand_split)

    @cached_property
    def demand_forecasts(self) -> DataFrame:
        return self._stored_or(
            datasets.DEMAND_FORECASTS,
            lambda: demand_model.build_holdout_forecasts(
                self.demand_model, self.demand_split
            ),
        )

    @cached_property
    def territory_forecasts(self) -> DataFrame:
        return self._stored_or(
            datasets.TERRITORY_FORECASTS,
            lambda: demand_model.territory_forecasts(
                self.demand_model, self.demand_split.rows
            ),
        )

    def _stored_or(
        self, dataset: Dataset, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        if (
            self.is_output
            and self.folder.locate(dataset)
            and self._is_current(dataset.name)
        ):
            return self.folder.read(dataset)
        return compute()

    def _is_current(self, name: str) -> bool:
        is_current = lineage.is_current(self.folder, _STAGE_BY_OUTPUT.get(name, name))
        if not is_current:
            log.warning("The stored %s is out of date, and is worked out afresh", name)
        return is_current

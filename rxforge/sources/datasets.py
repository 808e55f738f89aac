"""Name, schema and file format definitions for all input and output datasets.

Schemas are always explicit: inference would require an extra pass over the data, and would read
monetary amounts as floats and dates as strings.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Used as a column default, this generates a number that increases with row order in the delivery.
ARRIVAL_COLUMN = "arrival_number"


@dataclass(frozen=True)
class Dataset:
    """A dataset definition. `columns` is an ordered mapping of column names to Spark SQL types.

    `defaults` holds a SQL expression for each column that is optional in a source CSV file.
    """

    name: str
    columns: dict[str, str]
    file_format: str = "parquet"
    defaults: dict[str, str] = field(default_factory=dict)

    @classmethod
    def like(cls, df: DataFrame, name: str, file_format: str = "parquet") -> "Dataset":
        """Create a dataset from the schema of `df`, for a final output that no other job reads."""
        return cls(name, dict(df.dtypes), file_format)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )

    def with_columns(self, columns: dict[str, str]) -> "Dataset":
        return replace(self, columns=self.columns | columns)

    def without_arrival_numbers(self) -> "Dataset":
        """Return a copy in which missing arrival numbers default to null instead of being generated."""
        defaults = {
            name: "NULL" if sql == ARRIVAL_COLUMN else sql
            for name, sql in self.defaults.items()
        }
        return replace(self, defaults=defaults)

    def stored_as(self, file_format: str) -> "Dataset":
        return replace(self, file_format=file_format)


def _ordered_dataset(name: str, columns: dict[str, str]) -> Dataset:
    """Define a source ordered by its first column, which defaults to the row's arrival number."""
    return Dataset(name, columns, defaults={next(iter(columns)): ARRIVAL_COLUMN})


# Raw sources. Dates are read as strings because many of them are invalid.

RAW_SALES = _ordered_dataset(
    "pharma_sales",
    {
        "sale_id": "bigint",
        "sale_date": "string",
        "drug_name": "string",
        "territory_id": "string",
        "units_sold": "int",
        "unit_price": "decimal(10,2)",
        "revenue": "decimal(14,2)",
    },
)
RAW_PRESCRIPTIONS = _ordered_dataset(
    "prescriptions",
    {
        "line_no": "bigint",
        "prescription_id": "string",
        "hcp_id": "string",
        "drug_name": "string",
        "therapeutic_class": "string",
        "prescription_date": "string",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "total_value": "decimal(14,2)",
    },
)
RAW_ACTIVITIES = _ordered_dataset(
    "rep_activity",
    {
        "activity_id": "bigint",
        "rep_id": "string",
        "rep_name": "string",
        "territory_id": "string",
        "hcp_id": "string",
        "activity_type": "string",
        "activity_date": "string",
        "duration_minutes": "int",
        "samples_left": "int",
        "outcome": "string",
    },
)
RAW_HCPS = _ordered_dataset(
    "hcp_master",
    {
        "line_no": "bigint",
        "hcp_id": "string",
        "first_name": "string",
        "last_name": "string",
        "specialty": "string",
        "tier": "string",
        "years_experience": "int",
        "hospital_affiliation": "string",
        "city": "string",
        "state": "string",
        "territory_id": "string",
        "npi_number": "bigint",
    },
)
RAW_TERRITORIES = _ordered_dataset(
    "territories",
    {
        "line_no": "bigint",
        "territory_id": "string",
        "territory_name": "string",
        "region": "string",
        "state_coverage": "string",
        "assigned_rep_count": "int",
        "target_hcp_count": "int",
        "annual_quota": "decimal(14,2)",
    },
)
RAW_CAMPAIGNS = Dataset(
    "promotion_campaigns",
    {
        "campaign_id": "string",
        "campaign_name": "string",
        "drug_name": "string",
        "channel": "string",
        "start_date": "string",
        "end_date": "string",
        "budget": "decimal(14,2)",
        "hcps_targeted": "int",
        "hcps_reached": "int",
        "prescriptions_before": "int",
        "prescriptions_after": "int",
        "revenue_before": "decimal(14,2)",
        "revenue_after": "decimal(14,2)",
    },
)

# The date column of each fact table.
FACT_DATES = {
    "pharma_sales": "sale_date",
    "prescriptions": "prescription_date",
    "rep_activity": "activity_date",
}

DRUG_ATTRIBUTES = (
    "generic_name",
    "manufacturer",
    "product_type",
    "route",
    "pharm_class",
)
DRUG_REFERENCE = _ordered_dataset(
    "drug_reference",
    {
        "drug_id": "bigint",
        "brand_name": "string",
        **dict.fromkeys(DRUG_ATTRIBUTES, "string"),
    },
)
REGISTRY_PAGES = Dataset("drug_api_pages", {"page_no": "bigint", "body": "string"})
DISTRIBUTOR_FILES = Dataset(
    "distributor_files",
    {"file_id": "bigint", "file_name": "string", "content": "string"},
)

# The ATC drug classes for which pharmacies report units, one column per class.
DRUG_CLASSES = ("m01ab", "m01ae", "n02ba", "n02be", "n05b", "n05c", "r03", "r06")
OUTLET_MONTHLY_UNITS = Dataset(
    "outlet_monthly_units",
    {"outlet_id": "bigint", "datum": "string", **dict.fromkeys(DRUG_CLASSES, "double")},
    defaults={"outlet_id": "0"},
)
OUTLET_WEEKLY_UNITS = replace(OUTLET_MONTHLY_UNITS, name="outlet_weekly_units")


def _cleaned_dataset(raw_dataset: Dataset, **type_overrides: str) -> Dataset:
    columns = {
        name: data_type
        for name, data_type in raw_dataset.columns.items()
        if name != "line_no"
    }
    return Dataset(raw_dataset.name, columns | type_overrides)


# Cleaned sources.

SALES = _cleaned_dataset(RAW_SALES, sale_date="date")
PRESCRIPTIONS = _cleaned_dataset(
    RAW_PRESCRIPTIONS, prescription_date="date", total_value="decimal(24,2)"
)
ACTIVITIES = _cleaned_dataset(RAW_ACTIVITIES, activity_date="date")
HCPS = _cleaned_dataset(RAW_HCPS)
TERRITORIES = _cleaned_dataset(RAW_TERRITORIES)
CAMPAIGNS = _cleaned_dataset(RAW_CAMPAIGNS, start_date="date", end_date="date")

# Feature tables.

DEMAND_PANEL = Dataset(
    "monthly_demand",
    {
        "drug_name": "string",
        "territory_id": "string",
        "year_month": "date",
        "units_sold": "bigint",
        "revenue": "decimal(24,2)",
        "n_transactions": "bigint",
        "avg_unit_price": "double",
    },
)
DEMAND_FEATURES = Dataset(
    "demand_features",
    {
        **DEMAND_PANEL.columns,
        "month": "int",
        "quarter": "int",
        "year": "int",
        "day_of_week": "int",
        "is_quarter_end": "int",
        "lag_1": "bigint",
        "lag_3": "bigint",
        "lag_6": "bigint",
        "rolling_mean_3": "double",
        "rolling_std_3": "double",
        "drug_encoded": "int",
        "territory_encoded": "int",
    },
)
RFM_FEATURES = Dataset(
    "hcp_rfm_features",
    {
        "hcp_id": "string",
        "recency": "int",
        "frequency": "bigint",
        "monetary": "decimal(24,2)",
        "avg_rx_value": "double",
        "unique_drugs": "bigint",
        "total_quantity": "bigint",
        "prescription_span": "int",
        "specialty": "string",
        "tier": "string",
        "years_experience": "int",
        "territory_id": "string",
    },
)
REP_FEATURES = Dataset(
    "rep_features",
    {
        "rep_id": "string",
        "rep_name": "string",
        "territory_id": "string",
        "total_activities": "bigint",
        "total_visits": "bigint",
        "total_calls": "bigint",
        "total_meetings": "bigint",
        "total_sample_drops": "bigint",
        "unique_hcps_covered": "bigint",
        "avg_duration": "double",
        "total_samples": "bigint",
        "positive_outcomes": "bigint",
        "followup_outcomes": "bigint",
        "active_days": "bigint",
        "positive_outcome_rate": "double",
        "avg_activities_per_day": "double",
        "territory_rx_revenue": "decimal(24,2)",
        "est_rx_lift_per_visit": "double",
        "territory_total_hcps": "bigint",
        "hcp_coverage_pct": "double",
    },
)

# KPIs.

EXECUTIVE_KPIS = Dataset(
    "executive_kpis",
    {
        "total_revenue": "decimal(24,2)",
        "revenue_growth_pct": "double",
        "active_hcps": "bigint",
        "total_hcps": "bigint",
        "total_prescriptions": "bigint",
        "total_units_sold": "bigint",
        "avg_revenue_per_territory": "double",
        "top_drug_by_revenue": "string",
        "top_territory_by_revenue": "string",
        "n_drugs": "bigint",
        "n_territories": "bigint",
    },
    "json",
)
TERRITORY_KPIS = Dataset(
    "territory_kpis",
    {
        "territory_id": "string",
        "total_revenue": "decimal(24,2)",
        "total_units": "bigint",
        "n_transactions": "bigint",
        "n_drugs": "bigint",
        **TERRITORIES.columns,
        "quota_attainment": "double",
        "rank": "bigint",
        "revenue_contribution_pct": "double",
        "untapped_potential": "decimal(24,2)",
    },
    "csv",
)
PROMOTION_KPIS = Dataset(
    "promotion_kpis",
    {
        "campaign_id": "string",
        "campaign_name": "string",
        "drug_name": "string",
        "channel": "string",
        "budget": "decimal(14,2)",
        "rx_lift": "bigint",
        "rx_lift_pct": "double",
        "revenue_uplift": "decimal(24,2)",
        "roi": "double",
        "cost_per_rx_lift": "double",
        "hcp_reach_pct": "double",
        "roi_rank": "bigint",
    },
    "csv",
)

# Prescriber segments.

HCP_SEGMENTS = Dataset(
    "hcp_segments", {**RFM_FEATURES.columns, "cluster": "int", "segment": "string"}
)
SEGMENT_SUMMARY = Dataset(
    "segment_summary",
    {
        "segment": "string",
        "hcp_count": "bigint",
        "avg_recency": "double",
        "avg_frequency": "double",
        "avg_monetary": "double",
        "avg_rx_value": "double",
        "total_revenue": "decimal(24,2)",
        "avg_unique_drugs": "double",
        "revenue_contribution_pct": "double",
        "hcp_pct": "double",
    },
    "csv",
)
SEGMENTATION_METRICS = Dataset(
    "segmentation_metrics",
    {
        "n_clusters": "int",
        "silhouette_score": "double",
        "total_hcps": "bigint",
        "champions": "bigint",
        "loyal_hcps": "bigint",
        "high_potential": "bigint",
        "at_risk": "bigint",
        "low_value": "bigint",
    },
    "json",
)

# Demand forecasts.

DEMAND_FORECASTS = Dataset(
    "demand_forecasts",
    {
        "drug_name": "string",
        "territory_id": "string",
        "year_month": "date",
        "observation": "bigint",
        "actual": "bigint",
        "predicted": "bigint",
        "residual": "double",
    },
)
TERRITORY_FORECASTS = Dataset(
    "territory_forecasts",
    {
        "territory_id": "string",
        "total_forecasted_units": "bigint",
        "total_forecasted_revenue": "decimal(24,2)",
        "n_drugs": "bigint",
        "latest_actual_units": "bigint",
        "rank": "bigint",
    },
    "csv",
)
FEATURE_IMPORTANCE = Dataset(
    "feature_importance",
    {"feature_name": "string", "importance": "double", "position": "int"},
    "csv",
)
DEMAND_MODEL_METRICS = Dataset(
    "demand_model_metrics",
    {
        "train_rows": "bigint",
        "test_rows": "bigint",
        "zero_actuals": "bigint",
        "mae": "double",
        "mape": "double",
        "mape_pct": "double",
        "mape_nonzero": "double",
        "r2": "double",
        "forecast_accuracy_pct": "double",
    },
    "json",
)

# Rep scores.

REP_SCORECARD = Dataset(
    "rep_scorecard",
    {
        **REP_FEATURES.columns,
        "total_activities_score": "double",
        "unique_hcps_covered_score": "double",
        "positive_outcome_rate_score": "double",
        "est_rx_lift_per_visit_score": "double",
        "territory_rx_revenue_score": "double",
        "productivity_score": "double",
        "performance_tier": "string",
    },
)
REP_TOP_VS_BOTTOM = Dataset(
    "rep_top_vs_bottom",
    {
        "metric": "string",
        "top_avg": "double",
        "bottom_avg": "double",
        "difference": "double",
    },
    "csv",
)
REP_SCORE_SUMMARY = Dataset(
    "rep_score_summary",
    {
        "total_reps": "bigint",
        "avg_productivity_score": "double",
        "top_performer_count": "bigint",
        "above_average_count": "bigint",
        "average_count": "bigint",
        "underperformer_count": "bigint",
        "avg_hcp_coverage": "double",
    },
    "json",
)

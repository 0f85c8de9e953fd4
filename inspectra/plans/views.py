"""Feature job and named views over a loaded star.

``build_risk_mart`` rebuilds the stored risk mart whole (a late record changes
every later row of its establishment, so there is no partial refresh) and
``publish_views`` registers the named views for ad-hoc SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators import features, marts
from inspectra.plans.warehouse import Warehouse

RISK_MART_TABLE = "analytics_establishment_risk_mart"


def build_risk_mart(star, wh: Warehouse) -> DataFrame:
    """Overwrite the stored risk mart from the star and return it as stored.
    The table is partitioned by inspection year, so readers that bound the
    date (training on earlier years, recent reports) read only those years."""
    mart = features.risk_mart(star)
    wh.overwrite(RISK_MART_TABLE, mart, partition_by=["inspection_year"])
    return wh.read(RISK_MART_TABLE, mart.schema).select(*features.RISK_MART_COLUMNS)


def named_views(star, as_of: _dt.date | str, mart: DataFrame | None = None) -> dict[str, DataFrame]:
    """The published views by name."""
    return {
        "vw_establishment_risk_mart": mart if mart is not None else features.risk_mart(star),
        "vw_latest_visits": marts.latest_visit(star),
        "vw_overdue_inspections": marts.overdue_inspections(star, as_of),
        "vw_geospatial_hotspot_scores": marts.hotspot_scores(star),
        "vw_zip_code_risk_summary": marts.zip_risk_summary(star).drop("total_failed_inspections"),
        "vw_top_violations_pareto": marts.violation_pareto(star.fact_violations),
        "vw_monthly_seasonality": marts.monthly_seasonality(star),
        "vw_inspection_type_comparison": marts.inspection_type_comparison(star.fact_inspections),
    }


def publish_views(spark: SparkSession, star, as_of: _dt.date | str, mart: DataFrame | None = None) -> list[str]:
    """Register every named view (replacing older definitions); returns the names."""
    views = named_views(star, as_of, mart)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each published view, read back through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("bigint"))

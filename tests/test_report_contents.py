"""Short reports and dimensions against the full results they are taken from."""

import pytest

from inspectra import catalog
from inspectra.operators import star


@pytest.fixture(scope="module")
def rows(spark, data_root):
    known = {}

    def read(name):
        if name not in known:
            known[name] = getattr(catalog, name)(spark, str(data_root / "sf0.01")).collect()
        return known[name]

    return read


def test_totals_and_worst_incidents_of_the_mart(rows):
    mart = rows("risk_mart")
    assert list(rows("mart_totals")[0]) == [len(mart), sum(r.is_chronic_offender for r in mart)]
    flagged = sorted((r.cumulative_prior_failures for r in mart if r.is_chronic_offender), reverse=True)
    assert [r.cumulative_prior_failures for r in rows("top_chronic_incidents")] == flagged[:5]


def test_top_lists_hold_the_greatest_values(rows):
    scores = sorted((r.composite_hotspot_score for r in rows("hotspot_scores")), reverse=True)
    assert [r.composite_hotspot_score for r in rows("top_hotspots")] == scores[:5]
    days = sorted((r.days_since_last_inspection for r in rows("overdue_inspections")), reverse=True)
    assert [r.days_since_last_inspection for r in rows("most_overdue")] == days[:10]
    shares = sorted((r.pct_of_all_citations for r in rows("violation_pareto")), reverse=True)
    assert [r.pct_of_all_citations for r in rows("violation_pareto_top")] == shares[:15]
    months = sorted(((r.year, r.month, r.moving_avg_fail_rate_3mo) for r in rows("monthly_seasonality")), reverse=True)
    found = {r.asDict().get("moving_avg_fail_rate_3mo") for r in rows("recent_months")}
    assert len(rows("recent_months")) == 12 and found == {m[2] for m in months[:12]}


def test_dimensions_follow_the_clean_records(rows):
    clean = rows("clean_inspection_records")
    assert {(r.raw_name, r.standardized_category) for r in rows("dim_facility_type")} == {(r.facility_type[:150], r.facility_category) for r in clean}
    newest = {}
    for r in sorted(clean, key=lambda r: (r.inspection_date, r.inspection_id)):
        newest[r.address[: star.MAX_ADDRESS], r.zip_code] = (r.latitude, r.longitude)
    assert {(r.street_address, r.zip_code): (r.latitude, r.longitude) for r in rows("dim_geography")} == newest

"""Each published dashboard figure equals what the view's own query returns."""

import pytest

from wagescope.operators.filters import Filters
from wagescope.plans import analytics
from helpers import golden_postings, golden_skills
from wagescope.operators import dashboard

VIEWS = {"overview_kpis": None, "salary_insights_kpis": None, "salary_by_industry": "Industry",
         "salary_by_experience_level": "RoleLevel", "salary_distribution": "range", "top_skills": "skill"}


def figures(rows, view, key):
    return {(view, row[key] if key else "all", name): value for row in rows for name, value in row.asDict().items() if name != key}


@pytest.mark.parametrize("folder, industries", [("sf0.01", 3), ("odd", 1)])
def test_figures_equal_their_queries(spark, data_root, tmp_path, folder, industries):
    data_dir = f"{data_root}/{folder}"
    published = {}
    for r in analytics.publish_dashboard(spark, data_dir, str(tmp_path / "figures")).collect():
        own = published.setdefault(r["industry"], {})
        assert (r["view"], r["item"], r["measure"]) not in own
        own[r["view"], r["item"], r["measure"]] = r["value"] if r["label"] is None else r["label"]
    known = [r["Industry"] for r in analytics.distinct_industries(spark, data_dir).collect()]
    assert set(published) == {None, *known}
    for industry in [None, *known[:industries]]:
        expected = {}
        for view, key in VIEWS.items():
            expected |= figures(getattr(analytics, view)(spark, data_dir, Filters(industry)).collect(), view, key)
        assert published[industry] == pytest.approx(expected), industry


def test_figures_without_postings(spark):
    empty = dashboard.dashboard_figures(golden_postings(spark).limit(0), golden_skills(spark)).collect()
    assert {r["industry"] for r in empty} == {None} and {r["value"] for r in empty} == {0.0, None}
    assert {r["label"] for r in empty} == {"N/A", None} and sum(r["view"] == "salary_distribution" for r in empty) == 10

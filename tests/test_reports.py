import pytest

from clipyard import jobs
from clipyard.operators import reports
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = {
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "daily_timeline": reports.DAILY_TIMELINE_SQL,
    "category_distribution": reports.CATEGORY_DISTRIBUTION_SQL,
    "length_distribution": reports.LENGTH_DISTRIBUTION_SQL,
    "category_performance": reports.CATEGORY_PERFORMANCE_SQL,
    "length_performance": reports.LENGTH_PERFORMANCE_SQL,
    "trending_videos": reports.TRENDING_VIDEOS_SQL,
    "trending_summary": reports.TRENDING_SUMMARY_SQL,
    "performance_points": reports.PERFORMANCE_POINTS_SQL,
    "newest_first": reports.NEWEST_FIRST_SQL,
    "top_by_views": reports.TOP_BY_VIEWS_SQL,
    "top_by_engagement": reports.TOP_BY_ENGAGEMENT_SQL,
    "filter_domain": reports.FILTER_DOMAIN_SQL,
    "monthly_trend": reports.MONTHLY_TREND_SQL,
    "duration_class_summary": reports.DURATION_CLASS_SUMMARY_SQL,
    "category_monthly": reports.CATEGORY_MONTHLY_SQL,
    "channel_top_videos": reports.CHANNEL_TOP_VIDEOS_SQL,
    "check_average": reports.CHECK_AVERAGE_SQL,
    "quality_summary": reports.QUALITY_SUMMARY_SQL,
    "filter_videos": reports.FILTER_VIDEOS_SQL,
}


SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {s: duck(sf_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, cons, name, scale):
    df = getattr(jobs, name)(spark, sf_dir(scale))
    assert_same(df, cons[scale], CASES[name])

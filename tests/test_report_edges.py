"""Report operators on empty input, ties and the average check's levels."""

import datetime as dt

from clipyard.operators import enrich, reports
from clipyard.schemas import STAGING

AS_OF = dt.datetime(2024, 6, 1, 0, 5)


def _core(spark, rows):
    return enrich.enrich(spark.createDataFrame(rows, STAGING), AS_OF)


def _video(vid, views, title="plain", published=dt.datetime(2024, 5, 20), channel="@c"):
    return (vid, channel, title, published, "PT1M", views, 1, 0)


def test_empty_core(spark):
    core = _core(spark, [])
    kpi = reports.kpi_summary(core).collect()
    assert [tuple(r) for r in kpi] == [(0, 0, None, 0)]
    assert reports.trending_summary(core).count() == 0
    assert reports.top_by_views(core).count() == 0
    assert reports.daily_timeline(core).count() == 0
    row = reports.filter_domain(core).first()
    assert row.min_date is None and row.categories == []
    assert tuple(reports.check_average(core).first()) == (None, "fail")
    q = reports.quality_summary(core, AS_OF).first()
    assert q.total_rows == 0 and q.completeness == 0.0


def test_ties_and_levels(spark):
    rows = [
        _video("a", 500, published=dt.datetime(2024, 5, 10)),
        _video("b", 500, published=None),
        _video("c", 500, published=dt.datetime(2024, 5, 12)),
        _video("d", 50, title="Gaming night"),
    ]
    core = _core(spark, rows)
    top = [r.video_id for r in reports.top_by_views(core, 3).orderBy("rank").collect()]
    assert top == ["b", "c", "a"]          # NULL date first, then newer
    dist = {r.content_category: (r.video_count, r.rank) for r in reports.category_distribution(core).collect()}
    assert dist == {"Entertainment": (3, 1), "Gaming": (1, 2)}
    assert reports.check_average(core).first().outcome == "warn"      # mean 387.5
    high = _core(spark, [_video("e", 5000)])
    assert reports.check_average(high).first().outcome == "pass"
    low = _core(spark, [_video("f", 100)])
    assert reports.check_average(low).first().outcome == "fail"       # at most 100 fails

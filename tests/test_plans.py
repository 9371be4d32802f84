"""Physical plans keep the shapes the operators are written for."""

from tagatlas.operators import geo
from tagatlas.operators.counting import word_count
from tagatlas.plans.line_queries import line_tag_counts
from tagatlas.sources.photo_records import usable_geotags
from tests.helpers import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read(spark, name):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/{name}.parquet")


def test_record_split_runs_once_per_row(spark):
    plan = _plan(usable_geotags(_read(spark, "photo_lines")))
    assert plan.count("split(") == 1


def test_word_count_combines_before_the_shuffle(spark):
    plan = _plan(word_count(_read(spark, "text_lines")))
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.rindex("partial_count")


def test_box_filter_reaches_the_scan(spark):
    plan = _plan(geo.bbox_filter(_read(spark, "photos").select("photo_id", "longitude", "latitude"),
                                 (-30, -20, 60, 55)))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan
    assert "GreaterThanOrEqual(latitude,-20.0)" in plan


def test_line_job_stays_in_the_jvm(spark):
    plan = _plan(line_tag_counts(_read(spark, "photo_lines"), _read(spark, "country_boxes")))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan

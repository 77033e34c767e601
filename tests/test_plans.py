"""Physical plan shape: JVM-only expressions, pushed filters, bounded top-k."""

from reviewlens.plans import epoch, rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf0001):
    for df in (epoch.top_words_per_year(spark, sf0001), epoch.product_yearly_avg_score(spark, sf0001),
               epoch.product_pair_common_users(spark, sf0001)):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_words_limits_each_group_before_shuffling(spark, sf0001):
    df = epoch.top_words_per_year(spark, sf0001)
    df._jdf.queryExecution().optimizedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_row_filters_reach_the_scan(spark, sf0001):
    text = plan(rows.filter_year_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(review_time), GreaterThanOrEqual(review_time,1041379200)" in text

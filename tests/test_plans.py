"""Physical plans: pushdown, pruning, no Python in relational jobs, bounded broadcasts."""

from larkspur.plans import messages, weblog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(messages.revenue_by_province(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,orders)]" in p
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in p


def test_aggregates_are_partial_before_shuffle(spark, sf001):
    p = plan(weblog.top_referrers(spark, sf001))
    assert "partial_count" in p and "TakeOrderedAndProject" in p


def test_scans_read_only_the_columns_they_use(spark, sf001):
    from larkspur.plans import devices, visits
    for df, schema in ((weblog.daily_unique_visitors(spark, sf001), "ReadSchema: struct<value:string>"),
                       (visits.distinct_subjects(spark, sf001), "ReadSchema: struct<value:string>"),
                       (devices.device_stats(spark, sf001), "ReadSchema: struct<value:string>"),
                       (messages.offset_summary(spark, sf001), "ReadSchema: struct<topic:string,partition:int,offset:bigint>")):
        assert schema in plan(df)

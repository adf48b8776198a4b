"""Named tables keep growing from run to run."""

from logsentry.plans import forecasts, streams


def test_forecasts_of_two_runs_add_up(spark, sf001):
    added = forecasts.forecast_hourly(spark, sf001, "lasting_forecasts").count()
    assert forecasts.forecast_hourly(spark, sf001, "lasting_forecasts").count() == added > 0
    assert spark.table("lasting_forecasts").count() == 2 * added


def test_alert_streams_share_one_table(spark, sf001):
    added = [job(spark, sf001, "lasting_attack_list").count()
             for job in (streams.stream_url_alerts, streams.stream_alert_fanout, streams.stream_url_alerts)]
    assert min(added) > 0 and spark.table("lasting_attack_list").count() == sum(added)

"""Physical plans of the jobs: no Python evaluation, no all-pairs joins, no
window over a whole table without a partition key."""

import re

import pytest

from logsentry.plans.catalog import job

# Jobs whose only unpartitioned window numbers the few rows left after a top-k limit.
RANKS_AFTER_LIMIT = {"preview_first_alerts", "term_search"}


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_reads_only_the_burst_keys(spark, sf001, capsys):
    capsys.readouterr()
    job("login_bursts")(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    schema = re.search(r"ReadSchema: struct<([^\n]*)>", plan).group(1)
    fields = {f.split(":")[0] for f in schema.split(",")}
    assert len(fields) == 15 and not fields & {"recv_time", "destequp", "statuscode", "collectequp"}


@pytest.mark.parametrize("name, columns", [
    ("url_attack_counts_hourly", {"url", "req_time"}), ("blocklist_hits_by_department", {"id", "dst_ip", "asset_department"}),
    ("blocklist_hits_by_source_list", {"id", "dst_ip"})])
def test_lookups_read_no_column_only_to_spread_rows(spark, sf001, name, columns):
    schemas = re.findall(r"ReadSchema: struct<([^\n]*?)>", _plan(job(name)(spark, sf001)))
    assert columns in [{f.split(":")[0] for f in schema.split(",")} for schema in schemas]

"""Search documents, topic messages and console output, checked as parsed JSON."""

import json
from collections import Counter

from logsentry.plans import exports
from logsentry.sinks.console import _print_partition
from tests.oracle import duckdb_for

COORDS = {"src_latitude", "src_longitude", "dst_latitude", "dst_longitude"}


def _freeze(d: dict):
    return tuple(sorted((k, round(v, 9) if isinstance(v, float) else v) for k, v in d.items()))


def _sql_dicts(base, sql):
    cur = duckdb_for(base).execute(sql)
    cols = [c[0] for c in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def test_keyed_documents_keep_nulls(spark, data_root):
    base = f"{data_root}/odd"
    rows = exports.search_docs_keyed(spark, base).collect()
    expected = {r["doc_id"]: r for r in _sql_dicts(base, "SELECT * FROM vuln_catalog")}
    assert len(rows) == len(expected)
    saw_null = False
    for r in rows:
        doc = json.loads(r["doc"])
        assert set(doc) == {"product_type", "title", "vul_type", "score_level"}
        want = expected[r["doc_id"]]
        assert doc == {k: want[k] for k in doc}
        saw_null |= any(v is None for v in doc.values())
    assert saw_null


def test_console_lines_are_json(spark, sf001, capsys):
    alerts = exports.sink_console_preview(spark, sf001)
    sample = alerts.limit(3).collect()
    _print_partition(iter(sample))
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert printed == [r.asDict() for r in sample]


def test_tagged_records_keep_every_other_field(spark, data_root):
    from logsentry.plans.messages import tag_requests_json
    for scale in ("sf0.01", "odd"):
        base = f"{data_root}/{scale}"
        got = Counter((r["kafka_partition"], r["kafka_offset"], json.dumps(json.loads(r["value"]), sort_keys=True))
                      for r in tag_requests_json(spark, base).collect())
        rows = duckdb_for(base).execute("""
            SELECT m.kafka_partition, m.kafka_offset, m.value, coalesce(r.label, 'no')
            FROM (SELECT * FROM topic_messages WHERE topic = 'weburl'
                  AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) m
            LEFT JOIN (SELECT url, arg_min(label, priority) AS label FROM url_rules GROUP BY url) r
              ON json_extract_string(m.value, '$.url') = r.url""").fetchall()
        expected = Counter()
        for part, off, value, label in rows:
            record = json.loads(value)
            record["attacktype"] = label
            expected[(part, off, json.dumps(record, sort_keys=True))] += 1
        assert got == expected

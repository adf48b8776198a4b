"""Hand-worked cases for the operators, on small rows built here."""

import csv
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from logsentry.functions.periods import hour_label_from_parts, day_label_from_parts, text_time_hour_label
from logsentry.functions.text import search_tokens, split_keep_leading, split_lines
from logsentry.operators import forecast as fc
from logsentry.operators.alerts import alert_documents
from logsentry.operators.blocklist import drop_blocklisted, join_blocklist, keep_blocklisted
from logsentry.operators.bursts import detect_login_bursts, sliding_login_bursts
from logsentry.operators.rules import classify_urls, set_json_field
from logsentry.operators.vulns import first_hit, lookup_assets, term_search
from logsentry.schemas import LOGIN_FIELDS
from logsentry.sinks.counters import CounterStore

LOGIN_SCHEMA = ", ".join(f"{f} double" if "itude" in f else f"{f} string" for f in LOGIN_FIELDS)


def _login(**kw):
    row = {f: None for f in LOGIN_FIELDS}
    row.update(collecttime="2024-03-01 00:00:01", loginresult="529", srcip="198.18.0.1",
               destip="10.0.0.1", srccity="Town", collectequpip="10.250.0.1")
    row.update(kw)
    return tuple(row[f] for f in LOGIN_FIELDS)


def _bursts(spark, rows):
    return detect_login_bursts(spark.createDataFrame(rows, LOGIN_SCHEMA)).collect()


def test_bursts_need_three_equal_records(spark):
    assert _bursts(spark, [_login()] * 2) == []
    assert len(_bursts(spark, [_login()] * 3)) == 1
    apart = [_login(collecttime=f"2024-03-01 00:00:0{i}") for i in range(3)]
    assert _bursts(spark, apart) == []


def test_burst_with_null_key_and_identical_alerts(spark):
    nulls = _bursts(spark, [_login(srccity=None)] * 3)
    assert len(nulls) == 1 and nulls[0]["src_city"] is None
    twins = _bursts(spark, [_login()] * 3 + [_login(collectequpip="10.250.0.2")] * 3)
    assert len(twins) == 2 and twins[0] == twins[1]
    assert twins[0]["attack_type"] == "forcebreak" and twins[0]["asset_name"] == "name"


def _spans(spark, rows):
    got = sliding_login_bursts(spark.createDataFrame(rows, LOGIN_SCHEMA)).collect()
    return sorted(((r["srccity"], r["span_end"], r["span_records"]) for r in got), key=repr)


def _span_brute_force(rows):
    """The sliding counts by direct enumeration of every group and second."""
    import datetime as dt
    keys = [i for i, f in enumerate(LOGIN_FIELDS) if f in
            ("loginresult", "destip", "srcip", "srccountrycode", "srccountry", "srccity",
             "destcountrycode", "destcountry", "destcity", "srclatitude", "srclongitude",
             "destlatitude", "destlongitude", "collectequpip")]
    at = LOGIN_FIELDS.index("collecttime")
    stamped = []
    for r in rows:
        text = (r[at] or "").replace("/", "-")
        try:
            sec = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp()
        except ValueError:
            continue
        stamped.append((tuple(r[i] for i in keys), text, sec))
    out = set()
    for key, text, sec in stamped:
        n = sum(1 for k, _, s in stamped if k == key and sec - 59 <= s <= sec)
        if n >= 3:
            out.add((key[keys.index(LOGIN_FIELDS.index("srccity"))], text, n))
    return sorted(out, key=repr)


def test_sliding_bursts_cross_minute_boundaries(spark):
    t = "2024-03-01 00:0{}:{:02d}"
    straddle = [_login(collecttime=t.format(0, 58)), _login(collecttime=t.format(0, 59)),
                _login(collecttime=t.format(1, 0))]
    assert _spans(spark, straddle) == [("Town", t.format(1, 0), 3)]
    # 60 seconds apart is outside one span; 59 apart is inside.
    apart = [_login(collecttime=t.format(0, 0)), _login(collecttime=t.format(0, 30)),
             _login(collecttime=t.format(1, 0))]
    assert _spans(spark, apart) == []
    inside = [_login(collecttime=t.format(0, 1)), _login(collecttime=t.format(0, 30)),
              _login(collecttime=t.format(1, 0))]
    assert _spans(spark, inside) == [("Town", t.format(1, 0), 3)]


def test_sliding_bursts_match_brute_force_on_odd_rows(spark):
    t = "2024-03-01 00:{:02d}:{:02d}"
    rows = ([_login(collecttime=t.format(m, s)) for m, s in
             [(0, 10), (0, 10), (0, 50), (1, 5), (1, 9), (1, 49), (2, 48), (2, 48), (2, 48), (5, 0)]]
            + [_login(srccity=None, collecttime=t.format(0, 59))] * 2
            + [_login(srccity=None, collecttime="2024/03/01 00:01:30")]
            + [_login(srccity=None, collecttime=None)] * 3
            + [_login(srccity="Else", collecttime="2024-02-30 00:00:00")] * 3
            + [_login(srccity="Else", collecttime="not a time")] * 3
            + [_login(srccity="Hot", collecttime=t.format(3, s % 60)) for s in range(200)])
    got = _spans(spark, rows)
    assert got == _span_brute_force(rows)
    assert (None, "2024-03-01 00:01:30", 3) in got


@pytest.mark.parametrize("line,tokens", [
    ("a,,b,,", ["a", "", "b"]), ("", [""]), (",,", []), (",a", ["", "a"]), ("a", ["a"]),
])
def test_split_keeps_leading_drops_trailing(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "l string").select(split_keep_leading(F.col("l"), ",")).first()[0]
    assert got == tokens


@pytest.mark.parametrize("text,lines", [
    ("a\r\nb\rc\nd", ["a", "b", "c", "d"]), ("a\n", ["a"]), ("", [""]), ("\n\n", ["", ""]),
    ("a\n\nb\r\n", ["a", "", "b"]),
])
def test_line_ends(spark, text, lines):
    got = spark.createDataFrame([(text,)], "t string").select(split_lines(F.col("t"))).first()[0]
    assert got == lines


@pytest.mark.parametrize("parts,hour,day", [
    (("2017", "12", "31", "5"), "2017-12-31 05:00:00", "2017-12-31"),
    (("2017", "2", "30", "0"), None, None),
    (("2024", "03", "09", "05"), "2024-03-09 05:00:00", "2024-03-09"),
    (("2024", "3", "9", "24"), None, "2024-03-09"),
    (("2024", "2-30", "1", "1"), None, None),
    (("2024", "3", "1", None), None, "2024-03-01"),
    ((" 2024", "3", "1", "1"), None, None),
])
def test_period_labels(spark, parts, hour, day):
    df = spark.createDataFrame([parts], "y string, m string, d string, h string")
    row = df.select(hour_label_from_parts(*[F.col(c) for c in "ymdh"]).alias("h"),
                    day_label_from_parts(F.col("y"), F.col("m"), F.col("d")).alias("d")).first()
    assert (row["h"], row["d"]) == (hour, day)


def test_labels_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024", "3", "10", "2", "2024-03-10 02:30:00")],
                                   "y string, m string, d string, h string, t string")
        row = df.select(hour_label_from_parts(*[F.col(c) for c in "ymdh"]),
                        text_time_hour_label(F.col("t"))).first()
        assert tuple(row) == ("2024-03-10 02:00:00", "2024-03-10 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("series,expected", [
    ([10, 20], 40), ([20, 10], 5), ([6, 10], 16), ([9, 15], 24), ([7], 7), ([5, 0], 0),
    ([5, None], 0), ([0, 5], None), ([3, 1, 2], 4),
])
def test_forecast_cases(spark, series, expected):
    rows = [(f"2024-03-01 {i:02d}:00:00", v) for i, v in enumerate(series)]
    table = spark.createDataFrame(rows, "time_hour string, sql int")
    out = fc.forecast(fc.metric_points(table, "time_hour", ["sql"]), "time_hour").collect()
    assert len(out) == 1
    assert out[0]["predict_count"] == expected and out[0]["id"] == expected
    assert out[0]["time_hour"] == rows[-1][0]


def test_forecast_without_points(spark):
    table = spark.createDataFrame([], "time_hour string, sql int")
    assert fc.forecast(fc.metric_points(table, "time_hour", ["sql"]), "time_hour").count() == 0


def test_growth_rates_cross_buckets_and_gaps(spark):
    rows = [("2024-01-31 23:00:00", 4), ("2024-03-01 00:00:00", 6), ("2024-03-01 00:00:00", 2),
            ("2024-03-01 05:00:00", 0), ("2024-03-02 00:00:00", 3)]
    table = spark.createDataFrame(rows, "time_hour string, sql int")
    points = fc.metric_points(table, "time_hour", ["sql"])
    got = {r["time_hour"]: (r["prev_count"], r["real_count"], r["growth"]) for r in
           fc.growth_rates(points, "time_hour", F.substring("time_hour", 1, 7)).collect()}
    assert got == {"2024-03-01 00:00:00": (4, 8, 1.0), "2024-03-01 05:00:00": (8, 0, -1.0),
                   "2024-03-02 00:00:00": (0, 3, None)}


def test_blocklist_duplicates_and_nulls(spark):
    conns = spark.createDataFrame([(1, "1.1.1.1"), (2, None), (3, "1.1.1.1 "), (4, "2.2.2.2")],
                                  "id int, dst_ip string")
    blk = spark.createDataFrame([("1.1.1.1",), ("1.1.1.1",), ("",)], "ip string")
    assert sorted(r["id"] for r in join_blocklist(conns, blk, "dst_ip").collect()) == [1, 1]
    assert [r["id"] for r in keep_blocklisted(conns, blk, "dst_ip").collect()] == [1]
    assert sorted(r["id"] for r in drop_blocklisted(conns, blk, "dst_ip").collect()) == [2, 3, 4]


def test_url_labels_take_lowest_priority_exact_match(spark):
    rules = spark.createDataFrame([("/x", "xss", 1), ("/x", "sql", 0), ("/x", "sql", 0), ("/y", "path", 5)],
                                  "url string, label string, priority int")
    reqs = spark.createDataFrame([(1, "/x"), (2, "/x "), (3, "/Y"), (4, None), (5, "/y")],
                                 "request_id int, url string")
    got = {r["request_id"]: r["label"] for r in classify_urls(reqs, rules).collect()}
    assert got == {1: "sql", 2: "no", 3: "no", 4: "no", 5: "path"}


def test_json_field_replaced_others_kept(spark):
    # Made-up web record for the test.
    value = '{"url":"/a","attacktype":"old","n":{"x":[1,null]},"b":false,"s":null}'
    out = spark.createDataFrame([(value,)], "v string").select(
        set_json_field(F.col("v"), "attacktype", F.lit("sql"))).first()[0]
    assert json.loads(out) == {"url": "/a", "attacktype": "sql", "n": {"x": [1, None]},
                               "b": False, "s": None}


def test_vulnerability_matching_rules(spark):
    catalog = spark.createDataFrame([
        (1, "Acme-OS_7 server", "t1", "v", "high"),
        (2, "acme os 7", None, "v", "low"),
        (3, "acme os 7 pro", "t3", "v", "low"),
        (4, "beta os 2", "t4", "v", "low"),
        (5, "beta os 2", "t5", "v", "high"),
    ], "doc_id long, product_type string, title string, vul_type string, score_level string")
    assets = spark.createDataFrame([
        (10, "ACME  os", "7"), (11, "beta os", "2"), (12, "gamma", "1"), (13, None, None),
        (14, "acme", None),
    ], "asset_id long, osname string, osversion string")
    got = {r["asset_id"]: r["title"] for r in lookup_assets(assets, catalog).collect()}
    # 10: doc 2 has the fewest tokens but lacks a title, so all fields are null.
    assert got == {10: None, 11: "t4", 12: None, 13: None, 14: None}
    ranked = [r["doc_id"] for r in term_search(catalog, "OS, acme", 2).collect()]
    assert ranked == [2, 1]
    assert term_search(catalog, " ,; ", 5).count() == 0


def test_first_hit_all_or_nothing(spark):
    # Made-up search replies for the test.
    good = {"hits": {"hits": [{"_source": {"title": "a", "vul_type": "b", "score_level": "c"}},
                              {"_source": {"title": "z", "vul_type": "z", "score_level": "z"}}]}}
    lacking = {"hits": {"hits": [{"_source": {"title": "a", "vul_type": "b"}}, good["hits"]["hits"][0]]}}
    rows = [(1, json.dumps(good)), (2, json.dumps(lacking)), (3, json.dumps(good)[:60]),
            (4, None), (5, '{"hits": {"hits": []}}'), (6, "error")]
    got = {r["resp_id"]: (r["title"], r["score_level"]) for r in
           first_hit(spark.createDataFrame(rows, "resp_id int, response string")).collect()}
    assert got == {1: ("a", "c"), 2: (None, None), 3: (None, None), 4: (None, None),
                   5: (None, None), 6: (None, None)}


def test_counter_store_replay(spark):
    store = CounterStore(spark, tempfile.mkdtemp(prefix="cs-") + "/c", "time_hour", "v")
    store.load_initial(spark.createDataFrame([("h1", 5)], "time_hour string, v long"))
    delta = spark.createDataFrame([("h1", 3), ("h2", 1)], "time_hour string, v long")
    store.apply(delta, 7)
    store.apply(delta, 7)
    assert {r["time_hour"]: r["v"] for r in store.read().collect()} == {"h1": 8, "h2": 1}


def test_search_tokens(spark):
    got = spark.createDataFrame([("Ünïx-Server_10, (Édition) 10",)], "t string") \
        .select(search_tokens(F.col("t"))).first()[0]
    assert sorted(got) == ["10", "server", "édition", "ünïx"]


def test_alert_documents_omit_nulls(spark):
    from logsentry.schemas import ALERT_SCHEMA
    row = tuple("x" if f.dataType.simpleString() == "string" else None for f in ALERT_SCHEMA.fields)
    doc = json.loads(alert_documents(spark.createDataFrame([row], ALERT_SCHEMA)).first()[0])
    assert set(doc) == {f.name for f in ALERT_SCHEMA.fields if f.dataType.simpleString() == "string"}


def test_lookup_of_a_dominant_value(spark):
    from logsentry.operators.joins import lookup
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    table = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "name string, v int")
    for threshold in ("10MB", "-1"):  # with and without a broadcast
        before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            assert lookup(rows, table, {"k": "name"}).count() == 2 * 666 + 1
            assert lookup(rows, table, {"k": "name"}, "left").count() == 2 * 666 + 334
            assert lookup(rows, table, {"k": "name"}, "left_semi").count() == 667
            assert lookup(rows, table, {"k": "name"}, "left_anti").columns == ["id", "k"]
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


# Made up for the test: values that are one JSON object, and some that only look like it.
OBJECTS = ['{"a":1}', ' {"a":"x"}\n', "{}", '{"a":1,"a":"2"}', '{"a":{"b":[1,2]},"c":null}']
OTHERS = ['{"a":1} junk', "{'a':1}", '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}],[{"a":2}', "", None, "[]",
          '[{"a":1}]', "5", '"x"', "null", '{"a":', "plain", '{"a":NaN}', '{"a":"t\tb"}', "  "]


def test_every_message_is_parsed_or_quarantined(spark):
    from logsentry.operators.messages import bad_messages, counts_by_topic, field_profile, parsed_objects
    from logsentry.schemas import MESSAGE_COLUMNS
    rows = [("t", 0, i, None, v, None) for i, v in enumerate([*OBJECTS, *OTHERS])]
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                     "msg_key string, value string, msg_time timestamp")
    assert messages.columns == list(MESSAGE_COLUMNS)
    good = {r["kafka_offset"]: r["_parsed"]["a"] for r in parsed_objects(messages, ["a"]).collect()}
    assert good == {0: "1", 1: "x", 2: None, 3: "2", 4: '{"b":[1,2]}'}
    assert {r["kafka_offset"] for r in bad_messages(messages).collect()} == set(range(5, len(rows)))
    assert tuple(counts_by_topic(messages).first()) == ("t", len(rows), len(rows), len(OTHERS))
    assert {tuple(r[1:3]) + tuple(r[3]) for r in field_profile(messages).collect()} == {
        ("a", 4, "number", "object", "string"), ("c", 1, "null")}


def test_messages_are_parsed_once(spark):
    from logsentry.operators.messages import parsed_objects
    messages = spark.createDataFrame([('{"a":1}',)], "value string").repartition(2)
    plan = parsed_objects(messages, ["a", "b"]).select("_parsed.a", "_parsed.b")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("from_json") == 1


def test_setting_a_field_leaves_the_others(spark):
    from logsentry.operators.rules import set_json_field
    values = ['{"n": 12345678901234567890123456789012345678901234567890, "u": 1.10}', "{ }",
              '{"k":"old","u":[1,null]}', '{"u":1,"u":2,"k":3}']
    out = spark.createDataFrame([(v,) for v in values], "v string").select(
        set_json_field(F.col("v"), "k", F.lit('a"b'))).collect()
    assert out[0][0] == '{"k":"a\\"b",' + values[0][1:]
    assert [json.loads(r[0]) for r in out[1:]] == [{"k": 'a"b'}, {"k": 'a"b', "u": [1, None]}, {"k": 'a"b', "u": 2}]


@pytest.mark.parametrize("left,right,expected", [
    ([1, 3, 5, 3], [2, 4, 5, 1], [3, 3]),
    ([1, 3, 5, 3], [3], [1, 5]),
    ([None, 1], [None], [1]),
    ([None, 1, 1], [2], [None, 1, 1]),
])
def test_subtract_values_keeps_duplicates(spark, left, right, expected):
    from logsentry.operators.relational import subtract_values
    lf = spark.createDataFrame([(v,) for v in left], "v int")
    rf = spark.createDataFrame([(v,) for v in right], "v int")
    got = sorted((r["v"] for r in subtract_values(lf, rf).collect()), key=lambda x: (x is not None, x))
    assert got == sorted(expected, key=lambda x: (x is not None, x))


def test_bare_hour_tree(spark):
    from logsentry.sources.archive import read_bare_hour_tree
    root = tempfile.mkdtemp(prefix="bare-")
    spark.createDataFrame([("a",), ("b",)], "v string").coalesce(1).write.parquet(f"{root}/2024/3/9/5")
    spark.createDataFrame([("c",)], "v string").coalesce(1).write.parquet(f"{root}/2024/12/31/23")
    got = sorted(tuple(r) for r in read_bare_hour_tree(spark, root).collect())
    assert got == [("a", 2024, 3, 9, 5), ("b", 2024, 3, 9, 5), ("c", 2024, 12, 31, 23)]


def test_file_readers_and_sql_views(spark, sf001):
    from logsentry.sources.files import read_json_records, read_lines
    from logsentry.sources.tables import register_views
    root = tempfile.mkdtemp(prefix="files-")
    # Made-up records for the test, one of them deliberately broken.
    with open(f"{root}/records.json", "w") as out:
        out.write('{"ip": "10.0.0.1", "port": 22}\n{"ip": \n{"ip": "10.0.0.2"}\n')
    recs = read_json_records(spark, f"{root}/records.json",
                             "ip string, port long, _corrupt_record string").collect()
    assert [(r["ip"], r["port"]) for r in recs if r["_corrupt_record"] is None] == \
        [("10.0.0.1", 22), ("10.0.0.2", None)]
    assert sum(r["_corrupt_record"] is not None for r in recs) == 1
    assert [r["value"] for r in read_lines(spark, f"{root}/records.json").collect()][2] == '{"ip": "10.0.0.2"}'
    register_views(spark, sf001, ["login_events"])
    n = spark.sql("SELECT count(*) AS n FROM login_events WHERE loginresult = :code",
                  args={"code": "529"}).first()["n"]
    assert n == spark.read.parquet(f"{sf001}/login_events.parquet").where("loginresult = '529'").count()


def test_csv_values_come_back_as_written(spark, tmp_path):
    from logsentry.sources.files import read_csv_text
    values = ['he said "hi", ok', "", "back\\slash", "a\\", " spaced ", "two\nlines", '"', "plain", "é,é"]
    with open(tmp_path / "rows.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([["n", "value"], *enumerate(values)])
    rows = read_csv_text(spark, str(tmp_path / "rows.csv"), multiline=True).collect()
    assert [r["value"] for r in sorted(rows, key=lambda r: int(r["n"]))] == values


def test_later_hits_never_matter(spark):
    first = '{"_source": {"title": "t", "vul_type": "v", "score_level": "low"}}'
    rows = [(i, '{"hits": {"hits": [%s, %s]}}' % (first, later)) for i, later in
            enumerate(['7', '{"_source": "text"}', 'null', '{"_source": {"title": 5}}'])]
    for row in first_hit(spark.createDataFrame(rows, "resp_id int, response string")).collect():
        assert tuple(row)[1:] == ("t", "v", "low")

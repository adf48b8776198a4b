"""Column lists and types shared by the jobs.

The names below are the field names of the logon, alert, network and web
records as the collectors and the alert table spell them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a Windows logon record, in archive order.
LOGIN_FIELDS = [
    "collecttime", "loginresult", "statuscode", "srcip", "destip",
    "srccountrycode", "srccountry", "srccity", "destcountrycode", "destcountry",
    "destcity", "srclatitude", "srclongitude", "destlatitude", "destlongitude",
    "collectequpip", "collectequp", "destequp",
]
COORDINATE_FIELDS = ["srclatitude", "srclongitude", "destlatitude", "destlongitude"]

# The 15 keys that must agree for logon records to form one burst.
BURST_KEYS = [
    "loginresult", "collecttime", "destip", "srcip", "srccountrycode",
    "srccountry", "srccity", "destcountrycode", "destcountry", "destcity",
    "srclatitude", "srclongitude", "destlatitude", "destlongitude",
    "collectequpip",
]

# The alert row written to the attack list, in column order.
ALERT_COLUMNS = [
    "id", "attack_time", "dst_ip", "src_ip", "attack_type",
    "src_country_code", "src_country", "src_city",
    "dst_country_code", "dst_country", "dst_city",
    "src_latitude", "src_longitude", "dst_latitude", "dst_longitude",
    "end_time", "asset_id", "asset_name", "alert_level",
]
ALERT_DOUBLE_COLUMNS = ["src_latitude", "src_longitude", "dst_latitude", "dst_longitude"]

ALERT_SCHEMA = T.StructType([
    T.StructField(name, T.DoubleType() if name in ALERT_DOUBLE_COLUMNS else T.StringType())
    for name in ALERT_COLUMNS
])

# The 17 fields a network alert message carries: the alert row without
# id and attack_type.
NET_ALERT_FIELDS = [c for c in ALERT_COLUMNS if c not in ("id", "attack_type")]

# Fields of a web request message and of a network flow message.
WEBURL_FIELDS = ["url", "src_ip", "dst_ip", "time", "method", "attacktype"]
NETSTDS_FIELDS = ["ip", "port", "proto", "bytes", "time"]

# Attack labels of the URL rules, by priority: a URL listed under several
# labels takes the first one in this order.
URL_LABELS = ["sql", "xss", "file", "command", "struts", "path", "fuzzy"]

# The attack metrics kept per hour and per day.
METRICS = ["mal_operation", "forcebreak", "sql", "xss", "file", "command"]

# The labels of labelled security events.
INTRUSION_LABELS = ["mal_operation", "forcebreak", "sql", "xss", "normal"]

FORECAST_COLUMNS = ["id", "business_sys", "time_hour", "attack_type", "real_count", "predict_count"]

MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "msg_time"]

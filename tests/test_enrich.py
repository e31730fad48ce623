from pyspark.sql import functions as F

from logmill.functions.net import ipv4_to_long
from logmill.operators.enrich import block_key, enrich_geo, enrich_user_agent, load_rules


def ranges_df(spark):
    rows = [
        (3221225984, 3221226239, "Testland", "Alpha", 10.0, 20.0),   # 192.0.2.0/24
        (3325256704, 3325256959, "Otherland", None, -90.0, 180.0),   # 198.51.100.0/24
        (167772160, 167837695, "Spanland", "Wide", 1.0, 2.0),       # 10.0.0.0 - 10.0.255.255
        (167837696, 184549375, "Bigland", "Huge", 3.0, 4.0),        # 10.1.0.0 - 10.255.255.255
    ]
    return spark.createDataFrame(rows, "ip_start BIGINT, ip_end BIGINT, country_name STRING, "
                                       "city_name STRING, lat DOUBLE, lon DOUBLE")


def events_df(spark, ips):
    return spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "line_id BIGINT, clientip STRING")


def test_ipv4_to_long(spark):
    df = spark.createDataFrame([("192.0.2.7",), ("255.255.255.255",), ("256.1.1.1",), ("2001:db8::1",),
                                ("1.2.3",), (None,), ("01.2.3.4",)], "ip STRING")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [3221225991, 4294967295, None, None, None, None, 16909060]


def test_geo_hits_misses_and_bounds(spark):
    ips = ["192.0.2.0", "192.0.2.255", "192.0.3.0", "198.51.100.9", "2001:db8::1", "127.0.0.1",
           "10.0.255.255", "10.1.0.0", "10.200.3.4", None, "192.0.2.7"]
    for limit in ("10m", "-1"):  # broadcast and shuffled joins agree
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        out = {r["line_id"]: r for r in enrich_geo(events_df(spark, ips), ranges_df(spark)).collect()}
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert len(out) == len(ips)
        assert out[0]["country_name"] == "Testland" and out[0]["geo_ip"] == "192.0.2.0"
        assert out[1]["city_name"] == "Alpha"
        assert out[2]["geo_ip"] is None and out[2]["country_name"] is None
        assert out[3]["city_name"] is None and out[3]["geo_ip"] == "198.51.100.9"
        assert out[4]["geo_ip"] is None and out[5]["geo_ip"] is None and out[9]["geo_ip"] is None
        assert out[6]["country_name"] == "Spanland" and out[7]["country_name"] == "Bigland"
        assert out[8]["city_name"] == "Huge"


def rules_df(spark):
    rows = [(10, "device", "[Bb]ot|[Ss]pider", "Spider"), (20, "device", "iPhone|Android.*Mobile", "Smartphone"),
            (30, "device", "Android", "Tablet"), (40, "os", "Android", "Android"),
            (50, "os", "Windows NT 10\\.0", "Windows 10"), (60, "os", "Windows NT", "Windows")]
    return spark.createDataFrame(rows, "priority INT, attribute STRING, pattern STRING, value STRING")


def test_user_agent_rules_in_priority_order(spark):
    agents = ["Mozilla/5.0 (Linux; Android 13) Mobile Safari Googlebot", "Mozilla (Android 12) Mobile",
              "Mozilla (Android 12)", "Mozilla (Windows NT 10.0; Win64)", "Mozilla (Windows NT 6.1)",
              None, "", "curl/8.0"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(agents)], "line_id BIGINT, agent STRING")
    got = {r["line_id"]: (r["device"], r["os"]) for r in enrich_user_agent(df, rules_df(spark)).collect()}
    assert got == {0: ("Spider", "Android"), 1: ("Smartphone", "Android"), 2: ("Tablet", "Android"),
                   3: ("Other", "Windows 10"), 4: ("Other", "Windows"), 5: ("Other", "Other"),
                   6: ("Other", "Other"), 7: ("Other", "Other")}


def test_rule_chunks_keep_priority(spark, monkeypatch):
    import logmill.operators.enrich as E
    monkeypatch.setattr(E, "RULE_CHUNK", 1)
    df = spark.createDataFrame([(0, "Mozilla (Android 12) Mobile")], "line_id BIGINT, agent STRING")
    r = enrich_user_agent(df, rules_df(spark)).first()
    assert (r["device"], r["os"]) == ("Smartphone", "Android")


def test_events_without_an_address_spread_over_keys(spark):
    events = events_df(spark, [None] * 50 + ["::1"] * 50)
    keys = events.select(block_key(events, ipv4_to_long(F.col("clientip"))).alias("k"))
    assert keys.distinct().count() == 100 and keys.filter("k >= 0").count() == 0


def test_any_number_of_rules(spark):
    rules = spark.range(12_000).selectExpr("cast(id as int) priority", "'device' attribute", "concat('^x', id, '$') pattern", "'v' value")
    assert len(load_rules(rules)["device"]) == 12_000

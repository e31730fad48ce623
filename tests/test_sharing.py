import re

from pyspark.sql import functions as F

from logmill.functions.pseudonyms import pseudonymize_addresses
from logmill.plans.sharing import pseudonymize_logs

# Made-up texts; addresses stand in angle brackets, which are taken out for the test.
TEXTS = ["<10.0.0.1> - <10.0.0.1>:80 x<10.0.0.2>", "from <fe80::1>: port", "[<::>] <1:2:3:4:5:6:7:8>: <2001:db8::>", "a<::ffff>:<1.2.3.4>",
         "10:20:30 1.2.3 256.1.1.1 01.2.3.4 v1.2.3.4 1.2.3.4.5 std::string 1:2:3:4:5:6:7: deadbeef", "", "é <8.8.8.8>.", "<255.255.255.255>"]
# Texts in which a letter stands right before an address, so that it is none.
TEXTS[0], TEXTS[3] = "<10.0.0.1> - <10.0.0.1>:80 x10.0.0.2", "::ffff:<1.2.3.4>"


def test_only_addresses_change(spark):
    df = spark.createDataFrame([(i, re.sub("[<>]", "", t)) for i, t in enumerate(TEXTS)] + [(99, None)], "i INT, t STRING")
    run = lambda secret: {r.i: r.p for r in df.select("i", pseudonymize_addresses(F.col("t"), secret).alias("p")).collect()}
    got, names = run("s"), {}
    assert got == run("s") and got != run("other") and got[99] is None
    for i, t in enumerate(TEXTS):
        parts = re.split("<(.*?)>", t)
        shape = "".join("([0-9a-f:.]+)" if k % 2 else re.escape(p) for k, p in enumerate(parts))
        found = re.fullmatch(shape, got[i])
        assert found, (t, got[i])
        for address, name in zip(parts[1::2], found.groups()):
            assert names.setdefault(address, name) == name and name != address
            assert name.count(".") == 3 if "." in address else name.count(":") == 7
    assert len(set(names.values())) == len(names)


def test_ipv4_pseudonyms_are_all_different(spark):
    n = 50_000
    texts = spark.range(n).select(F.concat_ws(".", F.lit("10"), F.lit("7"), (F.col("id") / 256).cast("int"), F.col("id") % 256).alias("t"))
    assert texts.select(pseudonymize_addresses(F.col("t"), "s").alias("p")).distinct().count() == n


def test_every_line_is_written(spark, small_dir):
    rows = pseudonymize_logs(spark, small_dir, "s")
    lines = {s: spark.read.parquet(f"{small_dir}/{t}.parquet").count() for s, t in (("access", "access_lines"), ("syslog", "syslog_lines"), ("app", "app_lines"))}
    assert {r.source: r["count"] for r in rows.groupBy("source").count().collect()} == lines
    assert rows.where("message LIKE '100.64.12.9 %'").count() == 0

import re

from pyspark.sql import functions as F

from logmill.functions.patterns import message_pattern


def plain_pattern(text):
    words = []
    for word in re.findall(r"[^ \t\r]+", text.split("\n")[0]):
        word = "*" if re.search("[0-9]", word) else word
        if not (word == "*" and words and words[-1] == "*"):
            words.append(word)
    return " ".join(words)


def test_pattern_equals_plain_python(spark):
    texts = ["", " \t", "took 12 ms", "a 1 2 3 b", "* 7 * x", "1 *a 2 a* 3", "x\n9 9", "\n9", "tab\t4\r5 end", "é ٣ 3é",
             "a1 b2 c 3", "word " * 3000, "7 " * 20000, "*  *"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", message_pattern(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in rows} == {t: plain_pattern(t) for t in texts}

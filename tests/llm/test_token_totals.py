from collections import Counter

from logmill.llm.token_totals import DELTA_SCHEMA, TOKENIZERS, TokenTotals, corpus_token_totals, signed_changes, token_count

CHANGES = "source STRING, lang STRING, tokenizer STRING, old_tokens LONG, new_tokens LONG"


def test_batches_add_up_once(spark, tmp_path):
    store = TokenTotals(spark, str(tmp_path / "totals"))
    load = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "de", "v1", None, 0), ("b", None, "v1", None, 7)], CHANGES)
    store.commit("load", load)
    store.commit("load", load)
    edit = spark.createDataFrame([("a", "en", "v1", 10, 4), ("b", None, "v1", 7, None), ("a", "en", "v2", None, 3)], CHANGES)
    store.commit("edit", edit)
    store.commit("none", spark.createDataFrame([], CHANGES))
    # An attempt without a commit, as a lost job leaves it.
    spark.createDataFrame([("a", "en", "v1", 9, 9, "late", "x")], DELTA_SCHEMA).write.mode("append").parquet(f"{store.folder}/deltas")
    got = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in store.totals().collect()}
    assert got == {("a", "en", "v1"): (2, 9), ("a", "en", "v2"): (1, 3), (None, "de", "v1"): (1, 0)}


def test_token_count(spark, texts_df):
    docs = texts_df([(1, None), (2, ""), (3, "the the"), (4, "<|endoftext|>")])
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_count(docs.text, "byte_bpe_50k.tiktoken").alias("n")).collect()}
    assert counts[1] == counts[2] == 0 and counts[3] == 2 and counts[4] > 1


def test_history_adds_up_to_the_latest_state(spark, tmp_path):
    rows = [
        (1, 7, "a", "en", 10, "mon"), (2, 7, "b", None, 12, "mon"), (3, 7, None, None, None, "tue"), (4, 7, None, None, None, "tue"), (5, 7, "a", "en", 3, "wed"),
        (6, 8, "a", "en", 5, "mon"), (7, 8, "a", "en", 0, "tue"), (6, 8, "a", "en", 5, "mon"), (8, 9, "b", "de", 4, "wed"), (9, 9, None, None, None, "mon"),
    ]
    history = spark.createDataFrame([(*r, "v1") for r in rows], "change_id LONG, doc_id LONG, source STRING, lang STRING, tokens LONG, batch STRING, tokenizer STRING")
    store = TokenTotals(spark, str(tmp_path / "history"))
    # The first day alone, then everything again with the days after it.
    store.commit_batches(signed_changes(history).where("batch = 'mon'"))
    store.commit_batches(signed_changes(history))
    store.commit_batches(signed_changes(history.limit(0)))
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in store.totals().collect()} == {("a", "en"): (2, 3)}


def test_totals_of_the_tables(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    latest = {}
    for r in read("document_changes").orderBy("change_id").collect():
        latest[r.doc_id] = r
    texts = [r for r in latest.values() if not r.deleted] + read("documents").collect()
    frame = spark.createDataFrame([(r.source, r.lang, r.text) for r in texts], "source STRING, lang STRING, text STRING")
    expected = {}
    for name, ranks in TOKENIZERS.items():
        documents, tokens = Counter(), Counter()
        for r in frame.select("source", "lang", token_count(frame.text, ranks).alias("n")).collect():
            documents[r.source, r.lang] += 1
            tokens[r.source, r.lang] += r.n
        expected |= {(*k, name): (n, tokens[k]) for k, n in documents.items()}
    assert {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in corpus_token_totals(spark, small_dir).collect()} == expected

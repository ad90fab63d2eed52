from starkeep.llm import queries, secrets

# Made-up credentials.
COPIED = 'token = "abc123def456ghi789"'
LIVE = "API-KEY no; api_key: zq81mv07xk24bn"


def test_base_spans_follow_leftmost_matches():
    spans = lambda text: secrets.find_spans(text)[0]
    assert spans(None) == spans("") == spans("password: short") == []
    assert spans("password: password: abcdefghijklmn") == []  # the second keyword is the first one's value
    assert spans("é Secret='abcdefabcdef0123'") == [(2, 0, 26), (10, 2, 26)]
    assert spans("AKIAABCDEFGHIJKLMN AKIAABC " + "f" * 15) == [(0, 1, 18)]


def test_only_values_of_few_owners_are_marked_live(spark):
    rows = [(i, COPIED, f"owner{i}", 1) for i in range(5)] + [(5, LIVE, "owner1", 1), (6, LIVE, "owner1", 1)]
    rows += [(7, None, None, None), (7, "x", "owner2", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    found = [(r.doc_id, [secrets.KINDS[s.kind] for s in r.spans]) for r in secrets.find_secrets(docs, "source", "doc_id").collect()]
    assert sorted(found) == [*((i, ["assign"]) for i in range(5)), (5, ["assign", "live"]), (6, ["assign", "live"]), (7, []), (7, [])]
    assert secrets.find_secrets(docs.limit(0), "source", "doc_id").count() == 0


def test_a_credential_stays_live_in_many_copies_of_one_source(spark, scratch):
    docs = spark.createDataFrame([(i, LIVE, "owner1") for i in range(30)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert all("live:" in r.spans for r in queries.secret_spans(spark, scratch).collect())


def test_issued_tokens_are_reported_however_many_hold_them(spark):
    token = "ghp_" + "a1B2c3D4e5F6" * 3  # made up
    docs = spark.createDataFrame([(i, f"use {token}", f"owner{i}") for i in range(5)], "doc_id long, text string, source string")
    found = [[(s.start, secrets.KINDS[s.kind], s.end) for s in r.spans] for r in secrets.find_secrets(docs, "source", "doc_id").collect()]
    assert found == [[(4, "github", 44)]] * 5

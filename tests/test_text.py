"""Cleaning, tokens, display names and labels on small hand-made texts."""

import pytest
from pyspark.sql import functions as F

from murmur.functions.text import capitalize_first, clean_text, label_from_polarity, sentiment_label, tokenize

# (input, cleaned, tokens); texts are made up for the test
CLEANING_CASES = [
    ("@a hello", " hello", ["", "hello"]),
    ("AT&amp;T rocks", "ATand;T rocks", ["atand;t", "rocks"]),
    ("x&lt;y&gt;z", "x<;y>;z", ["x<;y>;z"]),
    ("see http://t.co/x now", "see now", ["see", "now"]),
    ("a b\r\n\nc", "a b c", ["a", "b", "c"]),
    ("@josé #été end", "é #été end", ["é", "#été", "end"]),
    ("me@x.com", "me.com", ["me.com"]),
    ("&amp;lt;", "and;lt;", ["and;lt;"]),
    ("", "", [""]),
    ("  ", " ", []),
    ("a b", "a b", ["a b"]),
    ("a ", "a ", ["a"]),
    ("a  b", "a b", ["a", "b"]),
    ("Tab\there\x0bvt", "Tab here vt", ["tab", "here", "vt"]),
    ("LOUD Words", "LOUD Words", ["loud", "words"]),
]


def test_clean_and_tokenize_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CLEANING_CASES)], "i int, t string")
    out = {r.i: r for r in df.select("i", clean_text("t").alias("c")).select(
        "i", "c", tokenize("c").alias("tok")).collect()}
    for i, (_, cleaned, tokens) in enumerate(CLEANING_CASES):
        assert out[i].c == cleaned, CLEANING_CASES[i]
        assert out[i].tok == tokens, CLEANING_CASES[i]


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    r = df.select(clean_text("t").alias("c"), tokenize(clean_text("t")).alias("tok")).first()
    assert r.c is None and r.tok is None


def test_cleaning_is_idempotent_on_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEANING_CASES], "t string")
    rows = df.select(clean_text("t").alias("a")).select("a", clean_text("a").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_strict_profile_consumes_semicolon(spark):
    df = spark.createDataFrame([("AT&amp;T &lt;3",)], "t string")
    assert df.select(clean_text("t", "strict")).first()[0] == "ATandT <3"
    with pytest.raises(ValueError):
        clean_text("t", "other")


def test_tokens_match_ml_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    texts = [t for _, t, _ in CLEANING_CASES if t.strip() or t == ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ml = Tokenizer(inputCol="t", outputCol="ml").transform(df).select("t", "ml", tokenize("t").alias("sql"))
    for r in ml.collect():
        assert r.ml == r.sql, r.t


def test_capitalize_first(spark):
    df = spark.createDataFrame([("streamed",), ("aBC",), ("",), (" x",), ("1a",), ("éa",), (None,)], "t string")
    got = [r[0] for r in df.select(capitalize_first("t")).collect()]
    assert got == ["Streamed", "ABC", "", " x", "1a", "Éa", None]


def test_sentiment_label_and_polarity_label(spark):
    df = spark.createDataFrame([(True, 0), (False, 4), (None, 2), (None, None)], "s boolean, p int")
    rows = df.select(sentiment_label("s").alias("l"), label_from_polarity("p").alias("y")).collect()
    assert [r.l for r in rows] == ["positive", "negative", "negative", "negative"]
    assert [r.y for r in rows] == [0.0, 1.0, None, None]
    assert df.select(sentiment_label(F.lit(1.0))).first()[0] == "positive"


def test_tokens_match_ml_tokenizer_on_generated_texts(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.ml.feature import Tokenizer

    alphabet = st.sampled_from(list("ab Z\t\n\x0b\f\ré  #@&;"))
    texts = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet, max_size=12))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = Tokenizer(inputCol="t", outputCol="ml").transform(df).select("t", "ml", tokenize("t").alias("sql"))
    for r in out.collect():
        if r.t.strip(" \t\n\x0b\f\r") or r.t == "":
            assert r.ml == r.sql, repr(r.t)
        else:
            assert r.sql == [] and r.ml in ([], [""]), repr(r.t)

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("row", T.StringType()), T.StructField("copies", T.StringType())])

WORDS = "the house on hill was old and grey with small windows facing north over quiet water near town".split()


def prose(seed, n):
    """Made-up text of ``n`` words without long repeats."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls everywhere, empty and long texts, ties, repeated rows, clashing column names."""
    rows = [(1, prose(1, 80), "en", "a", "x", "y"), (2, prose(1, 80).upper(), "en", "a", "x", "y"),
            (3, None, "en", None, None, None), (4, "", None, "b", "x", "y"), (None, prose(2, 60), "fr", "b", "x", "y"),
            (6, "É " + prose(3, 70), "fr", "b", "x", "y"), (6, "É " + prose(3, 70), "fr", "b", "x", "y"),
            (7, "é " + prose(3, 70), "fr", None, "x", "y"), (8, prose(4, 30000), "en", "c", "x", "y"),
            (9, " \t\n\x0b\x0c\r ", "de", "c", "x", "y"), (10, "one two", "de", "\U0001f600", "x", "y"),
            (11, "one one one one one\n\none two\none two\n \n" + prose(5, 55) + " # $ 1|2", "en", "a", "x", "y"),
            (12, "la la la " * 40, "en", "a", "x", "y"), (10, "one two three", "de", "a", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

"""Golden cases for cleaning, event-time parsing, labels and display strings."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F
from revlens.functions.text import clean_text
from revlens.functions.timestamps import hour_bucket, parse_event_ts

CLEAN = [
    (None, ""), ("", ""), ("   ", ""), ("  GREAT  Value!  ", "great value!"), ("¡Qué BUENO!", " qué bueno!"),
    ("don't buy", "don t buy"), ("ok :)", "ok "), ("a\t\nb", "a b"), ("\tok\n", "ok"),
    ("Façade ÖL_2", "façade öl_2"), ("price-quality", "price quality"), ("好 😀", "好 "),
    (" ok ", "ok"), ("café x", "cafe x"), ("@#$", " "), ("m² ½", "m² ½"),
]


def test_clean_text_golden(spark):
    df = spark.createDataFrame(CLEAN, "t string, want string")
    got = df.select("want", clean_text(F.col("t")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_clean_text_trims_every_unicode_space_at_the_edges(spark):
    spaces = [c for c in map(chr, range(0x10000)) if unicodedata.category(c)[0] == "Z"] + list("\t\n\v\f\r\x1c\x1d\x1e\x1f\x85")
    df = spark.createDataFrame([(f"{c} {c}a{c}b{c}{c}",) for c in spaces] + [("".join(spaces),)], "t string")
    assert {r[0] for r in df.select(clean_text(F.col("t"))).collect()} == {"a b", ""}


def test_clean_text_laws(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet").select("review_text").distinct()
    once = raw.select(clean_text(F.col("review_text")).alias("c"))
    bad = once.where(F.col("c").rlike(r"\p{Lu}|\t|  ")).count()
    assert bad == 0
    twice = once.where(~F.col("c").startswith(" ") & ~F.col("c").endswith(" ")) \
        .where(clean_text(F.col("c")) != F.col("c")).count()
    assert twice == 0


TS = [
    ("2026-05-01T14:30:00+02:00", dt.datetime(2026, 5, 1, 12, 30)),
    ("2026-05-01", dt.datetime(2026, 5, 1)),
    ("2026-02-21T08:58:25Z", dt.datetime(2026, 2, 21, 8, 58, 25)),
    ("2026-02-22 05:49:44", dt.datetime(2026, 2, 22, 5, 49, 44)),
    ("2026-03-02T15:41:08-03:00", dt.datetime(2026, 3, 2, 18, 41, 8)),
    ("2026-02-27T14:24:18.307+00:00", dt.datetime(2026, 2, 27, 14, 24, 18, 307000)),
    ("2026-05-01T12:59:59.999999", dt.datetime(2026, 5, 1, 12, 59, 59, 999999)),
    ("2026-05-01T10:00", dt.datetime(2026, 5, 1, 10, 0)),
    ("nope", None), ("", None), (None, None), ("2026-02-30", None), ("2026-13-45T99:00:00", None),
    ("31/03/2026 10:00", None), ("1775000000", None), ("NaN", None), ("2026-05-01T10:00:60", None),
    ("2026-05-01T24:00", None), ("2026-05-01T10:00:00.1234567", None),
]


def test_parse_event_ts_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in TS], "t string")
    got = [r.e for r in df.select(parse_event_ts(F.col("t")).alias("e")).collect()]
    assert got == [want for _, want in TS]


def test_hour_bucket_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 1, 12, 59, 59, 999999),), (dt.datetime(2026, 5, 1, 13),),
                                (None,)], "ts timestamp")
    got = [r.h for r in df.select(hour_bucket(F.col("ts")).alias("h")).collect()]
    assert got == [dt.datetime(2026, 5, 1, 12), dt.datetime(2026, 5, 1, 13), None]

"""The queue job across stops and replays, landed files, streams of rejects, and the summary of top products."""

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from revlens.operators.aggregates import agg_by_product
from revlens.plans import rescore
from revlens.plans.queue import QueueJob
from revlens.schemas import FACT_SCHEMA
from revlens.session import new_work_dir
from revlens.streaming import heavy_hitters

START = dt.datetime(2026, 4, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """A queue made up for these tests, with rejects, repeats, bad first copies, and 250 messages in one window."""
    def body(k, **other):
        return json.dumps({"review_id": f"r{k}", "product_id": f"P{k % 7}", "product_name": "Kettle", "category": None if k % 5 == 0 else "Home", "user_id": "u", "rating": k % 5 + 1,
                           "review_text": "good", "country": "ES", "timestamp": "2026-03-01T10:00:00Z"} | other)

    bodies = [body(k) for k in range(250)] + [body(3, rating=1), body(300, rating=9), body(300), body(301, product_name=None), body(301), "nope", "[]", "", json.dumps({"a": 1}, indent=1)]
    bodies += [body(302, product_name="Pot").replace(", ", ",\n"), body(0, rating=5)]
    messages = spark.createDataFrame([(k, text, START + dt.timedelta(milliseconds=k), False) for k, text in enumerate(bodies)], "delivery_tag bigint, body string, published_at timestamp, redelivered boolean")
    stored = spark.createDataFrame([("r0", "P0", "Kettle", None, "u", 2, "bad", "ES", START, -0.5, "Negativo", START)], FACT_SCHEMA)
    lexicon = spark.createDataFrame([("good", 2.0, "word"), ("bad", -2.0, "word")], "token string, valence double, kind string")
    return messages, stored, lexicon


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(tuple, df.drop("last_updated").collect()), key=repr)


def test_queue_job_goes_on_after_every_stop(spark, tables):
    messages, stored, lexicon = tables
    want = rows(QueueJob(spark, new_work_dir(spark, "test-queue"), stored, lexicon).run(messages))
    facts = [*range(250), 300, 301, 302]
    assert {r[:3]: r[3] for r in want} == collections.Counter((f"P{k % 7}", "Pot" if k == 302 else "Kettle", "Home" if k % 5 else None) for k in facts)
    root, half = new_work_dir(spark, "test-queue"), messages.where("delivery_tag < 120")

    def stop(step):
        raise Stopped(step)

    for queue in (half, half, half, messages, messages, messages):
        with pytest.raises(Stopped):
            QueueJob(spark, root, stored, lexicon, stop).run(queue)
    job = QueueJob(spark, root, stored, lexicon)
    assert rows(job.run(messages)) == want
    assert rows(job.run(messages.union(messages))) == want  # a replay of the whole queue
    facts = job.read_all("enrich", "facts", FACT_SCHEMA)
    assert facts.where("review_id = 'r3'").first().rating == 4  # its first delivery
    assert rows(agg_by_product(stored.unionByName(facts))) == want
    errors = [r.error_message for row in job.recorded("land") for r in spark.read.parquet(f"{row.folder}/errors").collect()]
    assert len(errors) == 3
    assert rows(QueueJob(spark, new_work_dir(spark, "test-queue"), stored, lexicon).run(messages.where("false"))) == rows(agg_by_product(stored))


def test_summary_of_top_products_keeps_its_bounds(spark, monkeypatch):
    # made up: a few frequent products among many rare ones, in parts that are merged in different orders
    pick, counters = random.Random(1), 40
    ids = ["hot"] * 3000 + ["warm"] * 700 + [f"p{pick.randrange(3000)}" for _ in range(6000)] + [None] * 50
    pick.shuffle(ids)
    exact = collections.Counter(i for i in ids if i)
    for parts in (1, 7, 50):
        summaries = [heavy_hitters.cut(collections.Counter(i for i in ids[k::parts] if i), counters) for k in range(parts)]
        pick.shuffle(summaries)
        total = collections.Counter()
        for summary in summaries:
            total = heavy_hitters.cut(total + summary, counters)
        assert len(total) <= counters and all(0 <= n - total[i] <= sum(exact.values()) / (counters + 1) for i, n in exact.items())
    table = spark.createDataFrame([(i,) for i in ids], "product_id string").repartition(5)
    found = {r.product_id: r.est_count for r in heavy_hitters.heavy_products(heavy_hitters.merged(heavy_hitters.summarize(table))).collect()}
    assert set(found) == {"hot", "warm"} and abs(found["hot"] - 3000) < 0.005 * len(ids)
    assert heavy_hitters.heavy_products(heavy_hitters.merged(heavy_hitters.summarize(table.where("false")))).count() == 0


def test_a_second_run_of_a_lexicon_changes_nothing(spark, tables):
    _, stored, lexicon = tables
    facts = stored.union(stored.withColumns({"review_id": F.lit("r9"), "review_text": F.lit("good"), "sentiment_label": F.lit(None).cast("string")}))
    root = new_work_dir(spark, "test-rescore")
    published = rescore.apply_lexicon(facts, lexicon, root)
    first = rescore.sentiment_moves(published).first()
    assert (first.reviews, first.old_avg, first.old_positive, first.new_positive, first.relabelled) == (2, -0.5, 0, 1, 1)
    again = rescore.sentiment_moves(rescore.apply_lexicon(published, lexicon, root)).first()
    assert again.relabelled == 0 and again.old_avg == again.new_avg == first.new_avg and again.old_positive == 1

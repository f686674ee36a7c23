"""The enrich and refresh jobs with their writes: append, archive, error log, versions, replays."""


from pyspark.sql import functions as F

from revlens.plans import enrich, refresh
from revlens.session import new_work_dir
from revlens.sources import snapshots
from revlens.sources.jsonl import encode_jsonl, write_jsonl_batches
from revlens.sources.storage import create_tables


def test_run_batch_then_rerun_changes_nothing(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet")
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet")
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    work = new_work_dir(spark, "test-run-batch")
    write_jsonl_batches(encode_jsonl(raw), f"{work}/landing")
    first = raw.orderBy("landed_at", "batch_file").select("batch_file", "landed_at").first()
    args = (spark, f"{work}/landing", first.batch_file, stored, lex, f"{work}/facts", f"{work}/archive",
            f"{work}/errors", first.landed_at)
    counts = enrich.run_batch(*args)
    rows = raw.where(F.col("batch_file") == first.batch_file)
    want = enrich.enrich_batch(rows, stored, lex, F.lit(first.landed_at).cast("timestamp"))
    assert counts["rows_read"] == rows.count()
    assert counts["rows_read"] >= counts["rows_valid"] >= counts["rows_unique"] >= counts["rows_inserted"]
    assert counts["rows_inserted"] == want.count()
    again = enrich.run_batch(*args)
    assert again == counts
    assert spark.read.parquet(f"{work}/facts").count() == counts["rows_inserted"]
    assert spark.read.parquet(f"{work}/archive").count() == counts["rows_unique"]


def test_run_refresh_publishes_versions(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/stored_reviews.parquet")
    products = spark.read.parquet(f"{sf001}/product_summary.parquet")
    countries = spark.read.parquet(f"{sf001}/country_summary.parquet")
    work = new_work_dir(spark, "test-refresh")
    assert refresh.run_refresh(facts.limit(0), work, products, countries, f"{work}/errors") is False
    assert refresh.run_refresh(facts, work, products, countries, f"{work}/errors") is True
    assert refresh.run_refresh(facts, work, products, countries, f"{work}/errors") is True
    latest = snapshots.read_latest(spark, f"{work}/agg_by_product")
    want = refresh.merged_product_summary(facts, products)
    assert sorted(map(tuple, latest.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert snapshots.latest_version(spark, f"{work}/agg_timeseries") == 1


def test_create_tables_is_idempotent(spark):
    work = new_work_dir(spark, "test-tables")
    names = create_tables(spark, work)
    create_tables(spark, work)
    assert all(spark.read.parquet(f"{work}/{n}").count() == 0 for n in names)

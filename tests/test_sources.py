"""Round trips through the landing files, the relational store, the archive and versioned tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from revlens.plans import enrich
from revlens.session import new_work_dir
from revlens.sources import snapshots
from revlens.sources.jsonl import encode_jsonl, read_landed, read_named_batch, write_jsonl_batches


def test_jsonl_files_round_trip(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet")
    root = new_work_dir(spark, "test-jsonl")
    write_jsonl_batches(encode_jsonl(raw), root)
    back = read_landed(spark, root)
    cols = back.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.select(*cols).collect()), key=repr)
    name = raw.select("batch_file").first()[0]
    assert read_named_batch(spark, root, name).count() == raw.where(F.col("batch_file") == name).count()


def test_versions_are_complete(spark):
    root = new_work_dir(spark, "test-versions")
    assert snapshots.read_latest(spark, root) is None
    snapshots.publish(spark.createDataFrame([(1,)], "x int"), root)
    snapshots.publish(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert sorted(r.x for r in snapshots.read_latest(spark, root).collect()) == [2, 3]


def test_many_folders_are_listed_by_few_tasks(spark):
    root = f"{new_work_dir(spark, 'test-listing')}/parts"
    spark.range(50).withColumn("part", F.col("id")).coalesce(1).write.partitionBy("part").parquet(root)
    sc = spark.sparkContext
    sc.setJobGroup("test-listing", "listing")
    spark.read.schema("id long, part long").parquet(root)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("test-listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 2 * sc.defaultParallelism for s in stages)
    sc.setLocalProperty("spark.jobGroup.id", None)

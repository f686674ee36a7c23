"""How filters interact: what each one removes, in every order in which they could run.

Documents are counted by the set of filters that they fail. For each part of the corpus these
counts form a decision diagram: a level for each filter, where documents that pass go one way
and those that fail the other, and every node holds the counts of its documents. Two filters
trade places by swapping two adjacent levels, and such swaps lead through all orders. In each
order, the path of documents that pass everything shows what every step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.quality_rules import word_list
from revlens.shipping import ship_package

FILTERS = "ABCDE"
COUNTS = ["documents", "good", "toxic"]


class Node(NamedTuple):
    """Counts of the documents at a place of the diagram, and where those go that pass and fail the next filter."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


def joined(passed: Node | None, failed: Node | None) -> Node | None:
    """The node above two others; a place without documents has none."""
    if not passed and not failed:
        return None
    counts = [n.counts for n in (passed, failed) if n]
    return Node(tuple(map(sum, zip(*counts, strict=True))), passed, failed)


def diagram(masks: dict[int, tuple[int, ...]], levels: int, failed: int = 0, level: int = 0) -> Node | None:
    """The diagram of counts by failure mask; bit k of a mask is set for documents that fail filter k."""
    if level == levels:
        return Node(masks[failed]) if failed in masks else None
    return joined(diagram(masks, levels, failed, level + 1), diagram(masks, levels, failed | 1 << level, level + 1))


def swapped(node: Node | None, level: int) -> Node | None:
    """The same diagram with the filters of ``level`` and the one below it in each other's place."""
    if not node:
        return None
    if level:
        return joined(swapped(node.passed, level - 1), swapped(node.failed, level - 1))
    passed, failed = node.passed or Node(()), node.failed or Node(())
    return joined(joined(passed.passed, failed.passed), joined(passed.failed, failed.failed))


def swaps(n: int) -> Iterator[int]:
    """Levels to swap with the one below, one after the other, to see every order of ``n`` filters once."""
    if n < 2:
        return
    others, down = swaps(n - 1), False
    while True:
        yield from range(n - 1) if down else reversed(range(n - 1))
        down = not down
        # the last filter is now first (or last again), and the others take their next order beside it
        step = next(others, None)
        if step is None:
            return
        yield step + down


def part_steps(masks: dict[int, tuple[int, ...]], filters: str = FILTERS) -> list[tuple]:
    """Order, step, kept, removed, redundant, unique fails, good lost, toxic lost and Shapley sum of each step."""
    fails = [sum(c[0] for mask, c in masks.items() if mask >> k & 1) for k in range(len(filters))]
    alone = [masks.get(1 << k, (0,))[0] for k in range(len(filters))]
    none = (0,) * len(COUNTS)
    order, top, out = list(range(len(filters))), diagram(masks, len(filters)), []
    shapley = [0] * len(filters)
    changes = swaps(len(filters))
    while True:
        node = top
        for step, k in enumerate(order, 1):
            removed = node.failed.counts if node and node.failed else none
            node = node.passed if node else None
            shapley[k] += removed[0]
            out.append(("".join(filters[f] for f in order), step, node.counts[0] if node else 0, removed[0], fails[k] - removed[0], alone[k], *removed[1:], k))
        level = next(changes, None)
        if level is None:
            return [(*row[:-1], shapley[row[-1]]) for row in out]
        order[level], order[level + 1] = order[level + 1], order[level]
        top = swapped(top, level)


def audit(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effects of all orders of ``filters`` on each part of a corpus.

    ``masks`` holds ``part``, ``mask`` (bit k is set if filter k fails) and the counts
    ``documents``, ``good`` and ``toxic``, one row for each part and mask. The result has a row for
    each part, ``filter_order`` and ``step``. Parts are worked on apart from each other, each from at most
    2 ** len(filters) rows.
    """
    ship_package(masks.sparkSession)

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        counts = {int(mask): tuple(map(int, row)) for mask, *row in part[["mask", *COUNTS]].itertuples(index=False)}
        out = pd.DataFrame(part_steps(counts, filters), columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
        out.insert(0, "part", part["part"].iloc[0])
        return out

    return masks.groupBy("part").applyInPandas(steps, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failure_masks(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Count documents by part and by the set of filters that their whole texts fail.

    A fails under 50 words, B if under 65% of the words differ, C if over 5% of the characters are
    of ``A-Z``, D with any of ``#$%&*|``, and E if a document with a smaller id has the same text.
    Null texts count as empty, a null part as the empty string and a null id as the largest; rows
    that repeat an id and a text are no copies of each other. ``labels`` marks documents as good
    (``quality`` 1) and ``toxic`` (1); one such label is enough where they repeat.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    read = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"), word_list(text).alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [F.size("words") < 50, 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"), 100 * capitals > 5 * F.length("text"), F.rlike("text", F.lit(r"[#$%&*|]"))]
    mask = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))
    short = read.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("int").alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("toxic"))
    known = short.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # equal texts are counted before they meet, so many copies of one text are few rows by then
    alike = ["digest", "part", "mask", "good", "toxic"]
    rows = known.groupBy("id", *alike).agg(F.count(F.lit(1)).alias("n"))
    copies = rows.groupBy(*alike).agg(F.min(F.struct("id", "n")).alias("first"), F.sum("n").alias("n"))
    original = F.col("first.id") == F.min("first.id").over(Window.partitionBy("digest"))
    split = copies.withColumn("originals", F.when(original, F.col("first.n")).otherwise(0))
    counted = split.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("mask"), F.col("originals").alias("n")), F.struct((F.col("mask") + (1 << len(fails))).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))).alias("of")).where("of.n > 0")
    return counted.groupBy("part", "of.mask").agg(F.sum("of.n").alias("documents"), F.sum(F.col("of.n") * F.col("good")).alias("good"), F.sum(F.col("of.n") * F.col("toxic")).alias("toxic"))

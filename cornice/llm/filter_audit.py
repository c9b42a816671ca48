"""What each document filter removes, under every order in which the filters may run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornice.llm.common import read_table, staged

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
STEPS = f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, words: Column) -> list[Column]:
    """Filters A to D, each true where a text fails it."""
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails`` of every document; bit i of ``fails`` is set where it fails filter i of ``FILTERS``.

    Texts are read once.  Copies are found by digest: the smallest doc_id of a
    text passes filter E, larger ones fail it.  The table of copies is written
    first, so that its join with a text that fills much of the corpus can be split.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split("text", WHITE_SPACE), "")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    failures = text_failures(F.col("text"), F.col("words"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))
    read = staged(rows.withColumn("words", words).select(
        "doc_id", "part", bits.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest")), "judged")
    ids = read.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = staged(ids.where("first_id < last_id").select("digest", "first_id"), "copied-texts")
    copied = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    return read.join(copies, "digest", "left").select("doc_id", "part", (F.col("fails") + copied).alias("fails"))


def steps_of(cell: Column, order: Column) -> Column:
    """Fold one cell of equal documents through the filters of an order: what each step does to them."""
    n = cell["n"]

    def step(state: Column, filter_bit: Column) -> Column:
        fails, gone = F.getbit(cell["fails"], filter_bit) == 1, state["gone"]
        removed = fails & ~gone
        alone = cell["fails"] == F.call_function("shiftleft", F.lit(1), filter_bit)
        found = [~fails & ~gone, removed, fails & gone, alone, removed & cell["good"], removed & cell["toxic"]]
        counts = F.struct(*[F.when(hit, n).otherwise(0).alias(name) for name, hit in zip(COUNTS, found)])
        return F.struct((gone | fails).alias("gone"), F.array_append(state["steps"], counts).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(STEPS).alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, filter order and step, with the documents kept, removed and lost there.

    Documents that fail the same filters and carry the same labels form one
    cell.  A source has at most 128 cells, whatever its size, so they are
    gathered as one array, folded through all 120 orders and added up element
    by element.  ``shapley`` is what the step's filter removes, summed over all orders.

    Null texts and sources count as empty.  A document is good or toxic if any
    of its label rows says so.  Repeated rows count each time; rows without
    doc_id, and those that repeat one, are no copies of each other.  An empty
    table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    cells = judged(docs).join(marks, "doc_id", "left").groupBy(
        "part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
    ).agg(F.count("*").alias("n"))
    orders = F.array(*[F.array(*[F.lit(FILTERS.index(name)) for name in order]) for order in ORDERS])

    def add(total: Column, cell: Column) -> Column:
        more = F.flatten(F.transform(orders, lambda order: steps_of(cell, order)))
        return F.zip_with(total, more, lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS]))

    zeros = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS]), len(ORDERS) * len(FILTERS))
    merged = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "good", "toxic", "n")).alias("cells")).select(
        "part", F.aggregate("cells", zeros, add).alias("steps"))
    place, size = F.col("place"), len(FILTERS)
    rows = merged.select("part", F.posexplode("steps").alias("place", "found")).select(
        "part", F.element_at(F.lit(ORDERS), (F.floor(place / size) + 1).cast("int")).alias("filter_order"),
        (place % size + 1).cast("int").alias("step"), "found.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the five filters in the whole corpus, by source."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

"""Drop lines that recur across documents, fixed or with variable fields."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cornice.llm.common import columns_of, read_table, row_key, staged
from cornice.llm.components import connected_components
from cornice.llm.rolling import RangeHashes
from cornice.llm.simhash import links, majority_bits
from cornice.llm.words import word_ranges

VARIABLE_FIELD = re.compile(rb"\S*\d\S*")
LEADING_TOKENS = 2
MOST_VARIABLE = 0.25
FEWEST_FAMILIES = 10
LONG_TOKENS, FEWEST_OF_LONG = 20, 2

LINE = "row_id long, row_hash long, line int, template long, tokens int, bits long"


def line_template(line: bytes, leading: int = LEADING_TOKENS) -> tuple[int, int] | None:
    """The leaf of the template tree that a line reaches, as a hash, and its token count; none for a blank line.

    The path to a leaf is the token count, then the leading tokens; a leaf
    holds the lines that agree in all fixed tokens.  Tokens with a digit are
    variable fields.  Words never are: they may say something only once.  Nor
    are numbers that make up over a quarter of a line, as in a table of
    measurements, so such a line only meets its exact copies.
    """
    fixed = VARIABLE_FIELD.sub(b"<*>", line).split()
    if not fixed:
        return None
    if fixed.count(b"<*>") > MOST_VARIABLE * len(fixed):
        fixed = line.split()
    path = b"%d %s" % (len(fixed), b" ".join(fixed[:leading]))
    return xxh64_intdigest(path + b"\n" + b" ".join(fixed[leading:])), len(fixed)


def text_bits(text: bytes, shingle_words: int = 3) -> int:
    """A SimHash of the whole text by word shingles, all hashed at once, as a signed long."""
    plain = np.frombuffer(b" ".join(text.split()), dtype=np.uint8)
    starts, ends = word_ranges(plain)
    count = max(1, len(starts) - shingle_words + 1)
    hashes = RangeHashes(plain).of(starts[:count], ends[-count:])
    return int(np.uint64(majority_bits(hashes)).view(np.int64))


def template_table(docs: DataFrame) -> DataFrame:
    """One row per line with its template, and the SimHash of its document as ``bits``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row_id, row_hash, text in zip(*(batch.column(c).to_pylist() for c in ("row_id", "row_hash", "text"))):
                lines = (text or b"").split(b"\n")
                found = [(n, *leaf) for n, line in enumerate(lines) if (leaf := line_template(line))]
                if found:
                    number, hashes, tokens = np.array(found, dtype=np.uint64).T
                    same = np.ones(len(found), dtype=np.int64)
                    hashes = np.ascontiguousarray(hashes).view(np.int64)
                    parts.append((same * row_id, same * row_hash, number, hashes, tokens, same * text_bits(text)))
            yield columns_of(parts, LINE)

    return docs.select(*row_key(), F.col("text").cast("binary").alias("text")).mapInArrow(scan, LINE)


def drop_recurring_lines(
    docs: DataFrame, fewest_families: int = FEWEST_FAMILIES, fewest_of_long: int = FEWEST_OF_LONG
) -> DataFrame:
    """The documents, all columns as they were, without lines of recurring templates.

    A template recurs when documents of at least ``fewest_families`` families
    have it; short lines recur by chance, so lines of 20 tokens or more need
    only ``fewest_of_long``.  A family is a document with its near copies, by fingerprints of
    the whole text, so shared lines don't make one family of different texts.
    The template's first document keeps its lines, so no wording is lost from
    the corpus.  Blank lines stay, null texts stay null, and a document all of
    whose lines go keeps an empty text.
    """
    lines = staged(template_table(docs), "templates")
    place = F.struct("row_id", "row_hash")
    enough = F.when(F.col("tokens") >= LONG_TOKENS, fewest_of_long).otherwise(fewest_families)
    # families are never more than fingerprints, so only these templates need them
    common = (
        lines.groupBy("template", "tokens", "bits").agg(F.min(place).alias("first"))
        .groupBy("template", "tokens").agg(F.count("*").alias("prints"), F.min("first").alias("first"))
        .where(F.col("prints") >= enough)
    )
    shared = staged(lines.join(common.drop("prints"), ["template", "tokens"]), "common-templates")
    families = connected_components(links(lines.select("bits").distinct()))
    recurring = (
        shared.select("template", "tokens", "bits").distinct()
        .join(families.withColumnRenamed("node", "bits"), "bits", "left")
        .select("template", "tokens", F.coalesce("root", "bits").alias("family")).distinct()
        .groupBy("template", "tokens").count().where(F.col("count") >= enough)
    )
    dropped = (
        shared.join(recurring, ["template", "tokens"]).where(place != F.col("first"))
        .groupBy(F.col("row_id").alias("drop_id"), F.col("row_hash").alias("drop_hash"))
        .agg(F.collect_set("line").alias("drop_lines"))
    )
    row_id, row_hash = row_key()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_id, row_hash)
    joined = packed.join(
        dropped, (F.col("row_id") == F.col("drop_id")) & (F.col("row_hash") == F.col("drop_hash")), "left"
    )
    numbered = F.transform(F.split("doc.text", "\n"), lambda text, n: F.struct(n.alias("n"), text.alias("text")))
    kept = F.filter(numbered, lambda line: ~F.array_contains("drop_lines", line["n"]))
    text = F.when(F.col("drop_lines").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda line: line["text"]), "\n")
    )
    return joined.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without boilerplate lines."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))

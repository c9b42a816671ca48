"""Turn raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornice.llm.common import read_table, staged
from cornice.llm.decontamination import keep_uncontaminated
from cornice.llm.packing import pack_documents
from cornice.llm.simhash import keep_representatives
from cornice.llm.templates import drop_recurring_lines
from cornice.llm.toxicity import keep_clean


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the folder's labels scores as toxic."""
    return keep_clean(docs, read_table(spark, folder, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines whose template recurs across documents."""
    return drop_recurring_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return keep_representatives(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""One staged corpus per (session, folder), shared by every job run in that session."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from ..operators.corpus import StagedCorpus, stage_corpus
from ..session import configure, new_output_dir
from ..sources.tables import Tables

_LOCK = threading.Lock()
_STAGED: dict[tuple[str, str], "Context"] = {}


class Context:
    """The raw tables of one folder, their staged corpus, and the job objects built on them."""

    def __init__(self, tables: Tables, lines_dir: str | None = None):
        self.tables = tables
        self.spark = tables.spark
        self._lines_dir = lines_dir
        self._lock = threading.Lock()
        self._corpus: StagedCorpus | None = None
        self._jobs: dict[str, object] = {}

    @property
    def corpus(self) -> StagedCorpus:
        """The labelled text lines, written on first use: jobs on grids and listings never need them."""
        with self._lock:
            if self._corpus is None:
                self._corpus = stage_corpus(self.tables, new_output_dir(self.spark, "corpus"), self._lines_dir)
            return self._corpus

    def job(self, name: str, factory):
        if name not in self._jobs:
            self._jobs[name] = factory(self)
        return self._jobs[name]

    def with_vocabulary(self, rows: DataFrame) -> "Context":
        """The same corpus read with a caller's vocabulary rows laid over the standard ones."""
        tables = Tables(self.spark, self.tables.source_dir, vocabulary=rows)
        return Context(tables, self.corpus.stage_dir)


def context(spark: SparkSession, source_dir: str) -> Context:
    """The context of ``source_dir``, one for all jobs of the session."""
    configure(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    with _LOCK:
        ctx = _STAGED.get(key)
        if ctx is None:
            ctx = Context(Tables(spark, source_dir))
            _STAGED[key] = ctx
    return ctx

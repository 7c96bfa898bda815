"""Run the pipeline in four checkpointed stages so that an interrupted run can resume."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from orderloom.jobs.extract import write_cleaned_inputs
from orderloom.plans.flow import OrderFlow
from orderloom.schemas import ENRICHED, LOCATED, Schema, to_ddl
from orderloom.sources import files
from orderloom.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A resumable pipeline run over ``tables``, persisted in ``folder``.

    A stage is complete only once its marker is written; output without one is overwritten. The
    table ``<folder>/final`` is published with a single rename after the last stage completes.
    """

    tables: Tables
    folder: str

    def run(self, before_commit: Callable[[str], None] | None = None) -> list[str]:
        """Run the pending stages and return their names.

        ``before_commit`` is called with each stage's name after its output is written and before
        its marker is. If it raises, the run aborts and the stage remains incomplete.
        """
        spark = self.tables.spark
        stages = {
            "extract": self._extract,
            "transform": self._transform,
            "enrich": self._enrich,
            "load": self._load,
        }
        pending_stages = [
            name for name in stages if not files.exists(spark, self._marker(name))
        ]
        for name in pending_stages:
            stages[name]()
            if before_commit:
                before_commit(name)
            files.write_text(
                spark, self._marker(name), datetime.now(timezone.utc).isoformat()
            )
            log.info("finished the %s stage in %s", name, self.folder)
        if not files.exists(spark, self.final_path):
            files.rename(spark, self._output("load"), self.final_path)
        return pending_stages

    @property
    def final_path(self) -> str:
        return f"{self.folder}/final"

    def final_table(self) -> DataFrame:
        """Read the enriched orders from the completed run."""
        return self._read(self.final_path, ENRICHED)

    def _output(self, stage: str) -> str:
        return f"{self.folder}/stages/{stage}"

    def _marker(self, stage: str) -> str:
        return f"{self._output(stage)}.finished"

    def _read(self, path: str, schema: Schema) -> DataFrame:
        return self.tables.spark.read.schema(to_ddl(schema)).parquet(path)

    def _write(self, df: DataFrame, stage: str) -> None:
        df.write.mode("overwrite").parquet(self._output(stage))

    def _extract(self) -> None:
        write_cleaned_inputs(self.tables, self._output("extract"))

    def _transform(self) -> None:
        flow = OrderFlow.of_cleaned(Tables(self.tables.spark, self._output("extract")))
        self._write(flow.located.select(*LOCATED), "transform")

    def _enrich(self) -> None:
        flow = OrderFlow(self.tables)
        flow.located = self._read(self._output("transform"), LOCATED)
        self._write(flow.enriched.select(*ENRICHED), "enrich")

    def _load(self) -> None:
        self._write(self._read(self._output("enrich"), ENRICHED), "load")

"""Main pipeline: load a table, classify its shape, clean it, join other tables and export the result.

Stages persist their results in the output folder, so each can run separately and an interrupted run can resume
after its last completed stage. A stage is considered complete only while its inputs and configuration are unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tidyloom import filesystem
from tidyloom.functions.columns import numeric_columns, resolve_columns
from tidyloom.operators.correlation import correlation_matrix
from tidyloom.operators.merge import MergeStep
from tidyloom.plans.cleaning import (
    CleaningSpec,
    clean,
    resolve_table_shape,
    write_distributions,
    write_log,
)
from tidyloom.plans.merging import write_merge
from tidyloom.runtime import run_concurrently, estimated_bytes
from tidyloom.sources.files import scan_paths
from tidyloom.sources.formats import write_csv, write_parquet, write_report
from tidyloom.sources.tables import Source, read_table

STAGES = ("classify", "clean", "merge", "export")


def _source_fingerprint(spark: SparkSession, source: Source) -> object:
    """Return a fingerprint that changes with the source's logical plan or files, without reading any rows."""
    if isinstance(source, str):
        files = scan_paths(
            spark,
            spark.read.format("binaryFile").option("recursiveFileLookup", True),
            [source],
        )
        file_hash_expr = "xxhash64(file, length, if(endswith(path, substring_index(file, '/', -2)), modificationTime, NULL))"
        return files.selectExpr(f"bit_xor({file_hash_expr})").first()[0]
    if not (files := sorted(source.inputFiles())):
        return source.semanticHash()
    return (
        re.sub(r"#\d+", "", source._jdf.queryExecution().analyzed().toString()),
        files,
        estimated_bytes(source),
    )


@dataclass(frozen=True)
class PreparationPipeline:
    """Resumable pipeline that prepares the ``source`` table and writes the results to the ``output`` folder.

    Cleaning runs before merging so that join fan-out cannot distort the cleaning statistics.
    """

    spark: SparkSession
    source: Source
    output: str
    spec: CleaningSpec
    merges: Sequence[MergeStep] = ()

    def run(self, *, resume: bool = False) -> DataFrame:
        """Run all stages and return the merged table. If ``resume`` is set, skip completed stages."""
        for stage in STAGES[len(self.finished()) if resume else 0 :]:
            self.run_stage(stage)
        return self._stored("merged")

    def run_stage(self, stage: str) -> None:
        """Mark ``stage`` and all downstream stages as incomplete, then run it on the previous stage's output."""
        upstream_stages, progress = STAGES[: STAGES.index(stage)], self.finished()
        pending_stages = [name for name in upstream_stages if name not in progress]
        if pending_stages:
            raise RuntimeError(
                f"The stage {stage!r} needs {pending_stages} to finish first."
            )
        progress = {name: progress[name] for name in upstream_stages}
        self._record(progress)
        handlers = {
            "classify": self._classify,
            "clean": self._clean,
            "merge": self._merge,
            "export": self._export,
        }
        self._record(
            {
                **progress,
                stage: {
                    "fingerprint": self._fingerprints[stage],
                    **(handlers[stage]() or {}),
                },
            }
        )

    def finished(self) -> dict[str, dict]:
        """Return the completed stages and their metadata in order, stopping at the first stale fingerprint."""
        progress = json.loads(
            filesystem.read_text_file(self.spark, f"{self.output}/progress.json")
            or "{}"
        )
        valid_stages = takewhile(
            lambda stage: progress[stage].get("fingerprint")
            == self._fingerprints[stage],
            progress,
        )
        return {stage: progress[stage] for stage in valid_stages}

    @cached_property
    def _fingerprints(self) -> dict[str, str]:
        cleaning_inputs = [_source_fingerprint(self.spark, self.source), self.spec]
        merge_inputs = [
            *cleaning_inputs,
            *[
                replace(step, table=_source_fingerprint(self.spark, step.table))
                for step in self.merges
            ],
        ]
        inputs_by_stage = dict(
            zip(STAGES, (cleaning_inputs, cleaning_inputs, merge_inputs, merge_inputs))
        )
        return {
            stage: hashlib.sha256(repr(inputs).encode()).hexdigest()
            for stage, inputs in inputs_by_stage.items()
        }

    def _record(self, progress: dict[str, dict]) -> None:
        filesystem.write_text_file(
            self.spark, f"{self.output}/progress.json", json.dumps(progress)
        )

    @cached_property
    def _input(self) -> DataFrame:
        return read_table(self.spark, self.source, verbatim=self.spec.roles)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/{name}")

    def _classify(self) -> dict:
        passthrough_columns = [
            *self.spec.roles,
            *resolve_columns(self._input.columns, self.spec.exclude),
        ]
        return {
            "shape": resolve_table_shape(self._input, self.spec),
            "passed_columns": passthrough_columns,
        }

    def _clean(self) -> None:
        result = clean(
            self._input, replace(self.spec, shape=self.finished()["classify"]["shape"])
        )
        run_concurrently(
            self.spark,
            lambda: write_parquet(result.table, f"{self.output}/cleaned"),
            lambda: write_log(self.spark, result.log, f"{self.output}/cleaning_log"),
            lambda: write_report(result.missing_rates, f"{self.output}/missing_rates"),
            lambda: write_parquet(result.flagged_cells, f"{self.output}/flagged_cells"),
        )

    def _merge(self) -> None:
        write_merge(
            self._stored("cleaned"),
            self.merges,
            f"{self.output}/merged",
            f"{self.output}/merge_statistics",
        )

    def _export(self) -> None:
        merged_df = self._stored("merged")
        passthrough_columns = self.finished()["classify"]["passed_columns"]
        measures = [
            name
            for name in numeric_columns(merged_df)
            if name not in passthrough_columns
        ]
        run_concurrently(
            self.spark,
            lambda: write_csv(merged_df, f"{self.output}/result"),
            lambda: write_distributions(merged_df, measures, self.output),
            lambda: write_report(
                correlation_matrix(merged_df, measures), f"{self.output}/correlation"
            ),
        )

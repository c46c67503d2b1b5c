"""Pipeline orchestration: run all stages, run a single stage or resume an interrupted run."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from caregap.errors import InputError, StageError
from caregap.jobs.stages import STAGES, Stage
from caregap.operators.columns import union_by_name
from caregap.plans.study import Study
from caregap.session import map_concurrently
from caregap.settings import Settings
from caregap.sources.inputs import Inputs
from caregap.sources.outputs import Outputs

logger = logging.getLogger(__name__)

_PROGRESS_FILE = "progress.json"


class Run:
    """A pipeline run that reads from one input folder and writes to one output folder.

    Args:
        state: Restrict the run to this state. Outputs are written to ``states/<state>`` in the
            output folder, so the run never reads or overwrites the outputs of other states.
        stages: The stages in execution order. Pass additional stages to extend the pipeline.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        settings: Settings | None = None,
        state: str | None = None,
        stages: Sequence[Stage] = STAGES,
    ):
        self.study = Study(Inputs(spark, input_folder, state), settings)
        self.outputs = Outputs(
            spark, f"{output_folder}/states/{state}" if state else output_folder
        )
        self._spark = spark
        self._stages = list(stages)

    def start(self) -> None:
        """Run every stage, overwriting the outputs of any previous run."""
        self._run(self._stages)

    def resume(self) -> None:
        """Resume from the first unfinished stage, skipping the finished stages before it."""
        self._run(self._stages[len(self.finished()) :])

    def run_stage(self, name: str) -> None:
        """Run one stage from persisted upstream outputs and mark all later stages as unfinished."""
        matching_stages = [stage for stage in self._stages if stage.name == name]
        if not matching_stages:
            raise ValueError(
                f"No stage {name!r} among {[stage.name for stage in self._stages]}"
            )
        self._run(matching_stages)

    def finished(self) -> list[str]:
        """List the leading stages that finished with the current settings and have intact outputs."""
        recorded_stages = self._read_progress()

        def is_finished(stage: Stage) -> bool:
            outputs_exist = (
                self.outputs.has(kind, name) for name, kind in stage.outputs.items()
            )
            return stage.name in recorded_stages and all(outputs_exist)

        return [stage.name for stage in takewhile(is_finished, self._stages)]

    def manifest(self) -> DataFrame:
        """Return the name, kind and persisted row count of each main output."""
        output_kinds = {
            name.partition("/")[0]: kind
            for stage in self._stages
            for name, kind in stage.outputs.items()
        }

        def build_entry(name: str) -> DataFrame:
            return self.outputs.read(output_kinds[name], name).selectExpr(
                f"'{name}' AS output_name",
                f"'{output_kinds[name]}' AS kind",
                "count(*) AS n_rows",
            )

        return union_by_name(map_concurrently(self._spark, build_entry, output_kinds))

    def _run(self, stages: Sequence[Stage]) -> None:
        self.study.inputs.require(
            *[table for stage in stages for table in stage.inputs]
        )
        for stage in stages:
            stage.check(self.study, self.outputs)
        for stage in stages:
            self._require_stored(stage)
            upstream_stages = {
                other.name for other in self._stages[: self._stages.index(stage)]
            }
            finished_stages = [
                name for name in self._read_progress() if name in upstream_stages
            ]
            self._write_progress(finished_stages)
            logger.info("Running stage %s", stage.name)
            try:
                with self.outputs.publishing() as publisher:
                    stage.work(self.study, self.outputs, publisher)
            except Exception as error:
                raise StageError(stage.name, error) from error
            self._write_progress([*finished_stages, stage.name])

    def _require_stored(self, stage: Stage) -> None:
        for producer in self._stages:
            for name, kind in producer.outputs.items():
                if name in stage.needs and not self.outputs.has(kind, name):
                    raise InputError(
                        f"Stage {stage.name} needs {self.outputs.path(kind, name)}, which is "
                        f"missing or incomplete; run stage {producer.name} first"
                    )

    def _read_progress(self) -> list[str]:
        """Return the stages recorded as finished in the progress file.

        The list is empty if the file is missing, corrupt or was written with different settings.
        """
        folder = self.outputs.folder
        if not folder.has(_PROGRESS_FILE):
            return []
        try:
            progress = json.loads(folder.read_text(_PROGRESS_FILE))
        except json.JSONDecodeError:
            return []
        return (
            progress["finished"]
            if progress["settings"] == asdict(self.study.settings)
            else []
        )

    def _write_progress(self, finished_stages: list[str]) -> None:
        progress = {
            "settings": asdict(self.study.settings),
            "finished": finished_stages,
        }
        self.outputs.folder.write_text(_PROGRESS_FILE, json.dumps(progress, indent=2))

"""Resumable refreshes of warehouse layers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelmart.quality.casts import report_cast_errors
from reelmart.quality.report import run_checks
from reelmart.quality.suite import Check
from reelmart.session import SKEW_SETTINGS, run_concurrently, temporary_settings
from reelmart.sources.versions import Versions
from reelmart.warehouse.catalog import Warehouse
from reelmart.warehouse.relations import BRONZE, LAYERS, Run, get_layer_relations


class RefreshRun:
    """A single attempt to publish the selected layers.

    Every refresh has a serial number, which each relation records when it is published. With
    `resume`, the latest refresh is continued if it had the same arguments, skipping relations
    already published under its number. Otherwise everything is rebuilt under a new number.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run: Run,
        layers: Sequence[str] = LAYERS,
        resume: bool = False,
        strict: bool = False,
    ):
        self.warehouse = warehouse
        self.run = run
        self.layers = list(layers)
        self.strict = strict
        self._journal = Versions(warehouse.spark, warehouse.store.path_of("refreshes"))

        arguments = {"run": run.to_record(), "layers": self.layers}
        previous = self._journal.current() or {"arguments": None, "serial": 0}
        if resume and previous["arguments"] == arguments:
            self._labels = {
                "serial": previous["serial"],
                "attempt": previous["attempt"] + 1,
            }
        else:
            self._labels = {"serial": previous["serial"] + 1, "attempt": 1}
        if any(map(self._unfinished, self.layers)):
            self._journal.note({"arguments": arguments, **self._labels})
            warehouse.reopen()

    def publish(self, stop_after: str | None = None) -> None:
        """Publish the layers in order, optionally stopping after the given layer."""
        end_index = self.layers.index(stop_after) + 1 if stop_after else None
        for layer in self.layers[:end_index]:
            self.publish_layer(layer)

    def publish_layer(self, layer: str) -> None:
        """Publish the relations in a layer that are still pending for this refresh."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        jobs = [
            partial(warehouse.publish, name, self.run, **self._labels)
            for name in self._unfinished(layer)
        ]
        if jobs and layer == BRONZE:
            # Report first, so strict mode fails before publishing and a restart cannot skip it.
            raw_tables = warehouse.upstream(self.run).raw
            report_cast_errors(
                raw_tables, warehouse.store.within("quality"), self.strict
            )
        with temporary_settings(spark, SKEW_SETTINGS):
            run_concurrently(spark, jobs)

    def _unfinished(self, layer: str) -> list[str]:
        return [
            relation.name
            for relation in get_layer_relations(layer)
            if self.warehouse.labels(relation.name).get("serial")
            != self._labels["serial"]
        ]


def check_published(
    warehouse: Warehouse, checks: Sequence[Check], name: str
) -> DataFrame:
    """Run checks on the published relations and store the results as `quality/<name>`."""
    results_df = run_checks(warehouse.read, checks)
    report_df = results_df.withColumn("passed", results_df["failures"] == 0)
    return warehouse.store.within("quality").publish(name, report_df)

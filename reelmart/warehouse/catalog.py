"""Publish and read the relations of a warehouse target."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelmart.operators.merging import union_all
from reelmart.sources.files import FileSystem
from reelmart.sources.tables import MissingTableError, Store, Table
from reelmart.warehouse.relations import (
    RELATIONS,
    TABLE,
    Run,
    Upstream,
    get_layer_relations,
)

TARGETS = ("dev", "prod")


class Warehouse:
    """A warehouse target, stored under `<output>/<target>/<layer>/<relation>`.

    Each instance caches the DataFrame of every relation it opens. Create a new instance to see
    what other applications have published since.
    """

    def __init__(
        self, spark: SparkSession, output: str | None = None, target: str = "dev"
    ):
        if target not in TARGETS:
            raise ValueError(f"Unknown target {target!r}; expected one of {TARGETS}")
        self.spark = spark
        self.target = target
        self.store = Store(spark, output).within(target)
        self._opened: dict[str, DataFrame] = {}
        self._upstreams: dict[Run, Upstream] = {}

    def upstream(self, run: Run) -> Upstream:
        """Get or create the build context for a run."""
        return self._upstreams.setdefault(run, Upstream(self.spark, run, self.read))

    def reopen(self) -> None:
        """Clear cached relations and build contexts so later reads see the current state."""
        self._opened.clear()
        self._upstreams.clear()

    def labels(self, name: str) -> dict:
        """Return a relation's run and attempt labels, or an empty dict if it is unpublished."""
        return self._table(name).labels()

    def has_layer(self, layer: str) -> bool:
        """Return whether every relation in a layer is published."""
        return all(
            self.labels(relation.name) for relation in get_layer_relations(layer)
        )

    def publish(self, name: str, run: Run, **labels) -> None:
        """Build a relation and replace its published version."""
        relation = RELATIONS[name]
        table = self._table(name)
        labels = {"run": run.to_record(), **labels}
        df = relation.build(self.upstream(run))
        if relation.kind == TABLE:
            df = table.replace(df, **labels)
        else:
            table.versions.note({"labels": labels})
        self._opened[name] = df
        self.register_views([name])

    def read(self, name: str) -> DataFrame:
        """Read a published relation or a raw source table of the published bronze layer."""
        if name not in RELATIONS:
            return self.upstream(self._run_of("bronze_comments")).raw[name]
        if name not in self._opened:
            relation = RELATIONS[name]
            if relation.kind == TABLE:
                self._opened[name] = self._table(name).read()
            else:
                self._opened[name] = relation.build(self.upstream(self._run_of(name)))
        return self._opened[name]

    def register_views(self, names: Iterable[str] = RELATIONS) -> None:
        """Register relations as temporary views named `<target>_<name>`."""
        for name in names:
            self.read(name).createOrReplaceTempView(f"{self.target}_{name}")

    def register_tables(self, database: str) -> None:
        """Register the materialized relations in the session catalog as `<database>.<name>`.

        They are plain external Parquet tables that point at the current version, so any tool that
        shares the catalog can read them. Registering again points them at the latest version.
        """
        catalog = self.spark.catalog
        fs = FileSystem(self.spark, self.store.path)
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for relation in RELATIONS.values():
            if relation.kind != TABLE:
                continue
            name = f"{database}.{relation.name}"
            versions = self._table(relation.name).versions
            location = fs.absolute(versions.folder(versions.current()["live"][0]))
            if catalog.tableExists(name):
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, location]
                )
                catalog.refreshTable(name)
            else:
                catalog.createTable(
                    name, location, "parquet", self.read(relation.name).schema
                )

    def inventory(self) -> DataFrame:
        """Return each relation's layer, kind, row count and the attempt that published it."""
        return union_all(
            self.read(name).select(
                lit(name).alias("table_name"),
                lit(relation.layer).alias("layer"),
                lit(relation.kind).alias("kind"),
                count("*").alias("n_rows"),
                lit(self.labels(name)["attempt"]).alias("attempt"),
            )
            for name, relation in RELATIONS.items()
        )

    def _table(self, name: str) -> Table:
        return self.store.within(RELATIONS[name].layer).table(name)

    def _run_of(self, name: str) -> Run:
        labels = self.labels(name)
        if not labels:
            raise MissingTableError(
                f"{name} has not been published in {self.store.path}"
            )
        return Run.from_record(labels["run"])

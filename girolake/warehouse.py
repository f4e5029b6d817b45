"""Look up raw tables and models by name."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from girolake.lake.store import MONTH_PARTITION_COLUMN, Table, TableStore
from girolake.models.calendar import DEFAULT_CALENDAR, Calendar
from girolake.models.lineage import MODELS
from girolake.sources.extracts import RawInput

# Pins the last snapshot that passed staging validation when a newer build has failed it.
APPROVED = "approved"


class StagingValidationError(ValueError):
    """Raised when a request could only be served from data that failed staging validation."""


class Warehouse:
    """Resolves ``warehouse["mart_risk"]`` to a registered table, or else computes the model.

    The same report can therefore run directly on raw extracts or, far more cheaply, on a built
    warehouse. ``readers`` maps table names to reader functions, which are called on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[str, Callable[[], DataFrame]],
        calendar: Calendar = DEFAULT_CALENDAR,
        skipped: Iterable[str] = (),
        shows_months: bool = False,
    ):
        self.spark = spark
        self.calendar = calendar
        self._given = dict(readers)
        self._skipped = set(skipped)
        self._shows_months = shows_months
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, latest: bool = False
    ) -> "Warehouse":
        """Open a folder containing Parquet extracts, ingested raw tables or a built warehouse.

        If the last build failed staging validation, this opens the last snapshot that passed.
        Set ``latest`` to get the rejected staging tables and the models built without them instead.
        """
        store = TableStore(spark, folder)
        if "build" not in store.notes:
            raw_warehouse = cls(spark, RawInput([folder]).readers(spark))
            return raw_warehouse.with_tables(
                store, store.tables.values(), DEFAULT_CALENDAR
            )
        if (rejected := store.notes["build"]["rejected"]) and not latest:
            store = store.pinned(APPROVED)
            if store is None:
                raise StagingValidationError(
                    f"no build has passed the tests of {', '.join(rejected)}"
                )
        build_info = store.notes["build"]
        readers = RawInput.from_note(build_info["input"]).readers(spark)
        raw_warehouse = cls(spark, readers, skipped=build_info["skipped"])
        return raw_warehouse.with_tables(
            store, store.tables.values(), Calendar.parse(build_info["calendar"])
        )

    @classmethod
    def of(
        cls, calendar: Calendar = DEFAULT_CALENDAR, **tables: DataFrame
    ) -> "Warehouse":
        """Create a warehouse from existing DataFrames, such as catalog tables."""
        spark = next(iter(tables.values())).sparkSession
        return cls(
            spark, {name: partial(tables.get, name) for name in tables}, calendar
        )

    def with_tables(
        self, store: TableStore, tables: Iterable[Table], calendar: Calendar
    ) -> "Warehouse":
        """Return a copy of this warehouse with ``tables`` from ``store`` also registered."""
        readers = {
            table.name: partial(store.read, table, with_month=True) for table in tables
        }
        return Warehouse(self.spark, self._given | readers, calendar, self._skipped)

    def by_month(self) -> "Warehouse":
        """Return a copy in which month-partitioned tables expose ``MONTH_PARTITION_COLUMN``."""
        return Warehouse(
            self.spark, self._given, self.calendar, self._skipped, shows_months=True
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name in self._skipped and not self.is_stored(name):
                raise StagingValidationError(
                    f"{name} was skipped at the gate and has no earlier table"
                )
            df = self._given[name]() if name in self._given else self.define(name)
            self._opened[name] = (
                df if self._shows_months else df.drop(MONTH_PARTITION_COLUMN)
            )
        return self._opened[name]

    def define(self, name: str) -> DataFrame:
        """Compute a model from its inputs, even if it is already materialised."""
        if name not in MODELS:
            raise KeyError(f"no table or model is called {name}")
        model = MODELS[name]
        if model.covered_by and self.is_stored(model.covered_by):
            return self[model.covered_by]
        context = {"spark": self.spark, "calendar": self.calendar}
        return model.define(
            *(context.get(param) or self[param] for param in model.parameters)
        )

    def expose(self, names: Iterable[str]) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that can reference any raw table or model by name."""
        tokens = set(re.findall(r"\w+", query.lower()))
        self.expose(tokens & {*MODELS, *self._given})
        return self.spark.sql(query)

    def is_stored(self, name: str) -> bool:
        """Return whether a model is a registered table, or a view whose parents are all stored."""
        model = MODELS[name]
        return name in self._given or (
            model.is_view and all(map(self.is_stored, model.parents))
        )

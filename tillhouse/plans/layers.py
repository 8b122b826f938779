"""Lazy access to the raw, clean and warehouse tables of a folder."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import join_on
from tillhouse.plans import dimensions
from tillhouse.plans.cleaning import CLEANING_RULES, clean_table, clean_export
from tillhouse.plans.fact import FACT_INPUTS, fact_sales, fact_sales_of_stored
from tillhouse.schemas import CLEAN, CLEAN_TABLES, DWH, DWH_TABLES, RAW, RAW_TABLES
from tillhouse.session import run_in_parallel
from tillhouse.sources.exports import read_export
from tillhouse.sources.warehouse import LayerStore, Warehouse

Tables = Mapping[str, DataFrame]

_STAR_SCHEMA_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    "dim_date": lambda clean: dimensions.dim_date(clean["orders"]),
    "dim_customer": lambda clean: dimensions.dim_customer(clean["customers"]),
    "dim_product": lambda clean: dimensions.dim_product(clean["products"]),
    "dim_seller": lambda clean: dimensions.dim_seller(clean["sellers"]),
    "dim_order": lambda clean: dimensions.dim_order(
        clean["orders"], clean["order_reviews"]
    ),
    "fact_sales": fact_sales,
}


def build_star_schema(clean: Tables, stored: bool = False) -> dict[str, DataFrame]:
    """Build the five dimensions and the sales fact from the seven clean tables.

    Set ``stored`` if the clean tables are cheap to rescan, so that the fact shuffles less data.
    """
    builders = (
        {**_STAR_SCHEMA_BUILDERS, "fact_sales": fact_sales_of_stored}
        if stored
        else _STAR_SCHEMA_BUILDERS
    )
    return {table: build(clean) for table, build in builders.items()}


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that opens each table on first access, so a job reads only the files it needs."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def together(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Open some or all tables in parallel, since each requires listing and inspecting files."""
        return run_in_parallel(
            SparkSession.active(), self.__getitem__, names or self._names
        )


class DerivedLayers:
    """Clean and warehouse tables as query plans over raw tables, with no intermediate storage.

    With ``rescan``, each table is scanned for duplicate keys when opened, and cleaning shuffles
    only those rows. This costs extra scans and requires the session's shared scratch folder.
    """

    def __init__(self, raw: Tables, rescan: bool = False):
        self.raw = raw
        self.clean = LazyTables(CLEAN_TABLES, partial(clean_table, raw, stored=rescan))
        # Queries that don't need English category names can skip the translation join.
        self.untranslated = LazyTables(
            CLEAN_TABLES, lambda table: clean_export(raw[table], table, stored=rescan)
        )
        self.dwh = LazyTables(DWH_TABLES, self._star_table)

    def sales(self, *attributes: str) -> DataFrame:
        """Return the sales fact with extra clean item, order, product or customer columns."""
        return fact_sales(self.untranslated.together(FACT_INPUTS), attributes)

    def _star_table(self, table: str) -> DataFrame:
        return (
            self.sales()
            if table == "fact_sales"
            else _STAR_SCHEMA_BUILDERS[table](self.clean)
        )


class StoredLayers:
    """The same tables as ``DerivedLayers``, read from the stored output of a refresh."""

    def __init__(self, store: LayerStore):
        self.raw = LazyTables(RAW_TABLES, partial(store.read, RAW))
        self.clean = LazyTables(CLEAN_TABLES, partial(store.read, CLEAN))
        self.untranslated = LazyTables(CLEAN_TABLES, self._untranslated)
        self.dwh = LazyTables(DWH_TABLES, partial(store.read, DWH))

    def sales(self, *attributes: str) -> DataFrame:
        """Return the sales fact with extra clean item, order, product or customer columns."""
        fact = df = self.dwh["fact_sales"]
        for table in FACT_INPUTS:
            key = CLEANING_RULES[table].key
            columns = [
                name for name in attributes if name in CLEANING_RULES[table].columns
            ]
            if columns:
                df = join_on(
                    df, self.untranslated[table].select(*key, *columns), key, "left"
                )
        return df.select(*fact.columns, *attributes)

    def _untranslated(self, table: str) -> DataFrame:
        df = self.clean[table]
        return (
            df.select(*CLEANING_RULES[table].columns).distinct()
            if table == "products"
            else df
        )


Layers = DerivedLayers | StoredLayers


def open_layers(spark: SparkSession, folder: str, rescan: bool = False) -> Layers:
    """Open the layers of a refreshed warehouse, or derive them from a folder of Parquet exports.

    See ``DerivedLayers`` for ``rescan``.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return StoredLayers(warehouse)
    return DerivedLayers(
        LazyTables(RAW_TABLES, partial(read_export, spark, folder)), rescan
    )

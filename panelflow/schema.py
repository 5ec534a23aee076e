"""Table schemas: columns, types and constraints.

Parquet does not enforce constraints, so loads validate them with queries before writing.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame

from panelflow.functions.numbers import AMOUNT_TYPE


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when the input omits the column."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    A fact table has a foreign key to each of its `dimensions`, named after that dimension's
    primary key. `measure` is the additive column, and `kind` is the dimension that identifies
    what was measured. A `fixed` table does not grow with data volume.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    dimensions: tuple[Self, ...] = ()
    measure: str | None = None
    kind: Self | None = None
    fixed: bool = False

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """Columns outside the primary and natural keys, which a revision may update."""
        return [name for name in self.columns[1:] if name not in self.natural_key]

    @property
    def unique_keys(self) -> dict[str, tuple[str, ...]]:
        keys = {"primary": (self.primary_key,), "natural": self.natural_key}
        return {name: key for name, key in keys.items() if key}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


class TableStore(Protocol):
    """Interface for reading declared tables from a directory, warehouse or database."""

    def read(self, table: Table) -> DataFrame: ...


def load_order(tables: Collection[Table]) -> tuple[list[Table], list[Table]]:
    """Group tables in load order: dimensions first, then the fact tables that reference them."""
    return [t for t in tables if not t.dimensions], [t for t in tables if t.dimensions]


def _id_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


def _string_field(name: str, max_length: int, nullable: bool = False) -> Field:
    return Field(name, "string", nullable, max_length)


DIM_COUNTRY = Table(
    "dim_country",
    (
        *_id_fields("country_id"),
        _string_field("name", 100),
        _string_field("code", 10),
        _string_field("region", 50, nullable=True),
        Field("accession_date", "date", nullable=True),
    ),
)
DIM_TIME = Table(
    "dim_time",
    (
        *_id_fields("time_id"),
        Field("year", "int"),
        Field("quarter", "int", nullable=True),
        Field("month", "int", nullable=True),
    ),
    fixed=True,
)
DIM_FLOW_TYPE = Table(
    "dim_flow_type",
    (
        *_id_fields("flow_type_id"),
        _string_field("name", 100),
        _string_field("category", 50, nullable=True),
    ),
    fixed=True,
)
DIM_SOURCE = Table(
    "dim_source",
    (
        *_id_fields("source_id"),
        _string_field("name", 100),
        _string_field("dataset", 50),
        _string_field("source_type", 50, nullable=True),
        _string_field("filter_text", 255, nullable=True),
    ),
    fixed=True,
)
DIM_INDICATOR = Table(
    "dim_indicator",
    (
        *_id_fields("indicator_id"),
        _string_field("name", 100),
        _string_field("unit", 50),
        _string_field("description", 255, nullable=True),
    ),
    fixed=True,
)

_QUALITY_FIELDS = (
    Field("is_interpolated", "boolean", default="false"),
    _string_field("quality_flag", 20, nullable=True),
)
FACT_MIGRATION = Table(
    "fact_migration",
    (
        *_id_fields(
            "migration_id", "country_id", "time_id", "flow_type_id", "source_id"
        ),
        Field("migrants", "bigint", nullable=True),
        *_QUALITY_FIELDS,
    ),
    natural_key=("country_id", "time_id", "flow_type_id", "source_id"),
    dimensions=(DIM_COUNTRY, DIM_TIME, DIM_FLOW_TYPE, DIM_SOURCE),
    measure="migrants",
    kind=DIM_FLOW_TYPE,
)
FACT_INDICATOR = Table(
    "fact_indicator",
    (
        *_id_fields(
            "indicator_fact_id", "country_id", "time_id", "indicator_id", "source_id"
        ),
        Field("value", AMOUNT_TYPE),
        *_QUALITY_FIELDS,
    ),
    natural_key=("country_id", "time_id", "indicator_id", "source_id"),
    dimensions=(DIM_COUNTRY, DIM_TIME, DIM_INDICATOR, DIM_SOURCE),
    measure="value",
    kind=DIM_INDICATOR,
)
FACT_FORECAST = Table(
    "fact_forecast",
    (
        *_id_fields("forecast_id", "country_id", "time_id", "flow_type_id"),
        Field("value", AMOUNT_TYPE),
        _string_field("method", 100),
        Field("created_at", "timestamp_ntz", default="localtimestamp()"),
    ),
    dimensions=(DIM_COUNTRY, DIM_TIME, DIM_FLOW_TYPE),
    measure="value",
    kind=DIM_FLOW_TYPE,
)

DIMENSIONS = (DIM_COUNTRY, DIM_TIME, DIM_FLOW_TYPE, DIM_SOURCE, DIM_INDICATOR)
OBSERVED_FACTS = (FACT_MIGRATION, FACT_INDICATOR)
FACTS = (*OBSERVED_FACTS, FACT_FORECAST)
TABLES = DIMENSIONS + FACTS


def _staging_table(name: str, fact: Table) -> Table:
    """Define a staging table for unvalidated fact rows, with amounts stored as doubles."""
    data_fields = tuple(
        replace(
            field,
            type="double" if field.type == AMOUNT_TYPE else field.type,
            nullable=True,
        )
        for field in fact.fields
    )
    metadata_fields = (
        *_id_fields("batch_id"),
        Field("revised_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
    )
    return replace(fact, name=name, fields=data_fields + metadata_fields)


STAGED_MIGRATION = _staging_table("staged_migration", FACT_MIGRATION)
STAGED_INDICATOR = _staging_table("staged_indicator", FACT_INDICATOR)
STAGING_TABLES = {FACT_MIGRATION: STAGED_MIGRATION, FACT_INDICATOR: STAGED_INDICATOR}

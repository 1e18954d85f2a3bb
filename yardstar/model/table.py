"""Table definitions: the single source of schemas and constraints for readers, loads and checks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
SHORT = ShortType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
DAY_COUNT = DecimalType(10, 2)

# Sentinel default for columns that hold the row's creation timestamp.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        width: the maximum string length, ignoring trailing spaces.
        allowed: the valid values of an enum column.
        refers_to: the table whose first column this foreign key references.
        after: another column in the same row that this one must be later than.
        default: the value used when a record omits the column.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()
    refers_to: Table | None = None
    positive: bool = False
    after: str | None = None
    default: object = None


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition in one warehouse layer.

    Attributes:
        key: the natural key, which identifies an entity in the source systems.
        unique: additional column sets that must be unique across entities.
        write_once: columns that keep their first stored value in an upsert.
    """

    layer: str
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    write_once: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return self.full_name

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def id(self) -> str:
        """The name of the first column: the source id, or the surrogate key in the star schema."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def extended(self, layer: str, *fields: Field) -> Table:
        """Return a copy of this table in another layer, with `fields` appended."""
        return replace(self, layer=layer, fields=self.fields + fields)


def required(name: str, data_type: DataType, **constraints) -> Field:
    return Field(name, data_type, required=True, **constraints)


def optional(name: str, data_type: DataType, **constraints) -> Field:
    return Field(name, data_type, **constraints)

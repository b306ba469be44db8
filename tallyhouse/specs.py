"""Declarative input table specs that drive type casting and validation."""

from dataclasses import dataclass
from enum import Enum, auto


class FieldKind(Enum):
    """A column's logical type, which determines how it is cast and validated."""

    ID = auto()
    NAME = auto()
    CODE = auto()
    DATE = auto()
    QUANTITY = auto()
    MONEY = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table, whose key has the same name."""

    name: str
    kind: FieldKind
    required: bool = True
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first field is its key. Foreign keys are checked in field order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    def of_kind(self, *kinds: FieldKind) -> list[str]:
        return [field.name for field in self.fields if field.kind in kinds]


MAX_NAME_LENGTH = 50
MAX_ORDER_NO_LENGTH = 30
MAX_QUANTITY = 2**31 - 1

REGIONS = TableSpec(
    "regions",
    (
        Field("region_id", FieldKind.ID),
        Field("region_name", FieldKind.NAME, max_length=MAX_NAME_LENGTH),
    ),
)
RESELLERS = TableSpec(
    "resellers",
    (
        Field("reseller_id", FieldKind.ID),
        Field("reseller_name", FieldKind.NAME, max_length=MAX_NAME_LENGTH),
        Field("region_id", FieldKind.ID, parent="regions"),
    ),
)
PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", FieldKind.ID),
        Field("product_name", FieldKind.NAME, max_length=MAX_NAME_LENGTH),
        Field("unit_cost", FieldKind.MONEY),
    ),
)
PRODUCTION = TableSpec(
    "production",
    (
        Field("production_id", FieldKind.ID),
        Field("product_id", FieldKind.ID, parent="products"),
        Field("quantity", FieldKind.QUANTITY),
        Field("production_date", FieldKind.DATE),
    ),
)
ORDER_FEED = TableSpec(
    "order_feed",
    (
        Field("order_no", FieldKind.CODE, max_length=MAX_ORDER_NO_LENGTH),
        Field("order_date", FieldKind.DATE),
        Field("reseller_id", FieldKind.ID, parent="resellers"),
        Field("region_id", FieldKind.CODE, required=False),
        Field("product_id", FieldKind.ID, parent="products"),
        Field("quantity", FieldKind.QUANTITY),
        Field("unit_price", FieldKind.MONEY),
    ),
)

# In dependency order: parent tables come before their children.
MASTER_TABLES = {spec.name: spec for spec in (REGIONS, RESELLERS, PRODUCTS, PRODUCTION)}

# The master tables that order lines depend on, directly or transitively.
ORDER_PARENTS = ("regions", "resellers", "products")

# The columns that identify a feed row and define the sort order.
FEED_SORT_COLUMNS = ("source_file", "source_row")

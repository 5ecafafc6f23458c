"""Schema definitions and validation for the raw tables.

The source enforces no constraints: any value may be null, any row may be duplicated and any foreign
key may be orphaned. Timestamps have no time zone and are in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 4)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "hourly_sales": columns(
        order_date=TIMESTAMP_NTZ,
        listing_id=STRING,
        country_code=STRING,
        converted_revenue=MONEY,
        quantity=LONG,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "listings": columns(
        id=LONG,
        listing_id=STRING,
        product_id=LONG,
        listing_is_active=BOOLEAN,
        listing_mp_page_id=STRING,
        listing_mp_primary_id=STRING,
    ),
    "listing_prices": columns(
        l_id=LONG,
        marketplace_id=LONG,
        country_code=STRING,
        marketplace_group=STRING,
        seller_id=LONG,
        account_id=STRING,
    ),
    "products": columns(
        id=LONG,
        master_id=STRING,
        product_name=STRING,
        partner_id=LONG,
        partner_name=STRING,
    ),
    "brand_hierarchy": columns(
        id=LONG,
        catalog_brand_id=LONG,
        catalog_brand=STRING,
        is_terminal_level=BOOLEAN,
        parent_id=LONG,
    ),
    "brand_assignments": columns(
        vendor_id=LONG,
        country_code=STRING,
        ecommerce_manager=STRING,
        ecommerce_manager_email=STRING,
        director_of_ecommerce=STRING,
        director_of_ecommerce_email=STRING,
    ),
    "seller_listings": columns(
        id=LONG, catalog_listing_id=STRING, asin_id=LONG, vendor_name=STRING
    ),
    "order_headers": columns(
        id=LONG,
        purchase_date=TIMESTAMP_NTZ,
        channel=STRING,
        status=STRING,
        updated_at=TIMESTAMP_NTZ,
    ),
    "order_items": columns(
        order_id=LONG,
        seller_listing_id=LONG,
        currency_id=LONG,
        quantity=LONG,
        initial_quantity=LONG,
        item_price=MONEY,
        initial_item_price=MONEY,
        item_promotion_discount=MONEY,
        created_at=TIMESTAMP_NTZ,
    ),
    "demand_forecasts": columns(
        master_id=STRING,
        marketplace_id=LONG,
        marketplace_name=STRING,
        week_start=DATE,
        base_rate=RATE,
        base_rate_overwrite=RATE,
        promo_increase=RATE,
        promo_increase_overwrite=RATE,
        seasonal_increase=RATE,
        seasonal_increase_overwrite=RATE,
        effective_start_date=DATE,
        effective_end_date=DATE,
    ),
    "finance_plans": columns(
        partner=STRING, month_label=STRING, units=RATE, scenario=STRING
    ),
    "daily_inventories": columns(
        snapshot_date=DATE,
        master_id=STRING,
        region_code=STRING,
        subsidiary_entity=STRING,
        stock_condition=STRING,
        is_virtual=BOOLEAN,
        quantity=LONG,
        inventory_value_usd=MONEY,
    ),
}
SCHEMAS["inventory_history"] = SCHEMAS["daily_inventories"]

# Columns that only a few jobs read. Those jobs request them by name; all others run without them.
OPTIONAL_COLUMNS = {
    "hourly_sales": ("loaded_at",),
    "listings": ("listing_mp_page_id", "listing_mp_primary_id"),
    "listing_prices": ("marketplace_id", "seller_id"),
    "products": ("product_name",),
    "brand_hierarchy": ("parent_id",),
    "brand_assignments": tuple(SCHEMAS["brand_assignments"].names[2:]),
    "seller_listings": ("asin_id",),
    "order_headers": ("updated_at",),
    "demand_forecasts": ("effective_start_date",),
}
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LONG: 19}


class SchemaError(ValueError):
    """Raised when input tables are missing required columns or have incompatible column types."""


def check(tables: Mapping[str, tuple[StructType, Iterable[StructField]]]) -> None:
    """Validate each table's schema against its required columns, reporting all mismatches at once.

    Extra columns are allowed, as are narrower types that can be upcast losslessly.
    """
    errors = []
    for table, (actual_schema, required_fields) in tables.items():
        actual_types = _get_column_types(actual_schema)
        for field in required_fields:
            if (actual_type := actual_types.get(field.name.lower())) is None:
                errors.append(f"{table}.{field.name} is missing")
            elif not _can_upcast(actual_type, field.dataType):
                actual = actual_type.simpleString()
                expected = field.dataType.simpleString()
                errors.append(f"{table}.{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))


def widen_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Upcast narrower columns to their types in `target_schema`."""
    actual_types = _get_column_types(df.schema)
    casts = {
        name: col(name).cast(target_type)
        for name, target_type in _get_column_types(target_schema).items()
        if actual_types.get(name, target_type) != target_type
        and _can_upcast(actual_types[name], target_type)
    }
    return df.withColumns(casts) if casts else df


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas by column name, keeping the first type unless it upcasts to a later one."""
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema.toNullable():
            existing_field = fields.setdefault(field.name.lower(), field)
            if _can_upcast(existing_field.dataType, field.dataType):
                fields[field.name.lower()] = StructField(
                    existing_field.name, field.dataType
                )
    return StructType(list(fields.values()))


def with_optional_columns(df: DataFrame, table: str) -> DataFrame:
    """Add a raw table's missing optional columns as typed nulls."""
    missing_fields = [
        field
        for field in SCHEMAS[table]
        if field.name not in _get_column_types(df.schema)
    ]
    return df.select(
        "*", *(lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
    )


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether `source_type` can be cast losslessly to `target_type`."""
    if source_type in (target_type, NullType()) or (source_type, target_type) == (
        DATE,
        TIMESTAMP_NTZ,
    ):
        return True
    if isinstance(source_type, DecimalType):
        integer_digits = source_type.precision - source_type.scale
        scale = source_type.scale
    elif source_type in _INTEGER_DIGITS:
        integer_digits = _INTEGER_DIGITS[source_type]
        scale = 0
    else:
        return False
    if isinstance(target_type, DecimalType):
        return (
            integer_digits <= target_type.precision - target_type.scale
            and scale <= target_type.scale
        )
    return target_type == LONG and integer_digits < _INTEGER_DIGITS[LONG] and not scale

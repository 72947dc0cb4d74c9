"""Schema definitions and validation for the source tables and the serving table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = COUNT = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
DATE = DateType()
REAL = DoubleType()
PRICE = DecimalType(10, 2)
IDS = ArrayType(ID)
VECTOR = ArrayType(REAL)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS: Mapping[str, StructType] = {
    "users": columns(global_user_id=ID, base_user_id=ID),
    "leads": columns(global_user_id=ID, phone_id=ID, email_address_id=ID),
    "interests": columns(
        id=ID,
        base_user_id=ID,
        canonical_course_id=ID,
        city=TEXT,
        created_at=TIME,
        course_level=TEXT,
    ),
    "wishes": columns(
        global_user_id=ID, canonical_course_id=ID, university_id=ID, city_id=ID
    ),
    "course_orders": columns(
        id=ID, base_user_id=ID, checkout_step=TEXT, dirty=FLAG, created_at=TIME
    ),
    "line_items": columns(order_id=ID, offer_id=ID),
    "offers": columns(
        id=ID,
        course_id=ID,
        offered_price=PRICE,
        enabled=FLAG,
        visible=FLAG,
        restricted=FLAG,
    ),
    "courses": columns(id=ID, campus_id=ID, canonical_course_id=ID),
    "canonical_courses": columns(id=ID, name=TEXT),
    "campuses": columns(id=ID, city=TEXT, state=TEXT),
    "cities": columns(id=ID, name=TEXT, state=TEXT),
}

SERVING_SCHEMA = columns(
    base_user_id=ID,
    contact_id=ID,
    city=TEXT,
    canonical_course_id=ID,
    channel=TEXT,
    id_offer=ID,
    model_version=TEXT,
    searched=ID,
    prob=REAL,
    last_update_recommendation=TIME,
)

READABLE_SCHEMAS: Mapping[str, StructType] = {
    **SOURCE_SCHEMAS,
    "past_recommendations": SERVING_SCHEMA,
    "order_corrections": SOURCE_SCHEMAS["course_orders"],
    "search_corrections": columns(base_user_id=ID, canonical_course_id=ID),
    "offer_changes": columns(
        id=ID,
        offer_id=ID,
        offered_price=PRICE,
        enabled=FLAG,
        visible=FLAG,
        restricted=FLAG,
        changed_at=TIME,
    ),
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).where("false").selectExpr(*null_exprs)


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of `schema` from `df`, in the declared order and with the declared types.

    Narrower numeric types are upcast, and timestamps without a time zone are interpreted as UTC. Missing columns and
    any other type mismatches are reported together in a `SchemaError`.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs, errors = [], []
    for field in schema:
        name = field.name
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{name} is missing")
        elif actual_type.simpleString() == expected_type:
            select_exprs.append(name)
        elif isinstance(actual_type, TimestampNTZType) and field.dataType == TIME:
            select_exprs.append(
                f"timestamp_seconds(CAST({name} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)))"
            )
        elif _can_upcast(actual_type, field.dataType):
            select_exprs.append(f"CAST({name} AS {expected_type})")
        else:
            errors.append(
                f"{name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
    if select_exprs == df.columns:
        return df
    return df.selectExpr(*select_exprs).toDF(*schema.names)


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    if expected == ID:
        return isinstance(actual, ByteType | ShortType | IntegerType)
    return expected == REAL and isinstance(actual, FloatType)

"""Column lists and type rules for the trip layers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw trip columns in upload order.
RAW_TRIP_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

# A raw row is dropped when any of these is missing (a NaN fare counts as missing).
REQUIRED_COLUMNS = [
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "fare_amount",
    "payment_type", "trip_type", "passenger_count",
]

# The merge key of the insert-only loads.
MERGE_KEY = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
# What tells one trip from another when uploads send it again.
TRIP_IDENTITY = ["VendorID", *MERGE_KEY, "PULocationID", "DOLocationID"]
SILVER_KEY = ["pickup_datetime", "dropoff_datetime"]

# Columns the loads use, with the kind of type each must have.
LOAD_COLUMN_KINDS = {
    "VendorID": "integer",
    "lpep_pickup_datetime": "timestamp",
    "lpep_dropoff_datetime": "timestamp",
    "PULocationID": "integer",
    "DOLocationID": "integer",
    "passenger_count": "integer",
    "trip_distance": "numeric",
    "fare_amount": "numeric",
    "extra": "numeric",
    "mta_tax": "numeric",
    "tip_amount": "numeric",
    "tolls_amount": "numeric",
    "improvement_surcharge": "numeric",
    "total_amount": "numeric",
    "payment_type": "integer",
    "trip_type": "integer",
    "congestion_surcharge": "numeric",
}

SILVER_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "pickup_time", "dropoff_time",
    "duration_min", "pickup_location_id", "dropoff_location_id", "passenger_count",
    "trip_distance", "distance_km", "average_speed_kph", "fare_amount", "price_per_km",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "payment_type", "trip_type", "congestion_surcharge", "Pickup_Time_Bin",
]

GOLD_COLUMNS = [
    "VendorID", "pickup_date", "pickup_time", "dropoff_time", "duration_min",
    "pickup_location", "pickup_location_id", "dropoff_location_id", "dropoff_location",
    "passenger_count", "trip_distance", "distance_km", "average_speed_kph", "fare_amount",
    "price_per_km", "tip_amount", "total_amount", "Pickup_Time_Bin", "hour_of_day",
]

LOOKUP_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# The three airport zones and their names in the shapes.
AIRPORT_IDS = (1, 132, 138)
AIRPORT_NAMES = ("Harbor Point Airport", "Eastgate International Airport", "Bayside Airport")

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)
_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.DecimalType)


def type_is_usable(kind: str, data_type: T.DataType | None) -> bool:
    """True when ``data_type`` can serve a load column of the given kind."""
    if data_type is None:
        return False
    if kind == "integer":
        return isinstance(data_type, _INTEGER_TYPES)
    if kind == "timestamp":
        return isinstance(data_type, _TIMESTAMP_TYPES)
    return isinstance(data_type, _NUMERIC_TYPES)


def check_trip_schema(schema: T.StructType) -> list[tuple[str, str | None, bool]]:
    """(column, found type name, usable) for every load column; names match ignoring case."""
    by_name = {f.name.lower(): f.dataType for f in schema.fields}
    rows = []
    for name, kind in LOAD_COLUMN_KINDS.items():
        found = by_name.get(name.lower())
        rows.append((name, found.simpleString() if found is not None else None,
                     type_is_usable(kind, found)))
    return rows


class SchemaError(ValueError):
    """A raw table lacks a column the loads need, or has it with an unusable type."""


def validate_trip_schema(schema: T.StructType) -> None:
    """Raise SchemaError unless every load column is present with a usable type."""
    bad = [(n, t) for n, t, ok in check_trip_schema(schema) if not ok]
    if bad:
        detail = ", ".join(f"{n} ({t or 'missing'})" for n, t in bad)
        raise SchemaError(f"raw trips are not loadable: {detail}")


def fit_columns(upload: DataFrame, stored: T.StructType) -> DataFrame:
    """An upload's rows with the ``stored`` columns in their order and types, then its new columns.

    Names match ignoring case; a stored column that the upload lacks is NULL.  Raises SchemaError if
    the upload lacks a column the loads need, names one twice, or holds a value that its stored type
    would change.  Values are only read where a type differs.
    """
    given = {f.name.lower(): f for f in upload.schema.fields}
    if len(given) < len(upload.columns):
        raise SchemaError("upload names a column twice")
    absent = [name for name in LOAD_COLUMN_KINDS if name.lower() not in given]
    if absent:
        raise SchemaError(f"upload lacks {', '.join(absent)}")
    known, columns, changes = {f.name.lower() for f in stored.fields}, [], {}
    for field in stored.fields:
        found = given.get(field.name.lower())
        if found is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = upload[found.name]
        kept = value
        if found.dataType != field.dataType:
            kept = value.try_cast(field.dataType)
            changes[field.name] = value.isNotNull() & ~value.eqNullSafe(kept.try_cast(found.dataType))
        columns.append(kept.alias(field.name))
    columns += [upload[f.name] for name, f in given.items() if name not in known]
    try:
        fitted = upload.select(*columns)
        changed = upload.agg(*[F.max(c).alias(name) for name, c in changes.items()]) if changes else None
    except AnalysisException as error:
        raise SchemaError(f"upload has a column of an unusable type: {error}") from error
    bad = [name for name, found in changed.first().asDict().items() if found] if changes else []
    if bad:
        raise SchemaError(f"upload holds values that the stored types would change: {', '.join(bad)}")
    return fitted

"""Explicit schemas for the service's JSON records and the input tables. Nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TODO_SCHEMA = _struct(
    userId=LongType(), id=LongType(), title=StringType(), completed=BooleanType()
)

# Zip codes and coordinates are strings to preserve leading and trailing zeros.
USER_SCHEMA = _struct(
    id=LongType(),
    name=StringType(),
    username=StringType(),
    email=StringType(),
    phone=StringType(),
    website=StringType(),
    company=_struct(name=StringType()),
    address=_struct(
        city=StringType(),
        zipcode=StringType(),
        geo=_struct(lat=StringType(), lng=StringType()),
    ),
)

# Map each column of the processed tables to its source JSON field, in column order.
TODO_FIELDS = {
    "todo_id": "id",
    "user_id": "userId",
    "title": "title",
    "completed": "completed",
}
USER_FIELDS = {
    "user_id": "id",
    "user_name": "name",
    "username": "username",
    "email": "email",
    "phone": "phone",
    "website": "website",
    "company_name": "company.name",
    "city": "address.city",
    "zipcode": "address.zipcode",
    "geo_lat": "address.geo.lat",
    "geo_lng": "address.geo.lng",
}

_RESPONSE_FIELDS = {
    "run_id": LongType(),
    "attempt": IntegerType(),
    "site_id": LongType(),
    "sent_at": TimestampType(),
    "logged_at": TimestampType(),
    "elapsed_ms": IntegerType(),
    "status": IntegerType(),
    "failure": StringType(),
    "body": StringType(),
}

TABLE_SCHEMAS = {
    "raw_todos": _struct(
        request_id=LongType(),
        userid=LongType(),
        id=LongType(),
        title=StringType(),
        completed=BooleanType(),
        fetched_at=TimestampType(),
    ),
    "raw_users": USER_SCHEMA,
    "fetch_runs": _struct(
        run_id=LongType(),
        site_id=LongType(),
        started_at=TimestampType(),
        start_id=LongType(),
        end_id=LongType(),
        concurrency=IntegerType(),
        max_retries=IntegerType(),
    ),
    "todo_responses": _struct(request_id=LongType(), **_RESPONSE_FIELDS),
    "user_responses": _struct(**_RESPONSE_FIELDS),
    "raw_files": _struct(
        folder_id=LongType(), file_path=StringType(), file_text=StringType()
    ),
    "site_addresses": _struct(site_id=LongType(), base_url=StringType()),
}

# A run may also reference the earlier run that it resumes.
RESUMABLE_RUN_SCHEMA = StructType(
    [*TABLE_SCHEMAS["fetch_runs"], StructField("resumes_run_id", LongType())]
)

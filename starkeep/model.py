"""Definitions of the customer record and the tables of the churn star schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

Schema = Mapping[str, str]
"""Column names and their Spark SQL types, in table order."""


class Field(NamedTuple):
    """One column of the customer record."""

    source_name: str
    name: str
    type: str


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its surrogate key, attributes and optional business key (`owner`)."""

    table: str
    key: str
    attributes: tuple[str, ...]
    owner: str | None = None

    @property
    def member_columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a dimension member."""
        return (self.owner, *self.attributes) if self.owner else self.attributes


# The customer record in column order: name in the source and landing zone, name in staging, type.
RECORD = (
    Field("customerid", "customerid", "string"),
    Field("count", "count", "bigint"),
    Field("country", "country", "string"),
    Field("state", "state", "string"),
    Field("city", "city", "string"),
    Field("zip_code", "zip_code", "bigint"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("gender", "gender", "string"),
    Field("senior_citizen", "seniorcitizen", "string"),
    Field("partner", "partner", "string"),
    Field("dependents", "dependents", "string"),
    Field("tenure_months", "tenure", "bigint"),
    Field("phone_service", "phoneservice", "string"),
    Field("multiple_lines", "multiplelines", "string"),
    Field("internet_service", "internetservice", "string"),
    Field("online_security", "onlinesecurity", "string"),
    Field("online_backup", "onlinebackup", "string"),
    Field("device_protection", "deviceprotection", "string"),
    Field("tech_support", "techsupport", "string"),
    Field("streaming_tv", "streamingtv", "string"),
    Field("streaming_movies", "streamingmovies", "string"),
    Field("contract", "contract", "string"),
    Field("paperless_billing", "paperlessbilling", "string"),
    Field("payment_method", "paymentmethod", "string"),
    Field("monthly_charges", "monthlycharges", "double"),
    Field("total_charges", "totalcharges", "double"),
    Field("churn_label", "churn_label", "string"),
    Field("churn_value", "churn_value", "bigint"),
    Field("churn_score", "churn_score", "bigint"),
    Field("cltv", "cltv", "bigint"),
    Field("churn_reason", "churn_reason", "string"),
    Field("record_modified", "record_modified", "timestamp_ntz"),
)

CUSTOMER_ID = "customerid"
MODIFIED_AT = "record_modified"
FACT_KEY = "churn_key"
BILLING = ("contract", "paperlessbilling", "paymentmethod")
AMOUNTS = ("tenure", "monthlycharges", "totalcharges")
MEASURES = ("churn_label", "churn_value", "churn_score", "cltv", "churn_reason")

CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    ("gender", "seniorcitizen", "partner", "dependents"),
    owner=CUSTOMER_ID,
)
LOCATION = Dimension(
    "dim_location",
    "location_key",
    ("country", "state", "city", "zip_code", "latitude", "longitude"),
)
SERVICE = Dimension(
    "dim_service",
    "service_key",
    (
        "phoneservice",
        "multiplelines",
        "internetservice",
        "onlinesecurity",
        "onlinebackup",
        "deviceprotection",
        "techsupport",
        "streamingtv",
        "streamingmovies",
    ),
    owner=CUSTOMER_ID,
)
DIMENSIONS = (CUSTOMER, LOCATION, SERVICE)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

ACCOUNT_ATTRIBUTES = (*CUSTOMER.attributes, *SERVICE.attributes, *BILLING)
"""The categorical columns that describe a customer's household, services and billing."""

SOURCE = "churn_source"
LANDING = "churn_landing"
LANDING_FILES = "landing_files"
STAGING = "churn_staging"
FACT = "fact_churn"
FACT_STAGING = "staging_fact_churn"
CONTROL = "control_table"
LANDING_QUARANTINE = "quarantine_landing"
FACT_QUARANTINE = "quarantine_fact"

TARGETS = (STAGING, LOCATION.table, SERVICE.table, CUSTOMER.table, FACT)
"""The tables that are loaded incrementally, in load order. Each has its own watermark."""

STAGING_SCHEMA: Schema = {field.name: field.type for field in RECORD}

FACT_INPUTS = (
    CUSTOMER_ID,
    MODIFIED_AT,
    *LOCATION.attributes,
    *SERVICE.attributes,
    *MEASURES,
)
"""The staging columns needed to build a fact row."""


def staged_types(names: Iterable[str]) -> Schema:
    """Return the schema of the given staging columns."""
    return {name: STAGING_SCHEMA[name] for name in names}


def ddl(schema: Schema) -> str:
    """Format a schema as a DDL column list."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _dimension_schema(dimension: Dimension) -> Schema:
    return {dimension.key: "bigint", **staged_types(dimension.member_columns)}


_SOURCE_SCHEMA = {
    **{field.source_name: field.type for field in RECORD},
    "entry_channel": "string",
}

# Facts keep their record's timestamp for lineage; it is null in facts migrated from legacy loaders.
_FACT_BODY = {
    **dict.fromkeys(DIMENSION_KEYS, "bigint"),
    **staged_types((*MEASURES, MODIFIED_AT)),
}

SCHEMAS: Mapping[str, Schema] = {
    SOURCE: _SOURCE_SCHEMA,
    LANDING: dict.fromkeys((*_SOURCE_SCHEMA, "batch_id"), "string"),
    LANDING_FILES: {
        "file_path": "string",
        "written_at": "timestamp_ntz",
        "csv_text": "string",
    },
    STAGING: STAGING_SCHEMA,
    LOCATION.table: _dimension_schema(LOCATION),
    SERVICE.table: _dimension_schema(SERVICE),
    CUSTOMER.table: {
        **_dimension_schema(CUSTOMER),
        "effectivedate": "date",
        "enddate": "date",
        "iscurrent": "boolean",
    },
    FACT: {FACT_KEY: "bigint", **_FACT_BODY},
    FACT_STAGING: {CUSTOMER_ID: "string", **_FACT_BODY},
    CONTROL: {"table_name": "string", "last_load_timestamp": "timestamp_ntz"},
    LANDING_QUARANTINE: {
        **dict.fromkeys((*_SOURCE_SCHEMA, "batch_id", "file_path"), "string"),
        "problems": "array<struct<column_name: string, raw_value: string, reason: string>>",
    },
    FACT_QUARANTINE: {**staged_types(FACT_INPUTS), "missing_dimensions": "string"},
}

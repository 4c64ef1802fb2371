"""Declared schemas of the source tables. Timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _change_log_schema(table_schema: StructType) -> StructType:
    """Build a CDC schema in which each record holds the full row after the change."""
    columns = {field.name: field.dataType for field in table_schema}
    return _schema(
        change_id=LongType(), **columns, changed_at=_TIME, is_deleted=BooleanType()
    )


_EVENTS_SCHEMA = _schema(
    uuid=_TEXT,
    event=_TEXT,
    distinct_id=_TEXT,
    timestamp=_TIME,
    properties=_TEXT,
    team_id=_TEXT,
    _airbyte_extracted_at=_TIME,
    _airbyte_meta=_schema(changes=_TEXT),
)
_USERS_SCHEMA = _schema(
    id=_TEXT,
    organization_id=_TEXT,
    name=_TEXT,
    email=_TEXT,
    status=_TEXT,
    is_deactivated=BooleanType(),
)
_ACCOUNTS_SCHEMA = _schema(
    id=_TEXT,
    organization_id__c=_TEXT,
    name=_TEXT,
    industry=_TEXT,
    segment__c=_TEXT,
    seat_tier__c=_TEXT,
    current_arr__c=DoubleType(),
    annualrevenue=DoubleType(),
)

SCHEMAS = {
    "product_events": _EVENTS_SCHEMA,
    "product_users": _USERS_SCHEMA,
    "product_orgs": _schema(id=_TEXT, name=_TEXT, domain=_TEXT, created_at=_TIME),
    "crm_accounts": _ACCOUNTS_SCHEMA,
    "user_updates": _change_log_schema(_USERS_SCHEMA),
    "account_updates": _change_log_schema(_ACCOUNTS_SCHEMA),
    "event_feed_lines": _schema(line_id=LongType(), file_name=_TEXT, line=_TEXT),
    "support_surveys": _schema(
        response_id=LongType(),
        organization_id=_TEXT,
        responded_at=_TIME,
        score=IntegerType(),
    ),
    "account_terms": _schema(
        term_id=LongType(),
        account_id=_TEXT,
        starts_at=_TIME,
        renews_at=_TIME,
        is_cancelled=BooleanType(),
    ),
}

# Source tables required to build the marts.
MART_SOURCES = ("product_events", "product_users", "product_orgs", "crm_accounts")

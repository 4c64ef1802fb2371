"""Expressions that classify events by soft-delete status, sender and feature."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substr, substring_index, when

from orgpulse.functions.basics import first_match

EXTRACTED_AT = "_airbyte_extracted_at"

SYSTEM_PREFIX = "org-"
ANONYMOUS_PREFIX = "anon-"
SYSTEM_LEVEL = "system_level"
USER_LEVEL = "user_level"

ISSUES = "Issue Management"
AI = "AI Features"
FRONTEND = "Frontend/Navigation"
KNOWLEDGE_BASE = "Knowledge Base"
OTHER = "Other"

# LIKE pattern for each category's event names; the first match wins. An underscore is a
# single-character wildcard, so "email:sent" is classified as an AI event.
CATEGORY_PATTERNS = {
    ISSUES: "issue:%",
    AI: "%ai_%",
    FRONTEND: "frontend:%",
    KNOWLEDGE_BASE: "knowledge_base:%",
}

# Maps each category to the abbreviation used in column names.
CATEGORIES = {
    ISSUES: "issue",
    AI: "ai",
    FRONTEND: "frontend",
    KNOWLEDGE_BASE: "kb",
    OTHER: "other",
}

# First-party AI features emit "ai_<feature>:suggested" and "ai_<feature>:accepted".
AI_PREFIX = "ai_"
SUGGESTED_SUFFIX = ":suggested"
ACCEPTED_SUFFIX = ":accepted"


def is_flagged() -> Column:
    """Return whether a raw event record is soft-deleted."""
    return col("_airbyte_meta.changes").isNotNull()


def is_system_sender(sender: Column) -> Column:
    return sender.startswith(SYSTEM_PREFIX)


def extract_system_org_id(sender: Column) -> Column:
    """Extract the organization id (possibly empty) from a system sender; null for other senders."""
    return when(is_system_sender(sender), substr(sender, lit(len(SYSTEM_PREFIX) + 1)))


def event_source(sender: Column) -> Column:
    return when(is_system_sender(sender), SYSTEM_LEVEL).otherwise(USER_LEVEL)


def event_category(event_name: Column, strict: bool = False) -> Column:
    """Return the category of an event name. With ``strict``, underscores match literally."""
    underscore = r"\_" if strict else "_"
    cases = [
        (event_name.like(pattern.replace("_", underscore)), category)
        for category, pattern in CATEGORY_PATTERNS.items()
    ]
    return first_match(cases, OTHER)


def extract_feature(event_name: Column) -> Column:
    """Return the part of an event name before the first colon."""
    return substring_index(event_name, ":", 1)


def is_suggestion(event_name: Column) -> Column:
    return event_name.startswith(AI_PREFIX) & event_name.endswith(SUGGESTED_SUFFIX)


def is_acceptance(event_name: Column) -> Column:
    return event_name.startswith(AI_PREFIX) & event_name.endswith(ACCEPTED_SUFFIX)


def in_category(category: str) -> Column:
    """Return whether a staged event belongs to ``category``."""
    return col("event_category") == category


def is_user_level() -> Column:
    """Return whether a staged event came from a user rather than a system sender."""
    return col("event_source") == USER_LEVEL

"""Schemas, vocabularies and service-level policy used by the cleaning steps.

The vocabularies are the accepted spellings of each label after the folding
that the cleaning step applies (trim spaces, then upper case for priority and
the breach flag, lower case for the other fields).  They are plain data so a
caller can pass a corrected copy to the cleaning functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql.types import LongType, StringType, StructField, StructType

# The 19 text columns of a raw ticket export, in file order.
RAW_TEXT_COLUMNS = (
    "sys_id",
    "number",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "category",
    "subcategory",
    "assigned_to",
    "assignment_group",
    "opened_by",
    "location",
    "impact",
    "urgency",
    "resolution_time_hrs",
    "sla_breached",
    "short_description",
    "reopen_count",
    "close_notes",
)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_TEXT_COLUMNS])

# Staged export: the text columns plus the file a line came from and its arrival order.
STAGED_SCHEMA = StructType(
    list(RAW_SCHEMA.fields)
    + [StructField("source_file", StringType(), True), StructField("load_seq", LongType(), True)]
)

# Columns of the clean ticket table, in order.
CLEAN_COLUMNS = (
    "sys_id",
    "number",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "category",
    "assignment_group",
    "assigned_to",
    "location",
    "short_description",
    "resolution_time_hrs",
    "sla_breached",
    "reopen_count",
    "sla_target_hrs",
    "calc_resolution_hrs",
    "sla_breached_recalc",
)

# Accepted priority spellings (trimmed, upper-cased) and their labels.
PRIORITY_VOCAB = {
    "1 - CRITICAL": "1 - Critical",
    "CRITICAL": "1 - Critical",
    "P1": "1 - Critical",
    "2 - HIGH": "2 - High",
    "HIGH": "2 - High",
    "P2": "2 - High",
    "3 - MODERATE": "3 - Moderate",
    "P3": "3 - Moderate",
    "4 - LOW": "4 - Low",
    "LOW": "4 - Low",
}

# Accepted state spellings (trimmed, lower-cased) and their labels.
STATE_VOCAB = {
    "resolved": "Resolved",
    "closed": "Closed",
    "in progress": "In Progress",
    "new": "New",
    "on hold": "On Hold",
}

# Accepted category spellings (trimmed, lower-cased) and their labels.
CATEGORY_VOCAB = {
    "network": "Network",
    "software": "Software",
    "hardware": "Hardware",
    "access": "Access",
    "database": "Database",
    "security": "Security",
}

# Accepted assignment team spellings (trimmed, lower-cased) and their labels.
TEAM_VOCAB = {
    "infrastructure": "Infrastructure",
    "infra": "Infrastructure",
    "application support": "Application Support",
    "app support": "Application Support",
    "service desk": "Service Desk",
    "servicedesk": "Service Desk",
    "database admin": "Database Admin",
    "security ops": "Security Ops",
}

# Accepted breach flag spellings (trimmed, upper-cased); anything else is NULL.
SLA_FLAG_VOCAB = {"YES": "Yes", "NO": "No"}

# Resolution targets in hours per priority label; other labels get the default.
SLA_TARGET_HOURS = {"1 - Critical": 4, "2 - High": 8, "3 - Moderate": 24, "4 - Low": 72}
DEFAULT_TARGET_HOURS = 24

# Texts that stand for a missing resolution date, compared after trimming spaces, case-sensitively.
RESOLVED_PLACEHOLDERS = ("", "NULL", "N/A", "NA", "null", "n/a")

# Same idea for the profiling audit, compared after trimming and lower-casing.
PROFILE_PLACEHOLDERS = ("null", "n/a", "na")

# States that mean the ticket's work is finished.
FINISHED_STATES = ("Resolved", "Closed")

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class CleaningConfig:
    """Everything the cleaning step needs besides the data.  Frozen so one
    instance can be shared by many jobs."""

    priority_vocab: MappingProxyType = field(default_factory=lambda: MappingProxyType(dict(PRIORITY_VOCAB)))
    state_vocab: MappingProxyType = field(default_factory=lambda: MappingProxyType(dict(STATE_VOCAB)))
    category_vocab: MappingProxyType = field(default_factory=lambda: MappingProxyType(dict(CATEGORY_VOCAB)))
    team_vocab: MappingProxyType = field(default_factory=lambda: MappingProxyType(dict(TEAM_VOCAB)))
    sla_flag_vocab: MappingProxyType = field(default_factory=lambda: MappingProxyType(dict(SLA_FLAG_VOCAB)))
    targets: MappingProxyType = field(default_factory=lambda: MappingProxyType(dict(SLA_TARGET_HOURS)))
    default_target: int = DEFAULT_TARGET_HOURS
    placeholders: tuple = RESOLVED_PLACEHOLDERS
    key: str = "sys_id"
    order: str = "load_seq"


DEFAULT_CONFIG = CleaningConfig()

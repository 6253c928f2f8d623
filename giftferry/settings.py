"""Site-specific configuration (``Settings``) and per-run options (``RunOptions``)."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

HEAD_RULES = ("role", "living", "alumnus", "not_friend", "giving", "male")

_UNMODIFIED = {"modified_at": "created_at"}
_RECEIVED = {"received_at": "created_at"}

# Extra fields that the target requires in each job's load file: constants and aliases of existing columns.
# Each value is a SQL expression evaluated against the job's table.
REQUIRED_FIELDS = {
    "staff_user_upsert": {
        "digest_frequency": "'N'",
        "email_encoding": "'UTF-8'",
        "language": "'en_US'",
        "locale": "'en_US'",
        "time_zone": "'America/New_York'",
    },
    "address_load": {
        "name": "external_id",
        "is_default": "false",
        "copy_to_account": "is_primary",
    },
    "family_role_pair_load": {"relationship_object": "'Contact_Contact_Relationship'"},
    "contact_relation_load": {"create_reciprocal": "true"},
    "degree_catalog_load": _UNMODIFIED,
    "home_credential_load": {"name": "external_id"},
    "institution_account_match": {"industry": "'Education'"},
    "external_education_load": {"is_active": "false"},
    "campaign_load": _UNMODIFIED,
    "source_code_load": _UNMODIFIED,
    "designation_load": {"short_name": "fund_name", **_UNMODIFIED},
    "gift_batch_load": {
        "created_at": "last_processed_at",
        "modified_at": "last_processed_at",
    },
    "gift_transaction_load": _RECEIVED,
    "commitment_load": {"schedule_type": "'Custom'"},
    "commitment_schedule_load": {
        "payment_method": "'Unknown'",
        "period": "'Custom'",
        "type": "'CreateTransactions'",
    },
    "scheduled_payment_load": _RECEIVED,
    "open_writeoff_load": _RECEIVED,
    "closed_payment_load": _RECEIVED,
    "wealth_occurrence_load": {
        "research_type": "'Wealth'",
        "legacy_source": "'finance table'",
    },
    "note_occurrence_load": {"legacy_source": "'customprospect table'"},
}


@dataclass(frozen=True)
class Settings:
    """Site-specific settings. Jobs never read the system clock, so output depends only on settings and inputs."""

    as_of: datetime = datetime(2026, 7, 15)
    fiscal_year_start_month: int = 7

    home_institution: str = "Quillmere College"
    no_degree_school: str = "Law-No Degree"
    employer_placeholder: str = "EMPLOYER_PLACEHOLDER"
    annual_fund_campaigns: Sequence[str] = ("AB", "CR")

    staff_mail_domain: str = "quillmere.example"
    service_logins: Sequence[str] = ("svc_reports",)
    new_user_profile: str = "MINIMUM_ACCESS"

    # Rules for selecting a couple's head of household, highest priority first. Ties are broken by the lower id.
    head_rules: Sequence[str] = HEAD_RULES

    # Number of fiscal years before the holdout year that provide training labels for the retention model.
    retention_training_years: int = 3

    # Number of top gifts by amount to trace for the audit spot check.
    spot_check_gifts: int = 10

    # Substrings of the target's error messages that indicate an unrecognized state or country.
    place_error_patterns: Sequence[str] = (
        "state is not in the list",
        "country is not in the list",
    )

    # The contact point column that contains the email opt-out codes.
    email_opt_out_column: str = "inttype"

    # Maps city values that also contain a state and postal code to the corrected address fields.
    city_fixes: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "Port Vesk, Vesk Islands 00417": {
                "city": "Port Vesk",
                "state": "Vesk Islands",
                "postal_code": "00417",
            }
        }
    )

    # CSV dialect of the target's export, success and error files, for example ";" and "windows-1252".
    target_file_delimiter: str = ","
    target_file_encoding: str = "utf-8"

    # Load file header overrides. By default, the header is the column name in PascalCase.
    target_columns: Mapping[str, str] = field(
        default_factory=lambda: {
            **dict.fromkeys(("created_at", "created_on"), "CreatedDate"),
            **dict.fromkeys(("modified_at", "modified_on"), "LastModifiedDate"),
        }
    )
    required_fields: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: REQUIRED_FIELDS
    )

    def __post_init__(self) -> None:
        if not set(self.head_rules) <= set(HEAD_RULES):
            raise ValueError(f"head_rules must be among {', '.join(HEAD_RULES)}")
        if self.retention_training_years < 1:
            raise ValueError("retention_training_years must be at least 1")

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object. Each field provided replaces its default rather than merging with it."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if "as_of" in values:
            values["as_of"] = datetime.fromisoformat(values["as_of"])
        return cls(**values)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat, sort_keys=True)


@dataclass(frozen=True)
class RunOptions:
    """Options for a single job run.

    Attributes:
        output_dir: Each job writes under ``<output_dir>/<job name>``. If unset, a job writes to a new
            directory under ``spark.checkpoint.dir``. Required to resume a run or a stream.
        settings: Site-specific settings.
        strict: Fail the job on a data quality finding instead of only reporting it.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        poll_interval: Trigger interval at which a stream keeps polling for new files, e.g. ``"1 minute"``. If unset,
            the stream processes the available files and stops.
        foreign_keys: Path or catalog name of a table of foreign keys that replace those in the field dictionary.
        earlier_output: Output directory of the previous loads, used as the baseline for a cutover.
        prepared: Tables materialized by upstream jobs, keyed by the name of the plan they replace.
    """

    output_dir: str | None = None
    settings: Settings = field(default_factory=Settings)
    strict: bool = False
    files_per_batch: int | None = None
    poll_interval: str | None = None
    foreign_keys: str | None = None
    earlier_output: str | None = None
    prepared: Mapping[str, DataFrame] = field(default_factory=dict)


DEFAULTS = RunOptions()

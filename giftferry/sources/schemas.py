"""Declared schemas of the legacy tables, their code lists and the target's extracts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONTH_FLAGS = (
    "addrjan",
    "addrfeb",
    "addrmar",
    "addrapr",
    "addrmay",
    "addrjun",
    "addrjul",
    "addraug",
    "addrsep",
    "addroct",
    "addrnov",
    "addrdec",
)


class SchemaError(ValueError):
    """Raised when an input is missing, lacks a declared column or has a column of the wrong type."""


@dataclass(frozen=True)
class Table:
    """The definition of an input table.

    Attributes:
        name: Table name. The data is stored in ``<name>.<format>``, a file or a folder of files.
        key: Non-null key columns. Rows with the same key are exact duplicates.
        schema: The declared schema.
        has_copies: Whether the input may contain exact duplicate rows.
        split_by: Discriminator column for the record types that jobs read separately.
        bucket_by: Frequently used join key that the staged copy is bucketed by.
    """

    name: str
    key: tuple[str, ...]
    schema: StructType
    has_copies: bool = False
    split_by: str | None = None
    bucket_by: str | None = None

    def problems(self, actual_types: Mapping[str, str | None]) -> list[str]:
        """Return a message for each declared column that is missing from ``actual_types`` or has the wrong type."""
        mismatches = []
        for column in self.schema:
            if column.name not in actual_types:
                mismatches.append(f"{column.name} is missing")
            elif actual_types[column.name] != column.dataType.simpleString():
                mismatches.append(
                    f"{column.name} is {actual_types[column.name]}, not {column.dataType.simpleString()}"
                )
        return mismatches


def get_string_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, StringType)]


_TEXT = StringType()
_KEY = LongType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(19, 4)


def _schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_LEGACY = (
    Table(
        "corebio",
        ("coreid",),
        _schema(
            (_TEXT, "coreid coretbltyp coreconst coresex"),
            (_TIME, "corebirthd"),
            (
                _TEXT,
                "coremaritl coreethnic coresource coreindust corecomm coretext coreprefyr corealtid corettlbar",
            ),
            (_TIME, "corecrdate coredate"),
            (_TEXT, "deathid"),
            (_TIME, "deathdecdt"),
            (
                _TEXT,
                "deathcity deathplace deathcntry deathcause deathcomm deathnotif deathcorr",
            ),
        ),
    ),
    Table(
        "entity_name",
        ("namekey",),
        _schema(
            (_KEY, "namekey"),
            (
                _TEXT,
                "nameid nametype nametitle namefirst namemiddle namelast namesuffix nameformn nameplural",
            ),
            (_TEXT, "namesalut namecsalut namesource namecomm namepubfl namedflag"),
            (_TIME, "namecrdate namedate"),
        ),
        has_copies=True,
        split_by="nametype",
    ),
    Table(
        "relation",
        ("relkey",),
        _schema(
            (_KEY, "relkey relrevkey"),
            (_TEXT, "relid relrelatid relisa relwhose relisagrp relwhogrp"),
            (_TEXT, "reltitle relfirst relmiddle rellast relsuffix relsex"),
            (_TIME, "relbirthdt"),
            (_TEXT, "relcomm"),
            (_TIME, "relstrtdat relstopdat relcrdate reldate"),
        ),
        split_by="relisa",
    ),
    Table(
        "address",
        ("addrkey",),
        _schema(
            (_KEY, "addrkey"),
            (
                _TEXT,
                "addrid addrtype addrline1 addrline2 addrline3 addrcity addrplace addrzipcod addrcntry",
            ),
            (_TEXT, "addrcounty addrregion addrlocatr addrsource addrmc1"),
            (_TEXT, " ".join(MONTH_FLAGS)),
            (_TEXT, "addrphone addraltph addrfaxph addrph1rst addrph2rst addrph3rst"),
            (_TIME, "addrstart addrstop addrcrdate addrdate"),
        ),
        has_copies=True,
    ),
    Table(
        "contact_point",
        ("source_table", "rowkey"),
        _schema(
            (_KEY, "rowkey"),
            (_TEXT, "source_table ownerid srccode"),
            (_TIME, "crdate moddate"),
            (_TEXT, "phnnumber phntype phnrest phntxt4 phnchk1"),
            (_TIME, "phndate1"),
            (_TEXT, "intaddress inttype intpref intrest intpubfl intcomm"),
            (_TIME, "intstart intstop"),
        ),
        split_by="source_table",
    ),
    Table(
        "school",
        ("schlkey",),
        _schema(
            (_KEY, "schlkey"),
            (
                _TEXT,
                "schlid schlinstit schldegree schlschool schlcampus schlsource schldegyr schldegmn schldegdy",
            ),
            (_TEXT, "schlprefyr schlcon1 schlcon2 schlcon3 schlcon4 schlcomm"),
            (_TIME, "schlcrdate schldate"),
        ),
    ),
    Table(
        "jobs",
        ("jobskey",),
        _schema(
            (_KEY, "jobskey"),
            (
                _TEXT,
                "jobsid jobscpnyid jobsconame jobscodiv jobstitle jobsstatus jobsoccup jobsindust jobscomm",
            ),
            (_TIME, "jobsstrtdt jobsstopdt jobscrdate jobsdate"),
        ),
    ),
    Table(
        "gifts",
        ("giftkey",),
        _schema(
            (_KEY, "giftkey giftallkey giftjntkey giftplgkey gifthnrkey"),
            (_TEXT, "giftid gifttype"),
            (_MONEY, "giftamount giftjntamt giftamtplg gifttotal"),
            (
                _TEXT,
                "giftrest giftcamp giftsolic gifttender giftanon giftrevoke giftbatch giftchckno",
            ),
            (_TEXT, "giftclass1 giftclass2 giftsource giftcomm"),
            (_TIME, "gifteffdat giftprocdt giftcrdate giftdate"),
        ),
        split_by="gifttype",
        bucket_by="giftkey",
    ),
    Table(
        "payments",
        ("paykey",),
        _schema(
            (_KEY, "paykey paylinkkey"),
            (_TIME, "payduedate"),
            (_MONEY, "paydueamt paybalamt"),
            (_TIME, "paycrdate paydate"),
        ),
    ),
    Table(
        "research",
        ("source_table", "rowkey"),
        _schema(
            (_KEY, "rowkey"),
            (_TEXT, "source_table ownerid srccode"),
            (_TIME, "crdate moddate"),
            (_TEXT, "attrgroup donrlook1 donrlook2 donrlook3"),
            (_TIME, "donrdate1"),
            (_TEXT, "fintype"),
            (_MONEY, "finamount"),
            (_TEXT, "finratcomp finactive finlook1 findescr fincomm"),
            (_TIME, "finevaldt finacqdt"),
            (
                _TEXT,
                "cprscomm cprstext1 cprstext2 cprstext3 cprslook1 cprslook2 cprslook3 cprslook4",
            ),
            (_MONEY, "cprsmoney1 cprsmoney2 cprsmoney3"),
            (_TIME, "cprsdate1 cprsdate2 cprsdate3"),
            (_TEXT, "demotype demovalue democomm demoactive demortngco"),
            (_TIME, "demordate"),
            (_TEXT, "rateflag ratestatus ratecamp ratecampyr"),
            (_MONEY, "rateaskamt"),
            (_TEXT, "rateaskrat ratecultiv ratelook1 ratelook2 ratecomm"),
            (_TIME, "ratebegin ratedate1"),
        ),
        split_by="source_table",
    ),
)

_CODE_TABLE = Table(
    "code_table",
    ("list_name", "table_code"),
    _schema(
        (_TEXT, "list_name table_code table_val table_type table_actv table_comm"),
        (_TIME, "table_date"),
        (
            _TEXT,
            "sol_camp sol_campyr chart_sort chart_cfae chart_goal chart_cred chart_acct",
        ),
        (_TIME, "chart_strt chart_stop"),
        (_TEXT, "lookup_list table_user"),
        (_MONEY, "table_amt2"),
    ),
)

_TARGET_EXTRACT = Table(
    "target_extract",
    ("rowno",),
    _schema(
        (_KEY, "rowno"),
        (_TEXT, "source_table target_id external_id"),
        (_TIME, "loaded_at"),
        (
            _TEXT,
            "record_name account_type contact_id record_type_id primary_member_id secondary_member_id",
        ),
        (
            _TEXT,
            "inverse_id object_type error_text address_type state_name country_name",
        ),
        (_TEXT, "username first_name last_name email"),
        (BooleanType(), "is_active"),
        (_TEXT, "profile_id external_username"),
    ),
    has_copies=True,
    split_by="source_table",
)

LEGACY_TABLES = tuple(table.name for table in _LEGACY)
TABLES = {table.name: table for table in (*_LEGACY, _CODE_TABLE, _TARGET_EXTRACT)}

# Extracts of the ledger records in the target, parents first. They only exist after the ledger has been loaded.
LEDGER_EXTRACTS = ("funds", "commitments", "schedules", "transactions")

# The sources of each union table, mapped to the name prefixes of their source-specific columns.
SOURCES = {
    "contact_point": {"phone": "phn", "internetaddress": "int"},
    "research": {
        "attribute": "attr",
        "donor": "donr",
        "finance": "fin",
        "customprospect": "cprs",
        "demogrph": "demo",
        "rating": "rate",
        **dict.fromkeys(
            ("media", "research_source", "screener", "solicitor", "tasks"), ""
        ),
    },
    "target_extract": {
        "record_types": "object_type record_name",
        "users": "username first_name last_name email is_active profile_id external_username",
        "accounts": "record_name account_type contact_id record_type_id primary_member_id secondary_member_id",
        "relations": "inverse_id",
        "load_results": "object_type error_text address_type state_name country_name",
        **dict.fromkeys(LEDGER_EXTRACTS, ""),
    },
}


def source_table(name: str, source: str) -> Table:
    """Return the ``Table`` for one source of a union table: its own and the shared columns, except ``source_table``."""
    prefixes = tuple(SOURCES[name][source].split())
    all_prefixes = ("source_table", *" ".join(SOURCES[name].values()).split())
    columns = [
        c
        for c in TABLES[name].schema
        if c.name.startswith(prefixes) or not c.name.startswith(all_prefixes)
    ]
    return Table(source, TABLES[name].key[-1:], StructType(columns))


# A foreign key references either the parent table's first column or a code list in ``code_table``.
# ``parent_list`` is blank unless it references a code list.
_FOREIGN_KEY_COLUMNS = "table_name column_name parent_table parent_list"
FOREIGN_KEYS = Table(
    "foreign_keys",
    tuple(_FOREIGN_KEY_COLUMNS.split()),
    _schema((_TEXT, _FOREIGN_KEY_COLUMNS)),
)

# The code list that jobs use to decode each coded column.
CODE_LIST_BY_COLUMN = {
    "coreconst": "constituent_types",
    "coremaritl": "marital_status",
    "coreethnic": "ethnic_groups",
    "coresource": "source_types",
    "coreindust": "industries",
    "deathcntry": "countries",
    "nametype": "name_types",
    "namesource": "source_types",
    "relisa": "relationships",
    "relwhose": "relationships",
    "addrtype": "address_types",
    "addrplace": "places",
    "addrcntry": "countries",
    "addrlocatr": "locators",
    "addrsource": "source_types",
    "srccode": "source_types",
    "phntype": "phone_type",
    "phnrest": "phone_restrictions",
    "inttype": "internetaddress_type",
    "intrest": "phone_restrictions",
    "schlinstit": "institutions",
    "schldegree": "degrees",
    "schlschool": "school_names",
    "schlcampus": "campuses",
    "schlsource": "source_types",
    "jobsstatus": "job_status",
    "jobsoccup": "occupations",
    "jobsindust": "industries",
    "gifttender": "tender",
    "giftclass1": "transaction_class",
    "giftclass2": "transaction_class2",
    "giftsource": "source_types",
    "donrlook1": "donor_lookup1",
    "donrlook2": "donor_lookup2",
    "donrlook3": "donor_lookup3",
    "fintype": "financial_types",
    "finratcomp": "rating_companies",
    "cprslook1": "customprospect_lookup1",
    "cprslook2": "customprospect_lookup2",
    "cprslook3": "customprospect_lookup3",
    "demotype": "demographic_type",
    "demortngco": "rating_companies",
    "ratestatus": "rating_status",
    "rateaskrat": "donor_rating",
    "ratecultiv": "cultivation",
    "ratelook1": "rating_lookup1",
    "ratelook2": "rating_lookup2",
    "chart_cfae": "account_cae",
    "chart_goal": "campaign_goals",
}

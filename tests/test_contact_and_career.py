"""Tests for addresses, phones, emails, education and employment. All contact details are synthetic."""

from datetime import date, datetime

import pytest

from giftferry import Settings
from giftferry.plans.career import education, employment
from giftferry.plans.contact import addresses, emails, phones
from tests.support import codes, make_target_extract, read_rows, values


@pytest.mark.parametrize(("month", "primary"), [(7, "3"), (1, "4")])
def test_primary_address_is_chosen_among_loaded_rows_by_season(
    snapshot, month, primary
):
    base_address = {
        "addrid": "A",
        "addrtype": "a",
        "addrcity": "Elm",
        "addrmc1": "Y",
        "addrlocatr": "g",
    }
    db = snapshot(
        Settings(as_of=datetime(2026, month, 15)),
        address=[
            {**base_address, "addrkey": 1, "addrjul": "Y", "addrcity": " "},
            {**base_address, "addrkey": 2, "addrjul": "Y", "addrtype": "af"},
            {**base_address, "addrkey": 3, "addrjul": "Y"},
            {**base_address, "addrkey": 3, "addrjul": "Y"},
            {**base_address, "addrkey": 4, "addrjan": "Y"},
            {**base_address, "addrkey": 5, "addrtype": "www"},
        ],
        code_table=codes(
            address_types={"a": "Home", "af": "Former Home", "www": "Internet Page"}
        ),
        target_extract=make_target_extract(persons="A"),
    )
    assert values(addresses.postal_addresses(db), "external_id", "is_primary") == [
        (k, k == primary) for k in "234"
    ]


def test_address_phone_is_dropped_only_on_exact_match_with_phone_table(snapshot):
    phone_number = "(202) 555-0100"
    address_phones = {
        "addrphone": phone_number,
        "addraltph": "+1 202 555 0100",
        "addrfaxph": "202.555.0100",
    }
    db = snapshot(
        contact_point=[
            {
                "rowkey": 1,
                "source_table": "phone",
                "ownerid": "A",
                "phnnumber": phone_number,
                "phntype": "m",
            }
        ],
        address=[{"addrkey": 7, "addrid": "A", "addrtype": "bf", **address_phones}],
        code_table=codes(
            phone_type={"m": "Cell Phone"}, address_types={"bf": "Former Business"}
        ),
        target_extract=make_target_extract(persons="A"),
    )
    assert values(
        phones.classified_phones(db),
        "external_id",
        "usage_type",
        "international_number",
        "active_to",
    ) == [
        ("1", "Cell Phone", None, None),
        ("addr_2_7", "Business", "+1 202 555 0100", None),
        ("addr_3_7", "Former Fax", None, datetime(2026, 7, 14)),
    ]


def test_emails_are_masked_and_open_ended_address_is_primary(snapshot):
    base_email = {
        "source_table": "internetaddress",
        "ownerid": "A",
        "inttype": "email",
        "crdate": "2010-01-01",
    }
    db = snapshot(
        contact_point=[
            {
                **base_email,
                "rowkey": 1,
                "intaddress": "a.b@nodot",
                "intstop": "2020-01-01",
                "moddate": "2001-01-01",
            },
            {**base_email, "rowkey": 2, "intaddress": "Ann@Mail.Example"},
        ],
        code_table=codes(internetaddress_type={"email": "Mail"}),
        target_extract=make_target_extract(persons="A"),
    )
    assert values(
        emails.internet_addresses(db),
        "is_primary",
        "email_address",
        "web_address",
        "active_from",
    ) == [
        (False, "intaddr@x.com.invalid", "a.b@nodot", datetime(2010, 1, 1)),
        (True, "ann@mail.example.invalid", "", None),
    ]


def test_credentials_get_imputed_dates_primary_flag_and_remapped_subjects(snapshot):
    base_degree = {"schlid": "A", "schlinstit": "Q", "schlcrdate": "1900-01-01"}
    db = snapshot(
        school=[
            {
                **base_degree,
                "schlkey": 1,
                "schldegyr": "1999",
                "schldegmn": "6",
                "schldegree": "Ba",
                "schlcon1": "BIO",
            },
            {
                **base_degree,
                "schlkey": 2,
                "schldegyr": "1995",
                "schlcomm": "Late.",
                "schlcon2": "BIOL",
            },
            {**base_degree, "schlkey": 3, "schldegyr": "n/a", "schlcon3": "???"},
        ],
        code_table=codes(
            institutions={"Q": "Quillmere College"},
            degrees={"BA": "Bachelor of Arts", "ba": "Evening"},
            concentrations={"BIO": "Biology", "BIOL": "Biology"},
        ),
        target_extract=make_target_extract(persons="A"),
    )
    note = education.IMPUTED_DATE_NOTE
    assert values(
        education.home_credentials(db),
        "achieved_date",
        "degree_name",
        "is_primary",
        "comments",
    ) == [
        (date(1975, 1, 1), "Unknown", False, note),
        (date(1995, 5, 1), "Unknown", True, f"Late. {note}"),
        (date(1999, 6, 1), "Bachelor of Arts", False, None),
    ]
    subjects = values(
        education.majors_and_minors(db), "external_id", "study_type", "area_id"
    )
    assert subjects == [("con1_1", "Major", "BIO"), ("con2_2", "Minor", "BIO")]


def test_codes_for_same_institution_share_one_new_account(
    spark, source, options, written
):
    folder = source(
        school=[
            {"schlkey": key, "schlinstit": code} for key, code in enumerate("abcd")
        ],
        code_table=codes(
            institutions={
                "a": "North",
                "b": "North",
                "c": "Name X",
                "d": "d",
                "e": "Unused",
            }
        ),
        target_extract=make_target_extract(organizations=["X", "inst_a"]),
    )
    assert values(education.institution_account_match(spark, folder, options)) == [
        ("a", "North", None, "inst_a", True),
        ("b", "North", None, "inst_a", False),
        ("c", "Name X", "acct-X", None, False),
    ]
    output_dir = written("institution_account_match")
    resolved = {
        row["institution_code"]: row["account_id"]
        for row in read_rows(output_dir / "resolved")
    }
    assert resolved == {"a": "acct-inst_a", "b": "acct-inst_a", "c": "acct-X"}
    assert values(
        spark.read.csv(str(output_dir / "csv"), header=True), "ExternalId"
    ) == ["inst_a"]


def test_unlinked_job_can_be_primary(snapshot):
    base_job = {"jobsstatus": "act", "jobsoccup": "", "jobsindust": ""}
    db = snapshot(
        jobs=[
            {**base_job, "jobskey": 1, "jobsid": "A", "jobscpnyid": "O"},
            {
                **base_job,
                "jobskey": 2,
                "jobsid": "A",
                "jobscrdate": "2010-01-01",
                "jobsdate": "1900-01-01",
            },
            {**base_job, "jobskey": 3, "jobsid": "B", "jobscpnyid": "O"},
            {
                **base_job,
                "jobskey": 4,
                "jobsid": "B",
                "jobscpnyid": "O",
                "jobsstatus": "",
                "jobsstopdt": "2026-07-14",
            },
        ],
        code_table=codes(
            job_status={"act": "Current", "": ""},
            occupations={"": ""},
            industries={"": ""},
        ),
        target_extract=make_target_extract(persons="AB", organizations="O"),
    )
    assert values(
        employment.linked_employment(db), "external_id", "is_primary", "status"
    ) == [
        ("j_1", False, "Active"),
        ("j_3", True, "Active"),
        ("j_4", False, "No Longer at this Position"),
    ]
    unlinked = values(
        employment.unlinked_employment(db),
        "external_id",
        "employer_name",
        "created_at",
        "modified_at",
    )
    assert unlinked == [("j_2", "Unknown", None, None)]

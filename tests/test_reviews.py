"""Audits and review lists, on cases worked out by hand. All people and numbers are made up for the tests."""

from datetime import date

from giftferry.plans.audit import coverage
from giftferry.plans.giving import gifts, sign_off
from giftferry.plans.matching import double_entries
from giftferry.plans.matching.person_merge import (
    duplicate_person_merge,
    build_survivor_map,
)
from giftferry.plans.people import relations
from giftferry.sources.snapshot import Snapshot
from giftferry.specs import build_spec_sql
from tests.support import (
    assert_same_rows,
    make_target_extract,
    read_rows,
    run_sql,
    values,
)
from tests.test_giving import LOOKUP_TABLES, line


def test_loaded_and_audited_rows_are_all_the_source_rows(spark, corrupted):
    def keys(table, key, source=None, prefix=""):
        rows = read_rows(f"{corrupted}/{table}.parquet")
        return {
            f"{prefix}{row[key]}"
            for row in rows
            if not source or row["source_table"].strip() == source
        }

    slots = {
        f"addr_{slot}_{row['addrkey']}"
        for row in read_rows(f"{corrupted}/address.parquet")
        for slot, column in enumerate(("addrphone", "addraltph", "addrfaxph"), start=1)
        if (row[column] or "").strip(" ")
    }
    kinds = {
        "name": (keys("entity_name", "namekey"), "other_name_load"),
        "address": (keys("address", "addrkey"), "address_load"),
        "phone": (keys("contact_point", "rowkey", "phone") | slots, "phone_load"),
        "email": (keys("contact_point", "rowkey", "internetaddress"), "email_load"),
        "job": (
            keys("jobs", "jobskey", prefix="j_"),
            "linked_employment_load",
            "unlinked_employment_load",
        ),
    }
    audited = coverage.unmigrated_rows(Snapshot(spark, corrupted)).collect()
    for kind, (offered, *loads) in kinds.items():
        accounted = [(row.external_id,) for row in audited if row.kind == kind]
        for load in loads:
            accounted += run_sql(
                corrupted, f"SELECT external_id FROM ({build_spec_sql(load)})"
            )[1]
        assert_same_rows(accounted, [(key,) for key in offered])


def test_numbers_are_compared_without_remarks_but_with_letters_and_extensions(snapshot):
    numbers = [
        "202-555-0100",
        "+1 (202) 555.0100 (after 5)",
        "202-555-0100 ext. 7",
        "2025550100x7",
        "202-555-0100 x8",
    ]
    numbers += ["1-800-FLOWERS", "1-800-CONTACT", "1 800 flowers", "--", "()"]
    phone = {"source_table": "phone", "ownerid": "A"}
    db = snapshot(
        contact_point=[
            {**phone, "rowkey": key, "phnnumber": text}
            for key, text in enumerate(numbers)
        ]
    )
    found = values(
        double_entries.find_duplicate_contacts(db), "rowkey", "first_rowkey", "value"
    )
    assert found == [(1, 0, "2025550100"), (3, 2, "2025550100x7"), (7, 5, "800flowers")]


def test_dates_are_no_numbers_and_every_number_of_an_entry_counts(snapshot):
    entries = [
        "since 2019-05-01: 202-555-0100",
        "since 2019-05-01: 202-555-0177",
        "202-555-0100 or 202-555-0199",
    ]
    entries += ["(202) 555-0142 / 202-555-0199 5/1/2019", "202-555-0111, 202.555.0111"]
    phone = {"source_table": "phone", "ownerid": "A"}
    db = snapshot(
        contact_point=[
            {**phone, "rowkey": key, "phnnumber": text}
            for key, text in enumerate(entries)
        ]
    )
    found = values(
        double_entries.find_duplicate_contacts(db), "rowkey", "first_rowkey", "value"
    )
    assert found == [(2, 0, "2025550100"), (3, 2, "2025550199")]


def test_a_reversal_booked_twice_is_listed(snapshot):
    db = snapshot(
        gifts=[line(6001, "g", -50), line(6002, "g", -50), line(6003, "g", -50, "B")],
        **LOOKUP_TABLES,
    )
    assert values(double_entries.find_duplicate_gifts(db)) == [
        (6002, "acct-A", date(2019, 12, 1), -50, 6001, 2)
    ]


def test_a_pledge_without_installments_has_no_installment_gap(snapshot):
    pledges = [
        line(key, "p", balance, giftamtplg=100)
        for key, balance in ((7001, 60), (7002, 50), (7003, 60))
    ]
    paid = [line(key + 1000, "y", 40, giftplgkey=key) for key in (7001, 7002, 7003)]
    db = snapshot(
        gifts=pledges + paid,
        payments=[{"paykey": 1, "paylinkkey": 7003, "paybalamt": 45}],
        **LOOKUP_TABLES,
    )
    findings = sign_off.unbalanced_pledges(db)
    gaps = values(
        findings, "commitment_id", "payment_gap", "installment_gap", "has_installments"
    )
    assert gaps == [("7002", 10, None, False), ("7003", 0, -15, True)]


def test_tiny_shares_unknown_funds_and_wrong_totals_are_reported(
    spark, source, options, written
):
    split = {"giftallkey": 6001, "gifttotal": 990}
    ledger = [line(6001, "g", 990, **split), line(6002, "g", 3, giftrest="", **split)]
    ledger += [
        line(6003, "g", 7, giftrest="GONE", **split),
        line(6004, "g", 5, gifttotal=5),
    ]
    folder = source(gifts=ledger, **LOOKUP_TABLES)

    def report(job, name, *columns):
        job(spark, folder, options)
        return [
            tuple(map(row.get, columns))
            for row in read_rows(written(f"{job.__name__}/reports/{name}"))
        ]

    assert report(
        gifts.gift_allocation_load, "under_one_percent", "external_id", "amount"
    ) == [("6001-default", 3)]
    assert report(
        gifts.gift_total_reconciliation, "differences", "xid", "difference"
    ) == [(6001, -10)]
    assert values(sign_off.unallocated_funds(Snapshot(spark, folder))) == [
        ("GONE", 1, 1, 7)
    ]


def test_accounts_that_are_missing_doubled_or_of_the_wrong_kind(snapshot):
    second = {
        "source_table": "accounts",
        "target_id": "again",
        "external_id": "C",
        "contact_id": "c",
    }
    db = snapshot(
        corebio=[{"coreid": entity, "coretbltyp": "INDIV"} for entity in "ABCD"],
        gifts=[line(6001, "g", 9, "D")],
        target_extract=make_target_extract(second, persons="AC", organizations="B"),
    )
    found = values(
        coverage.crosswalk_problems(db),
        "entity_id",
        "problem",
        "account_count",
        "giving",
    )
    assert found == [
        ("B", "wrong_kind", 1, 0),
        ("C", "several_accounts", 2, 0),
        ("D", "no_account", 0, 9),
    ]


def test_each_fault_of_audit_dates_is_counted(snapshot):
    years = [(2001, 2002), (None, 2002), (2003, 2002), (1900, 2002), (2001, 2999)]
    dates = [[year and f"{year}-01-01" for year in pair] for pair in years]
    db = snapshot(
        payments=[
            {"paykey": n, "paycrdate": one, "paydate": other}
            for n, (one, other) in enumerate(dates)
        ]
    )
    assert values(coverage.count_invalid_audit_dates(db)) == [
        ("payments", 5, 1, 1, 1, 1)
    ]


def test_mirrors_that_are_lost_or_disagree(snapshot):
    columns = ("relkey", "relrevkey", "relid", "relrelatid", "relisa", "relwhose")
    edges = [
        (1, 2, *"ABfs"),
        (2, 1, *"BAsf"),
        (3, 0, *"ACfs"),
        (4, 99, *"ADfs"),
        (5, 2, *"ABfs"),
    ]
    edges += [(6, 7, *"AEfs"), (7, 6, *"EAfs"), (8, 9, *"AFfs"), (9, 8, *"GAsf")]
    db = snapshot(relation=[dict(zip(columns, edge)) for edge in edges])
    assert dict(values(relations.find_invalid_reciprocals(db), "relkey", "reason")) == {
        **{3: "no_mirror_key", 4: "mirror_lost", 5: "not_mutual"},
        **{6: "other_roles", 7: "other_roles", 8: "other_ends", 9: "other_ends"},
    }


def test_a_chain_of_spellings_merges_into_the_record_with_an_account(
    spark, source, options, written
):
    firsts = {"1": "Ann", "2": "Anne", "3": "Annie", "4": "Bert"}
    folder = source(
        corebio=[
            {"coreid": entity, "coretbltyp": "INDIV", "corebirthd": "1970-05-06"}
            for entity in firsts
        ],
        entity_name=[
            {
                "namekey": int(entity),
                "nameid": entity,
                "nametype": "a",
                "namefirst": first,
                "namelast": "Doe",
            }
            for entity, first in firsts.items()
        ],
        gifts=[line(6001, "g", 5, "1"), line(6002, "g", 6, "2")],
        target_extract=make_target_extract(persons="23"),
    )
    assert values(duplicate_person_merge(spark, folder, options)) == [
        ("1", "entity_name", "nameid", "2", 3, 1, 3),
        ("1", "gifts", "giftid", "2", 3, 1, 2),
        ("3", "entity_name", "nameid", "2", 3, 1, 3),
    ]
    assert sorted(
        row["retired_id"] for row in read_rows(written("duplicate_person_merge/merges"))
    ) == ["1", "3"]
    merged = Snapshot(spark, str(written("duplicate_person_merge/snapshot")))
    assert values(merged.table("entity_name", "a"), "nameid", "namefirst") == [
        ("2", "Anne"),
        ("4", "Bert"),
    ]
    assert build_survivor_map(merged).isEmpty()

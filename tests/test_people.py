"""Tests for users, accounts, households and relations. All personal data is synthetic."""

import pytest

from giftferry import RunOptions, Settings
from giftferry.operators.quality import DataQualityError
from giftferry.plans.common import target
from giftferry.plans.people import accounts, households, relations, users
from tests.support import codes, make_target_extract, make_df, read_rows, values

CONSTITUENCIES = codes(
    constituent_types={"AL": "Alumni", "FR": "Friend", "PA": "Parent"}
)


def name(key, entity_id, last_name="Doe", name_type="a", **overrides):
    return {
        "namekey": key,
        "nameid": entity_id,
        "nametype": name_type,
        "namelast": last_name,
        **overrides,
    }


def make_couple_tables(*couples):
    """Build source tables for couples ``1a``/``1b``, ``2a``/``2b``, etc. from a dict of overrides per partner."""
    tables = {"corebio": [], "entity_name": [], "relation": [], "gifts": []}
    for index, (a, b) in enumerate(couples, start=1):
        for suffix, partner_suffix, attrs, partner_attrs in (
            ("a", "b", a, b),
            ("b", "a", b, a),
        ):
            entity_id = f"{index}{suffix}"
            key = len(tables["corebio"])
            bio = {
                field: value
                for field, value in attrs.items()
                if field not in ("role", "gave")
            }
            tables["corebio"].append(
                {"coreid": entity_id, "coretbltyp": "INDIV", "coreconst": "PA", **bio}
            )
            tables["entity_name"].append(name(key, entity_id, nameformn=entity_id))
            roles = {
                "relisa": attrs.get("role", "sp"),
                "relwhose": partner_attrs.get("role", "sp"),
            }
            tables["relation"].append(
                {
                    "relkey": key,
                    "relid": entity_id,
                    "relrelatid": f"{index}{partner_suffix}",
                    **roles,
                }
            )
            payment = {
                "giftkey": key,
                "giftid": entity_id,
                "gifttype": "y",
                "giftamount": attrs.get("gave"),
            }
            tables["gifts"].append(payment)
    return {**tables, "code_table": CONSTITUENCIES}


def test_household_head_rules_apply_in_priority_order_for_both_edge_directions(
    snapshot,
):
    tables = make_couple_tables(
        ({"role": "dsp"}, {"role": "ssp", "deathid": "x"}),
        ({"coreconst": "AL", "deathid": "x"}, {"coreconst": "FR"}),
        ({"gave": 900}, {"coreconst": "AL"}),
        ({"coreconst": "FR", "gave": 900}, {}),
        ({"gave": 10, "coresex": "M"}, {"gave": 500}),
        ({}, {"coresex": "M"}),
        ({"coresex": "M"}, {"coresex": "M"}),
    )
    rules = ["role", "living", "alumnus", "not_friend", "giving", "male"]
    expected = [
        *((f"{index}b", rule) for index, rule in enumerate(rules, start=1)),
        ("7a", "lower_id"),
    ]
    assert values(
        households.elected_heads(snapshot(**tables)), "head_id", "decided_by"
    ) == sorted(expected * 2)


def test_household_head_rules_can_be_disabled_in_settings(snapshot):
    db = snapshot(
        Settings(head_rules=("giving",)), **make_couple_tables(({}, {"coresex": "M"}))
    )
    assert set(values(households.elected_heads(db), "head_id", "decided_by")) == {
        ("1a", "lower_id")
    }


def test_builds_households_for_couples_singles_and_partners_without_id(snapshot):
    tables = make_couple_tables(({}, {}), ({"coreconst": "AL"}, {}))
    tables["relation"][2:] = [
        {"relkey": 9, "relid": "2a", "relisa": "sp", "relfirst": "Kim", "rellast": " "}
    ]
    db = snapshot(**tables, target_extract=make_target_extract(persons=["1a", "2aS"]))
    assert values(
        households.household_accounts(db),
        "external_id",
        "second_id",
        "secondary_account_id",
    ) == [
        ("1aH", "1b", None),
        ("2aH", "2aS", "acct-2aS"),
        ("2bH", None, None),
    ]
    spouses = values(
        households.synthesized_spouses(db),
        "external_id",
        "last_name",
        "constituent_role",
        "account_id",
    )
    assert spouses == [("2aS", "Doe", "Friend", "acct-2aS")]


def test_rekeyed_account_does_not_map_to_old_external_id(snapshot):
    rekeyed = {"source_table": " accounts ", "target_id": "acct-1", "external_id": "2"}
    db = snapshot(target_extract=make_target_extract(rekeyed, persons=["1", "2"]))
    assert values(target.accounts(db), "entity_id", "account_id") == [("2", "acct-1")]


def test_organization_load_maps_names_and_record_types_and_reports_problems(
    spark, source, options, written
):
    corporation = {
        "source_table": "record_types",
        "object_type": "Account",
        "record_name": "Corporation",
    }
    source_dir = source(
        corebio=[
            {"coreid": "1", "coretbltyp": "C"},
            {"coreid": "2", "coretbltyp": " "},
            {"coreid": "3", "coretbltyp": "F"},
            {"coreid": "4", "coretbltyp": "", "coresex": "M"},
            {"coreid": "5", "coretbltyp": "SF"},
        ],
        entity_name=[
            name(1, "1", namesuffix="Jr", nametitle="Dr", namemiddle="Q"),
            name(2, "2", namemiddle="Q"),
        ],
        target_extract=make_target_extract(
            {**corporation, "target_id": "old"}, {**corporation, "target_id": "new"}
        ),
    )
    load_df = accounts.organization_account_load(spark, source_dir, options)
    assert values(load_df, "external_id", "account_name", "record_type_id") == [
        ("1", "Doe Jr, Dr Q", "new"),
        ("2", "Doe Q", None),
        ("3", "(No Name)", None),
    ]
    assert [
        row["coreid"] for row in read_rows(written("organization_account_load/rejects"))
    ] == ["5"]
    report = read_rows(written("organization_account_load/reports/record_types"))
    problems = {row["record_name"]: row["problem"] for row in report}
    assert (problems["Corporation"], problems["Foundation"]) == ("ambiguous", "missing")
    with pytest.raises(DataQualityError, match="record_types"):
        accounts.organization_account_load(spark, source_dir, RunOptions(strict=True))


def test_merge_person_accounts_is_idempotent(spark):
    existing_rows = [("1", "A", "x"), ("2", "B", "y")]
    target_df = make_df(
        spark,
        "external_id string, account_id string, account_name string",
        existing_rows,
    )
    source_df = make_df(
        spark,
        "external_id string, account_name string",
        [("1", "X"), ("2", None), ("3", "z")],
    )
    merged_df = accounts.merge_person_accounts(target_df, source_df)
    assert values(merged_df, "action", "account_name") == [
        ("insert", "z"),
        ("unchanged", "y"),
        ("update", "X"),
    ]
    assert (
        values(
            accounts.merge_person_accounts(
                merged_df.select(target_df.columns), source_df
            ),
            "action",
        )
        == ["unchanged"] * 3
    )


def test_staff_users_are_merged_created_or_rejected(spark, source, options, written):
    def make_user(target_id, last_name, **overrides):
        return {
            "source_table": "users",
            "target_id": target_id,
            "last_name": last_name,
            **overrides,
        }

    base_email = {"source_table": "internetaddress", "ownerid": "2", "inttype": "email"}
    source_dir = source(
        code_table=codes(
            userlist={
                "1": "known",
                "2": "new",
                "3": "twice",
                "4": "idle",
                "5": "svc_reports",
            },
            internetaddress_type={"email": "Mail"},
        ),
        research=[
            {"rowkey": n, "source_table": "tasks", "ownerid": str(n)}
            for n in (1, 2, 3, 5)
        ],
        entity_name=[
            name(n, str(n), last, namefirst="Ann")
            for n, last in enumerate(["Oak", "De Vries", "Ash"], 1)
        ],
        contact_point=[
            {
                **base_email,
                "rowkey": 1,
                "intaddress": "old@quillmere.example",
                "intstop": "2020-01-01",
            },
            {**base_email, "rowkey": 2, "intaddress": "ann@quillmere.example"},
        ],
        target_extract=make_target_extract(
            make_user("U1", "Oak", first_name="Bo", is_active=True),
            make_user("U2", "Ash"),
            make_user("U3", "Ash"),
        ),
    )
    upsert_df = users.staff_user_upsert(spark, source_dir, options)
    assert values(
        upsert_df, "external_id", "target_id", "email", "is_active", "user_alias"
    ) == [
        ("1", "U1", None, True, "boak"),
        ("2", "", "ann@quillmere.example.inactive", False, "ade v"),
    ]
    assert [
        row["external_id"] for row in read_rows(written("staff_user_upsert/rejects"))
    ] == ["3"]


def test_only_approved_relation_directions_are_loaded(snapshot):
    def make_edge(key, src_id, dst_id, role, related_role):
        fields = {
            "relid": src_id,
            "relrelatid": dst_id,
            "relisa": role,
            "relwhose": related_role,
        }
        return {
            "relkey": key,
            "relrevkey": 0,
            "relisagrp": "f",
            "relwhogrp": "f",
            **fields,
        }

    db = snapshot(
        relation=[
            make_edge(1, "A", "B", "par", "kid"),
            make_edge(2, "B", "A", "kid", "par"),
            make_edge(3, "A", "B", "par", "bro"),
            make_edge(4, "A", "B", "bro", "bro"),
            make_edge(5, "A", "A", "bro", "bro"),
            make_edge(6, "A", "O", "par", "kid"),
        ],
        code_table=codes(
            relationships={"par": "Parent", "kid": "Child", "bro": "Brother"}
        ),
        target_extract=make_target_extract(persons="AB", organizations="O"),
    )
    role_pairs = values(relations.family_role_pairs(db), "pair_name", "create_inverse")
    assert role_pairs == [("Brother-Brother_CCR", False), ("Parent-Child_CCR", True)]
    assert values(relations.contact_relations(db), "external_id") == ["1-0", "4-0"]


def test_reciprocal_keys_swap_at_the_first_hyphen(snapshot):
    id_pairs = [("a", "11-12"), ("b", "123456789-2-3"), ("c", "7")]
    records = [
        {"source_table": "relations", "target_id": id, "external_id": key}
        for id, key in id_pairs
    ]
    reciprocals = [
        {"source_table": "relations", "target_id": f"m{id}", "inverse_id": id}
        for id in "abcA"
    ]
    db = snapshot(target_extract=make_target_extract(*records, *reciprocals))
    assert values(relations.reciprocal_keys(db), "external_id") == [
        "12-11",
        "2-3-123456789",
    ]


def test_multi_household_review_lists_first_and_last_household_per_person(
    spark, source
):
    # B is secondary to A and D, and household head for C. Ties go to the lower ID, and only D is an alumnus.
    spouses = [
        ("A", "B"),
        ("C", "B"),
        ("D", "B"),
        ("E", "F"),
        ("F", "E"),
        ("G", "I"),
        ("H", "I"),
    ]
    person_ids = "ABCDEFGHI"
    source_dir = source(
        corebio=[
            {
                "coreid": id,
                "coretbltyp": "INDIV",
                "coreconst": "AL" if id == "D" else "PA",
            }
            for id in person_ids
        ],
        entity_name=[name(key, id, nameformn=id) for key, id in enumerate(person_ids)],
        relation=[
            {
                "relkey": key,
                "relid": src_id,
                "relrelatid": dst_id,
                "relisa": "sp",
                "relwhose": "sp",
            }
            for key, (src_id, dst_id) in enumerate(spouses)
        ],
        code_table=CONSTITUENCIES,
    )
    assert values(households.multi_household_review(spark, source_dir)) == [
        ("B", 3, True, "AH", "DH"),
        ("I", 2, False, "GH", "HH"),
    ]


def test_unmigrated_report_gives_first_reason_and_excludes_reciprocals_of_loaded_relations(
    spark, source
):
    def make_edge(key, reciprocal_key, src_id, dst_id, role, related_role):
        fields = {
            "relid": src_id,
            "relrelatid": dst_id,
            "relisa": role,
            "relwhose": related_role,
        }
        return {
            "relkey": key,
            "relrevkey": reciprocal_key,
            "relisagrp": "f",
            "relwhogrp": "f",
            **fields,
        }

    source_dir = source(
        relation=[
            make_edge(1, 2, "A", "B", "par", "kid"),
            make_edge(2, 1, "B", "A", "kid", "par"),
            make_edge(3, 0, "A", "O", "zz", "kid"),
            make_edge(4, 0, "A", "O", "par", "kid"),
            make_edge(5, 0, "A", "A", "bro", "bro"),
            make_edge(6, 0, "A", "B", "par", "bro"),
            make_edge(7, None, "A", "C", "par", "kid"),
            make_edge(8, 9, "A", "C", "par", "kid"),
            make_edge(9, 8, "C", "B", "kid", "par"),
        ],
        code_table=codes(
            relationships={"par": "Parent", "kid": "Child", "bro": "Brother"}
        ),
        target_extract=make_target_extract(persons="ABC", organizations="O"),
    )
    assert values(
        relations.unmigrated_relation_report(spark, source_dir), "relkey", "reason"
    ) == [
        (3, "unknown_role"),
        (4, "no_person_account"),
        (5, "self_edge"),
        (6, "pair_not_approved"),
        (7, "no_mirror_key"),
        (9, "pair_not_approved"),
    ]

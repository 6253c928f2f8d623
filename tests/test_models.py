"""Tests that evaluate the ML jobs against held-out labels."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from giftferry.operators.totals import ControlTotals
from giftferry.plans.research import retention
from giftferry.sources.snapshot import Snapshot
from giftferry.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    sample_dir,
    values,
    write_snapshot,
)

CUTOFF = datetime(2025, 7, 1)


def area_under_roc(rows, score_col):
    negatives = sorted(row[score_col] for row in rows if not row.gave_again)
    positives = [row[score_col] for row in rows if row.gave_again]
    return (
        mean(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
        / len(negatives)
    )


def test_retention_model_auc_and_calibration_on_holdout_year(spark, options, written):
    source_dir = str(sample_dir("sf0.01"))
    rows = retention.donor_retention_model(spark, source_dir, options).collect()
    _, expected_histories = run_sql(
        source_dir,
        """SELECT trim(giftid), count(*) FILTER (gifteffdat < '2025-07-01') AS past,
                  max(gifteffdat) FILTER (gifteffdat < '2025-07-01'), max(gifteffdat) >= '2025-07-01'
           FROM gifts
           WHERE trim(gifttype) IN ('g', 'y') AND giftid IS NOT NULL AND giftamount > 0 AND gifteffdat < '2026-07-01'
           GROUP BY 1 HAVING past > 0""",
    )
    assert_same_rows([row[:4] for row in rows], expected_histories)
    assert area_under_roc(rows, "score") >= area_under_roc(rows, "last_gift_at") - 0.03
    assert mean(row.score for row in rows) == pytest.approx(
        mean(row.gave_again for row in rows), abs=0.05
    )

    (metrics,) = read_rows(written("donor_retention_model/reports/quality"))
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(rows, "score"), abs=0.005
    )
    saved_model = PipelineModel.load(str(written("donor_retention_model/model")))
    assert saved_model.stages[-1].numFeatures == len(retention.FEATURES)


def test_holdout_year_does_not_leak_into_training_or_features(spark, sample, tmp_path):
    pre_cutoff_gifts = [
        line
        for line in read_rows(f"{sample}/gifts.parquet")
        if (line["gifteffdat"] or CUTOFF) < CUTOFF
    ]

    def get_model_inputs(source_dir):
        histories_df = retention.donor_histories(Snapshot(spark, source_dir))
        features = (f"round({name}, 9)" for name in retention.FEATURES)
        return values(
            histories_df.selectExpr(
                "donor_id", "years_back", "years_back > 0 AND gave_again", *features
            )
        )

    assert get_model_inputs(sample) == get_model_inputs(
        write_snapshot(tmp_path, gifts=pre_cutoff_gifts)
    )


def test_retention_model_scores_donors_without_training_history(spark, source):
    gift = {
        "giftkey": 1,
        "giftid": "A",
        "gifttype": "g",
        "giftamount": 5,
        "gifteffdat": "2025-06-30",
    }
    (score,) = values(
        retention.donor_retention_model(spark, source(gifts=[gift])), "score"
    )
    assert 0 <= score <= 1


def test_scores_match_saved_model_after_observing_control_totals(
    spark, sample, options, written
):
    totals = ControlTotals(rows=F.count("*"))
    assert totals.of(materialize(totals.watch(spark.range(3)))) == {"rows": 3}
    scores = dict(
        values(
            retention.donor_retention_model(spark, sample, options), "donor_id", "score"
        )
    )
    saved_model = PipelineModel.load(str(written("donor_retention_model/model")))
    predictions = saved_model.transform(
        retention.donor_histories(Snapshot(spark, sample)).filter("years_back = 0")
    ).collect()
    assert scores and scores == pytest.approx(
        {row.donor_id: row.probability[1] for row in predictions}, abs=1e-6
    )


def make_synthetic_population(rng):
    """Generate 600 synthetic individuals, 60 children who share a parent's name, and 150 near-duplicate records."""

    def make_word(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    first_names = [make_word(6) for _ in range(40)]
    surnames = [make_word(8) for _ in range(150)]
    people = [
        {
            "individual": index,
            "first": rng.choice(first_names),
            "last": rng.choice(surnames),
            "born": date(1940, 1, 1) + timedelta(days=rng.randrange(15_000)),
            "street": (
                "1 Campus Way" if index % 3 == 0 else f"{index} {make_word(5)} Road"
            ),
            "mail": f"{make_word(7)}@mail.example",
        }
        for index in range(600)
    ]
    children = [
        {
            **parent,
            "individual": -1 - index,
            "born": parent["born"] + timedelta(days=9_400),
            "mail": None,
        }
        for index, parent in enumerate(people[200:260])
    ]
    perturbations = [
        lambda person: {"first": person["first"][:-1]},
        lambda person: {
            "last": person["last"].upper() + "e",
            "street": f"9 {make_word(5)} Lane",
            "mail": None,
        },
        lambda person: {"born": None},
        lambda person: {"last": make_word(8)},
        lambda person: {"mail": None},
    ]
    duplicates = [
        {**person, **perturbations[index % 5](person)}
        for index, person in enumerate(people[:150])
    ]
    return people + children + duplicates


def make_person_tables(records):
    return dict(
        corebio=[
            {
                "coreid": str(n),
                "coretbltyp": "INDIV",
                "corebirthd": p["born"] and p["born"].isoformat(),
            }
            for n, p in records.items()
        ],
        entity_name=[
            {
                "namekey": n,
                "nameid": str(n),
                "nametype": "a",
                "namefirst": p["first"],
                "namelast": p["last"],
            }
            for n, p in records.items()
        ],
        address=[
            {"addrkey": n, "addrid": str(n), "addrline1": p["street"]}
            for n, p in records.items()
        ],
        contact_point=[
            {
                "rowkey": n,
                "source_table": "internetaddress",
                "ownerid": str(n),
                "intaddress": p["mail"],
            }
            for n, p in records.items()
        ],
    )

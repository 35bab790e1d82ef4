"""Tests for features and populations against hand-computed results for nine loan records."""

import math

import pytest

from riskloom.operators import history, populations
from riskloom.schema import (
    AGREEMENT_DAY,
    INTERMEDIARY,
    LOAN_AMOUNT,
    LOAN_TYPE,
    REFINANCED,
)
from tests.support import assert_same_rows, make_dataframe

COLUMNS = (
    "row_id",
    "contract_id",
    "borrower_id",
    AGREEMENT_DAY,
    LOAN_TYPE,
    LOAN_AMOUNT,
    "contract_instalment_amount",
    INTERMEDIARY,
    REFINANCED,
    "target_event",
)
RECORDS = [
    (1, "c1", "a", 2457029, "X", 100, 10, 1, 2, "E"),
    (2, "c2", "a", 2457030, "X", 200, math.nan, None, 2, "K"),
    (3, "c3", "a", 2457030, "Y", 50, 5, 10, None, "-"),
    (4, "c3", "b", 2457030, "Y", 50, None, 10, None, "-"),
    (5, "c4", "xNullx", 2457031, "X", 0, 7, 2, 1, "K"),
    (6, "c5", "xNullx", 2457032, "Y", -5, 3, 2, 1, "-"),
    (7, "c6", "a", None, None, None, 1, None, None, "E"),
    (8, "c7", "c", 2457389, "X", 30, 2, 1, 1, "E"),
    (9, None, None, 2457389, "X", 40, 4, 1, 1, "K"),
]


@pytest.fixture
def book(spark):
    return make_dataframe(
        spark, "loan_records", [dict(zip(COLUMNS, record)) for record in RECORDS]
    )


@pytest.fixture
def template(spark):
    return make_dataframe(
        spark, "scoring_template", [("b", 0.0), ("b", 0.5), ("c", 0.0), ("z", 0.0)]
    )


def collect_row_ids(df) -> list[int]:
    return sorted(row.row_id for row in df.collect())


def test_computes_history_features(book):
    assert_same_rows(
        history.with_history(book).select("row_id", *history.HISTORY_COLUMNS[:-1]),
        [
            (1, 1, "1.0_2.0", 0, 100.0, 0, 10.0),
            (2, 1, "nan_2.0", 1, 300.0, None, None),
            (3, 2, "10.0_nan", 2, 350.0, 1, 15.0),
            (4, 2, "10.0_nan", 0, 50.0, 0, None),
            (5, 1, "2.0_1.0", 0, 0.0, 0, 0.0),
            (6, 1, "2.0_1.0", 0, 0.0, 0, 0.0),
            (7, 1, "nan_nan", 3, None, 2, 16.0),
            (8, 1, "1.0_1.0", 0, 30.0, 0, 2.0),
            (9, None, "1.0_1.0", None, None, None, None),
        ],
    )


def test_exposure_aggregates_unknown_borrower_sentinel_but_not_null_ids(book):
    totals_df = history.with_exposure(book).select(
        "borrower_id", "num_contracts", "sum_contract_instalment_amount"
    )
    expected = [
        ("a", 4, 16.0),
        ("b", 1, 0.0),
        ("c", 1, 2.0),
        ("xNullx", 2, 10.0),
        (None, None, None),
    ]
    assert_same_rows(totals_df.distinct(), expected)


def test_history_rejects_missing_required_columns(book):
    with pytest.raises(ValueError, match="contract_id, contract_loan_type"):
        history.with_history(book.drop("contract_id", LOAN_TYPE))


def test_selects_scoring_and_training_populations(book, template):
    assert collect_row_ids(populations.scoring_rows(book, template)) == [4, 8]
    assert collect_row_ids(populations.training_rows(book, template)) == [1, 2, 5, 7, 9]


def test_null_template_id_matches_null_borrower_ids(spark, book):
    template_df = make_dataframe(spark, "scoring_template", [(None, 0.0)])
    assert collect_row_ids(populations.scoring_rows(book, template_df)) == [9]
    assert collect_row_ids(populations.training_rows(book, template_df)) == [
        1,
        2,
        5,
        7,
        8,
    ]


def test_soft_labels(book):
    labels = dict(populations.with_soft_label(book).select("row_id", "label").collect())
    assert labels == {
        1: 0.25,
        2: 0.25,
        3: 0.25,
        7: 0.25,
        5: 0.5,
        6: 0.5,
        8: 0.0,
        9: 0.0,
    }


def test_contract_timelines(spark):
    columns = (
        "contract_id",
        AGREEMENT_DAY,
        "contract_maturity_date",
        "target_event_day",
    )
    records = [
        ("shared", 2457000, 2457100, None),
        ("shared", 2457010, 2457200, 2457050),
        ("stand-in", 2457500, 2457029, 2457600),
    ]
    loans_df = make_dataframe(
        spark, "loan_records", [dict(zip(columns, record)) for record in records]
    )
    timelines_df = history.contract_timelines(loans_df).select(
        "contract_id",
        "term_days",
        "days_to_outcome",
        "term_share_at_outcome",
        "days_disagree",
    )
    expected = [
        ("shared", 200.0, 50.0, 0.25, True),
        ("stand-in", None, 100.0, None, False),
    ]
    assert_same_rows(timelines_df, expected)

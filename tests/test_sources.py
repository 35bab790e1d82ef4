"""Tests for job outputs, keyed tables, prediction files and CSV ingestion."""

from pathlib import Path

import pytest

from riskloom.plans.ingestion import ingest_loan_files, validate_loan_files
from riskloom.plans.ingestion_sql import ACCEPTED_LINES
from riskloom.plans.predictions import blend_prediction_files
from riskloom.plans.predictions_sql import BLENDED_PREDICTIONS
from riskloom.plans.scoring import score_listed_borrowers
from riskloom.plans.scoring_sql import LISTED_BORROWER_RISK
from riskloom.schema import LOAN_COLUMNS
from riskloom.sources import versions
from riskloom.sources.files import read_json, write_json
from riskloom.sources.keyed_table import BUCKET_BYTES_CONF, KeyedTable
from riskloom.sources.loan_files import LoanIngestor
from riskloom.sources.outputs import JobOutput
from riskloom.sources.prediction_files import read_predictions, write_predictions
from riskloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_table,
    make_dataframe,
    interrupted,
    load,
    run_sql,
    settings_of,
)

HEADER = ",".join(LOAN_COLUMNS).upper()


def loan_line(contract: str, intermediary: str = "1") -> str:
    return ",".join([contract, "b", intermediary, *[""] * (len(LOAN_COLUMNS) - 3)])


def enumerate_file_lines(**files: list[str]) -> list[tuple]:
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/note.json"
    write_json(spark, path, {"é": [1, None]})
    with pytest.raises(FileExistsError):
        write_json(spark, path, {})
    assert read_json(spark, path) == {"é": [1, None]}


def test_ids_round_trip_through_prediction_file(spark, tmp_path):
    ids = [
        " lead",
        "trail ",
        "a,b",
        'say "hi"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#c",
        "é",
        "NA",
    ]
    predictions = [
        (borrower_id, i / 7)
        for i, borrower_id in enumerate([*ids, "", None, "x" * 2000])
    ]
    predictions += [("tiny", 1e-300), ("blank", None)]
    write_predictions(
        make_dataframe(spark, "scoring_template", predictions), str(tmp_path)
    )
    assert sorted(read_predictions(spark, str(tmp_path)).collect(), key=repr) == sorted(
        make_dataframe(spark, "scoring_template", predictions).collect(), key=repr
    )


def test_prediction_file_has_header_and_is_sorted_by_borrower(spark, tmp_path):
    predictions = make_dataframe(
        spark, "scoring_template", [("b", 0.5), ("a", 1.0), ("B", 0.25)]
    )
    (part_file,) = Path(write_predictions(predictions, str(tmp_path))).glob("*.csv")
    assert part_file.read_text() == "BORROWER_ID,PRED\nB,0.25\na,1.0\nb,0.5\n"


def test_rerun_overwrites_predictions_only_on_success(spark, tmp_path):
    def publish(borrower_id: str) -> None:
        write_predictions(
            make_dataframe(spark, "scoring_template", [(borrower_id, 0.5)]),
            str(tmp_path),
        )

    publish("first")
    publish("second")
    with interrupted(versions, "write_json"):
        publish("third")
    assert_same_rows(read_predictions(spark, str(tmp_path)), [("second", 0.5)])


def test_read_predictions_validates_csv_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text("BORROWER_ID,PRED\r\na,0\r\n")
    (tmp_path / "swapped.csv").write_text("PRED,BORROWER_ID\n0.5,1\n")
    assert_same_rows(read_predictions(spark, f"{tmp_path}/good.csv"), [("a", 0.0)])
    with pytest.raises(Exception, match="header does not conform"):
        read_predictions(spark, f"{tmp_path}/swapped.csv").collect()


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    def make_df(**values):
        return make_dataframe(spark, "key string, value int", values.items())

    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    table.store(make_df(a=1, b=2, c=3))
    table.upsert(make_df(a=None, d=4), removed=make_df(b=0))
    table.upsert(make_df(b=5), removed=make_df(d=0))
    assert_same_rows(table.read(), make_df(a=None, b=5, c=3))
    table.upsert(make_df(c=6))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert_same_rows(table.read(), make_df(a=None, b=5, c=6))
    assert_same_rows(table.read(version=2), make_df(a=None, c=3, d=4))


def test_large_keyed_table_compacts_small_deltas_without_rewriting_snapshot(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    table.store(spark.range(50_000))
    snapshot_files = set(table.read().inputFiles())
    for step in range(3):
        table.upsert(spark.range(-step - 1, -step), removed=spark.range(step, step + 1))
    assert snapshot_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_same_rows(table.read().where("id < 4"), [(-3,), (-2,), (-1,), (3,)])


def test_keyed_table_lookup_returns_current_rows_and_prunes_buckets(spark, tmp_path):
    def make_df(start: int, end: int, owner_expr: str):
        return spark.range(start, end).selectExpr(
            "id", f"{owner_expr} AS owner", "'unused' AS note"
        )

    table = KeyedTable(
        spark, str(tmp_path), ["id"], found_by=["id", "owner"], found_columns=["owner"]
    )
    with settings_of(spark, {BUCKET_BYTES_CONF: "1000"}):
        table.store(make_df(0, 3000, "id DIV 3"))
        table.upsert(make_df(1000, 3100, "id % 1000"), removed=spark.range(21, 22))
    by_owner = table.find(
        make_dataframe(spark, "owner long", [(7,), (7,), (500,), (-1,)])
    )
    assert_same_rows(by_owner, table.read().where("owner IN (7, 500)").drop("note"))
    assert_same_rows(
        table.find(make_dataframe(spark, "id int", [(21,), (22,), (1500,)])),
        [(22, 7), (1500, 500)],
    )
    assert (
        len(by_owner.inputFiles()) < len(list(tmp_path.glob("*-by-*/*/*.parquet"))) / 3
    )


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    # The malformed lines are intentional.
    lines = [HEADER, loan_line("c1"), "", "cut,off", loan_line("c2", "one")]
    lines_df = make_dataframe(
        spark,
        "loan_file_lines",
        enumerate_file_lines(good=lines, misnamed=["ID,AMOUNT", "c3,5"]),
    )
    ingestor = LoanIngestor(spark, str(tmp_path))
    ingestor.load(lines_df)
    assert_same_rows(ingestor.accepted().select("line_no", "contract_id"), [(2, "c1")])
    expected = [("good", 4, "bad_shape", lines[3]), ("good", 5, "bad_number", lines[4])]
    assert_same_rows(
        ingestor.quarantined(), [*expected, ("misnamed", 2, "bad_header", "c3,5")]
    )


def test_ingestion_is_idempotent_across_reruns_and_restarts(spark, tmp_path):
    initial_lines = [HEADER, loan_line("m1"), "junk", loan_line("m2")]
    next_batch = enumerate_file_lines(
        a=[HEADER, loan_line("a1"), loan_line("a2")],
        m=[*initial_lines, loan_line("m3")],
    )
    ingestor = LoanIngestor(spark, str(tmp_path))
    ingestor.load(
        make_dataframe(spark, "loan_file_lines", enumerate_file_lines(m=initial_lines))
    )
    with interrupted(versions, "write_json"):
        ingestor.load(make_dataframe(spark, "loan_file_lines", next_batch))
    for _ in range(2):
        ingestor.load(make_dataframe(spark, "loan_file_lines", next_batch))
    loaded = dict(ingestor.accepted().select("row_id", "contract_id").collect())
    assert [loaded[row_id] for row_id in sorted(loaded)] == [
        "m1",
        "m2",
        "m3",
        "a1",
        "a2",
    ]
    assert (ingestor.accepted().count(), ingestor.quarantined().count()) == (5, 1)


def test_corrected_files_and_late_arriving_lines_are_loaded_exactly_once(
    spark, tmp_path
):
    complete = enumerate_file_lines(f=[HEADER, *map(loan_line, ["f2", "f3", "f4"])])
    corrected = enumerate_file_lines(g=[HEADER, loan_line("g2")])
    late_header = enumerate_file_lines(h=[HEADER, loan_line("h2")])
    ingestor = LoanIngestor(spark, str(tmp_path))
    # The header of file g is intentionally misspelled.
    first_batch = [
        complete[0],
        complete[1],
        complete[3],
        ("g", 1, HEADER[1:]),
        corrected[1],
        late_header[1],
    ]
    ingestor.load(make_dataframe(spark, "loan_file_lines", first_batch))
    assert (ingestor.accepted().count(), ingestor.quarantined().count()) == (2, 2)
    for batch in (
        [complete[2], *corrected, late_header[0]],
        complete + corrected + late_header,
    ):
        ingestor.load(make_dataframe(spark, "loan_file_lines", batch))
        loaded = [
            row.contract_id for row in ingestor.accepted().orderBy("row_id").collect()
        ]
        assert (
            loaded == ["f2", "f3", "f4", "g2", "h2"]
            and ingestor.quarantined().isEmpty()
        )


def test_header_validation_reports_missing_unexpected_and_duplicate_columns(
    spark, tmp_path
):
    bad_header = HEADER.replace("CONTRACT_LGD", "CONTRACT_LDG").replace(
        "BORROWER_COUNTY", "BORROWER_ID"
    )
    append_to_table(
        tmp_path,
        "loan_file_lines",
        enumerate_file_lines(right=[HEADER], wrong=[bad_header]),
    )
    validate_loan_files(spark, str(tmp_path), f"{tmp_path}/out")
    expected = (
        "wrong",
        ["borrower_county", "contract_lgd"],
        ["contract_ldg"],
        ["borrower_id"],
    )
    assert_same_rows(
        JobOutput(spark, f"{tmp_path}/out").read_table("bad_headers"), [expected]
    )


def test_csv_ingestion_across_input_splits_matches_line_table(
    spark, sample_dir, tmp_path
):
    lines = (
        load(sample_dir, "loan_file_lines")
        .to_pandas()
        .sort_values("line_no")
        .fillna("")
    )
    for name, file_lines in lines.groupby("file_name").line_text:
        (tmp_path / name).write_text("\n".join(file_lines) + "\n")
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        loaded = ingest_loan_files(spark, sample_dir, csv_path=str(tmp_path)).drop(
            "file_name"
        )
    assert_same_rows(
        loaded, run_sql(ACCEPTED_LINES, sample_dir).drop_columns("file_name")
    )


def test_jobs_run_on_csv_input_directory(spark, tiny_dir, tmp_path):
    def write_csv(pdf, name: str) -> None:
        pdf.rename(columns=str.upper).to_csv(tmp_path / name, index=False)

    loans_pdf = load(tiny_dir, "loan_records").to_pandas().sort_values("row_id")
    write_csv(loans_pdf.drop(columns="row_id"), "loan_records.csv")
    write_csv(load(tiny_dir, "scoring_template").to_pandas(), "scoring_template.csv")
    append_to_table(tmp_path, "tree_nodes", load(tiny_dir, "tree_nodes"))
    (tmp_path / "prediction_files.csv").mkdir()
    for name, predictions_pdf in (
        load(tiny_dir, "prediction_files").to_pandas().groupby("file_name")
    ):
        write_csv(
            predictions_pdf.drop(columns="file_name"),
            f"prediction_files.csv/{name}.csv",
        )
    assert_matches_sql(
        score_listed_borrowers(spark, str(tmp_path)), LISTED_BORROWER_RISK, tiny_dir
    )
    assert_matches_sql(
        blend_prediction_files(spark, str(tmp_path)), BLENDED_PREDICTIONS, tiny_dir
    )


def test_malformed_loan_csv_raises_instead_of_dropping_rows(spark, tmp_path):
    (tmp_path / "loan_records.csv").write_text(
        "\n".join([HEADER, loan_line("c1"), "cut,off"])
    )
    with pytest.raises(ValueError, match="Line 3 .* bad_shape"):
        read_table(spark, str(tmp_path), "loan_records")

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import find_jobs
from tallyhouse.sources.tables import list_tables, open_database
from tests.support import assert_same_rows, write_dataset


def test_all_jobs_are_documented_and_listed_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in find_jobs().items())


def test_passes_options_to_job_and_saves_results(spark, awkward_dir, tmp_path):
    main(
        [
            "dim_date_full",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--today",
            "2024-03-01",
            "--from-year",
            "2024",
        ]
    )
    main(["strict_typed_load", awkward_dir, "--output-dir", str(tmp_path)])
    database = open_database(spark, str(tmp_path))
    assert list_tables(spark, database) == [
        "budget",
        "dim_date_full",
        "rejected_budget",
    ]
    assert spark.table(f"{database}.dim_date_full").count() == 366


def test_prints_rows_without_output_dir(spark, awkward_dir, capsys):
    main(["season_summary", awkward_dir])
    assert "Winter" in capsys.readouterr().out


def test_parses_list_and_mapping_options(spark, awkward_dir, tmp_path):
    options = [
        "--output-dir",
        str(tmp_path),
        "--channels",
        "A,a",
        "--status-labels",
        "A=Agreed",
        "--fiscal-start",
        "1",
    ]
    main(["budget_workbook_report", awkward_dir, *options])
    report = spark.table(
        f"{open_database(spark, str(tmp_path))}.budget_report"
    ).collect()
    assert {row.channel_group for row in report} == {"A", "a", "", "Other"}
    assert {"Agreed", "D"} <= {row.status for row in report}
    assert ("FY 2021", 4) in {row[:2] for row in report}


def test_saves_orphan_keys_for_requested_relationships(spark, tmp_path):
    write_dataset(tmp_path, "branches", [{"branch_id": 1}, {"branch_id": 2}])
    write_dataset(
        tmp_path, "invoice_lines", [{"account_id": key} for key in (1, 9, 9, None)]
    )
    relationship = "invoice_lines.account_id=branches.branch_id"
    main(
        [
            "relationship_audit",
            str(tmp_path),
            "--output-dir",
            f"{tmp_path}/out",
            "--relationships",
            relationship,
        ]
    )
    database = open_database(spark, f"{tmp_path}/out")
    relationship_key = ("invoice_lines", "account_id", "branches")
    assert_same_rows(
        spark.table(f"{database}.orphan_keys"), [(*relationship_key, "9", 2)]
    )
    assert_same_rows(
        spark.table(f"{database}.relationship_audit"),
        [(*relationship_key, 4, 1, 1, 2, 1, 1)],
    )

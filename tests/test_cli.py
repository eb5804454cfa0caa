"""End-to-end CLI tests, from source files on disk to SQL queries on the published marts."""

from pricelake.cli import main
from tests.builders import make_csv_bytes, put_files, make_visit, make_zip_bytes


def test_refresh_publishes_marts_and_blocked_build_leaves_them_unchanged(
    spark, tmp_path, capsys
):
    manifest = f"entry_no,source_name,kind,uri\n1,recent,zip,{tmp_path}/recent.zip\n2,lost,,{tmp_path}/lost.csv\n"
    put_files(
        tmp_path,
        {
            "manifest.csv": manifest.encode(),
            "recent.zip": make_zip_bytes({"a.csv": make_csv_bytes([make_visit()])}),
        },
    )
    root_args = ["--root", f"{tmp_path}/lake"]
    run_args = [*root_args, "--time", "2025-01-01"]
    assert (
        main(
            [
                "refresh",
                *run_args,
                "--mode",
                "real",
                "--manifest",
                f"{tmp_path}/manifest.csv",
            ]
        )
        == 0
    )

    put_files(
        tmp_path / "lake" / "samples",
        {"example.csv": make_csv_bytes([make_visit(price=99)])},
    )
    assert main(["ingest", *run_args, "--mode", "sample"]) == 0
    assert main(["build", *root_args]) == 1
    assert (
        main(
            ["sql", "SELECT region, median_price FROM marts_weekly_summary", *root_args]
        )
        == 0
    )
    assert "|Sudeste|5.000" in capsys.readouterr().out

    assert main(["compact", *root_args]) == 0
    assert [folder[-9:] for folder in capsys.readouterr().out.split()] == [
        "v00000002",
        "v00000001",
    ]
    assert main(["freshness", *root_args, "--time", "2025-03-01"]) == 0
    assert main(["freshness", *root_args, "--time", "2025-06-01"]) == 1


def test_built_in_queries_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "weekly_summary" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "source_freshness",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    assert main(["query", "no_such_query", "--data", small_dir]) == 1

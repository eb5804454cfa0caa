"""Tests for incremental ingestion into the bronze layer."""

from collections import Counter
from operator import itemgetter

import pytest

from pricelake.dataset import RUN_TIME
from pricelake.errors import NoInputError
from pricelake.locations import Locations
from pricelake.sources import queries
from pricelake.sources.bronze import (
    build_header_mapping,
    scan_bronze,
    summarize_stored_files,
)
from pricelake.sources.ingest import ingest, load_bronze
from pricelake.storage.table import Table
from tests import brute_force
from tests.builders import (
    INGESTED_AT,
    LATER_INGESTED_AT,
    make_csv_bytes,
    read_folder_files,
    put_files,
    table,
    make_visit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows


@pytest.fixture
def locations(tmp_path):
    return Locations.under(f"{tmp_path}/preços 100%20+")


def make_csv_with_rows(count):
    return make_csv_bytes([make_visit(n) for n in range(count)])


def read_bronze_files(spark, locations):
    return collect_sorted_rows(
        summarize_stored_files(scan_bronze(spark, locations.bronze))
    )


def read_ledger_entries(spark, locations):
    return dict(
        collect_sorted_rows(
            Table(spark, locations.ledger).read(), "entry_key", "sha256"
        )
    )


def test_only_changed_files_are_replaced(spark, locations):
    put_files(
        locations.downloads,
        {
            "same.csv": make_csv_with_rows(1),
            "grows.csv": make_csv_with_rows(2),
            "shrinks.csv": make_csv_with_rows(3),
        },
    )
    assert ingest(spark, locations, "real", INGESTED_AT).n_new_rows == 6
    bronze_before = read_folder_files(locations.bronze)
    rerun = ingest(spark, locations, "real", LATER_INGESTED_AT)
    assert (rerun.n_loaded, rerun.n_skipped, rerun.n_new_rows) == (0, 3, 0)
    assert read_folder_files(locations.bronze) == bronze_before

    put_files(
        locations.downloads,
        {"grows.csv": make_csv_with_rows(5), "shrinks.csv": make_csv_with_rows(0)},
    )
    update = ingest(spark, locations, "real", LATER_INGESTED_AT)
    assert (update.n_loaded, update.n_skipped, update.n_new_rows) == (2, 1, 5)
    assert read_bronze_files(spark, locations) == [
        ("grows.csv", 5, LATER_INGESTED_AT),
        ("same.csv", 1, INGESTED_AT),
    ]


def test_unchanged_input_skips_bronze_scan_and_file_inspection(spark, locations):
    put_files(locations.downloads, {"a.csv": make_csv_with_rows(2)})
    ingest(spark, locations, "real", INGESTED_AT)
    data_files = [
        name
        for name in read_folder_files(locations.bronze)
        if name.startswith("v") and name.endswith(".parquet")
    ]
    assert data_files and put_files(
        locations.bronze, dict.fromkeys(data_files, b"damaged on purpose")
    )
    assert collect_sorted_rows(
        ingest(spark, locations, "real", LATER_INGESTED_AT).files, "action", "header"
    ) == [("skipped", None)]


def test_switching_modes_purges_sample_rows_only_when_input_exists(spark, locations):
    put_files(
        locations.samples,
        {"example.csv": make_csv_with_rows(1), "both.csv": make_csv_with_rows(2)},
    )
    ingest(spark, locations, "sample", INGESTED_AT)
    with pytest.raises(NoInputError):
        ingest(spark, locations, "real", LATER_INGESTED_AT)
    assert len(read_bronze_files(spark, locations)) == 2

    put_files(locations.downloads, {"both.csv": make_csv_with_rows(2)})
    ingest(spark, locations, "real", LATER_INGESTED_AT)
    assert read_bronze_files(spark, locations) == [("both.csv", 2, LATER_INGESTED_AT)]
    assert list(read_ledger_entries(spark, locations)) == ["real:both.csv"]


def test_interruption_before_ledger_commit_causes_no_data_loss_or_duplicates(
    spark, locations
):
    put_files(locations.downloads, {"a.csv": make_csv_with_rows(1)})
    ingest(spark, locations, "real", INGESTED_AT)
    ledger_before = read_folder_files(locations.ledger)
    put_files(
        locations.downloads,
        {"a.csv": make_csv_with_rows(2), "b.csv": make_csv_with_rows(3)},
    )
    load_bronze(spark, locations, "real", LATER_INGESTED_AT)
    assert read_folder_files(locations.ledger) == ledger_before

    ingest(spark, locations, "real", LATER_INGESTED_AT)
    assert read_bronze_files(spark, locations) == [
        ("a.csv", 2, LATER_INGESTED_AT),
        ("b.csv", 3, LATER_INGESTED_AT),
    ]
    hashes = [brute_force.sha256(make_csv_with_rows(count)) for count in (2, 3)]
    assert read_ledger_entries(spark, locations) == dict(
        zip(["real:a.csv", "real:b.csv"], hashes)
    )


def test_unknown_columns_stay_distinct_when_names_collide(spark, locations):
    put_files(locations.downloads, {"a.csv": b"Produto;Obs;city\nGNV;1;2\n"})
    ingest(spark, locations, "real", INGESTED_AT)
    put_files(locations.downloads, {"b.csv": b"OBS;source_file;;Obs\n3;4;5;6\n"})
    ingest(spark, locations, "real", INGESTED_AT)
    bronze_df = scan_bronze(spark, locations.bronze)
    columns = map(
        build_header_mapping(bronze_df.schema).get,
        ["Municipio", "Obs", "city", "OBS", "source_file", ""],
    )
    assert collect_sorted_rows(bronze_df, "source_file", *columns) == [
        ("a.csv", None, "1", "2", None, None, None),
        ("b.csv", None, "6", None, "3", "4", "5"),
    ]


def test_plain_parquet_columns_are_resolved_by_source_header_name(spark, tmp_path):
    table(spark, [("GNV", "1")], "Produto string, Cep string").write.parquet(
        f"{tmp_path}/a.parquet"
    )
    table(spark, [("X", "ETANOL")], "Bandeira string, Produto string").write.parquet(
        f"{tmp_path}/b.parquet"
    )
    bronze_df = scan_bronze(spark, f"{tmp_path}/*.parquet")
    assert collect_sorted_rows(bronze_df, "product", "postcode", "brand") == [
        ("ETANOL", None, "X"),
        ("GNV", "1", None),
    ]


def test_unknown_mode_is_rejected(spark, locations):
    with pytest.raises(ValueError, match="'real' or 'sample'"):
        ingest(spark, locations, "test", INGESTED_AT)


def test_ingest_to_bronze_matches_reference(spark, odd_dir):
    model = brute_force.Installation(odd_dir)
    actions = model.load(
        brute_force.read_table_as_dict(odd_dir, "landed_files"), "real", RUN_TIME
    )
    assert set(actions.values()) == {"loaded", "skipped", "purged", "kept"}
    expected = [
        (
            name,
            action,
            len(model.bronze[name]),
            model.stamp(name),
            model.ledger.get(f"real:{name}"),
        )
        for name, action in actions.items()
    ]
    assert_same_rows(queries.ingest_to_bronze(spark, odd_dir), expected)


def test_resume_interrupted_ingest_matches_reference(spark, odd_dir):
    model = brute_force.Installation(odd_dir)
    ledger_before = dict(model.ledger)
    model.load(
        brute_force.read_table_as_dict(odd_dir, "landed_files"), "real", RUN_TIME
    )
    expected = []
    for key, digest in model.ledger.items():
        action = {None: "insert", digest: "unchanged"}.get(
            ledger_before.get(key), "update"
        )
        expected.append(
            (key, digest, action, len(model.bronze.get(key.partition(":")[2], [])))
        )
    assert_same_rows(queries.resume_interrupted_ingest(spark, odd_dir), expected)


def test_forced_reload_matches_reference(spark, odd_dir):
    model = brute_force.Installation(odd_dir)
    actions = model.load(
        brute_force.read_table_as_dict(odd_dir, "landed_files"),
        "real",
        RUN_TIME,
        force=True,
    )
    reference_conn = brute_force.connect_with_bronze_rows(odd_dir, model.rows())
    n_valid = Counter(
        name
        for (name,) in fetch_sql_rows(
            reference_conn, "validated_observations", "source_file"
        )
    )
    expected = [
        (name, actions[name] == "loaded", len(rows), model.stamp(name), n_valid[name])
        for name, rows in model.bronze.items()
        if rows
    ]
    assert_same_rows(queries.forced_reload(spark, odd_dir), expected)


def test_column_completeness_matches_reference(spark, odd_dir):
    landed_files = brute_force.filter_loadable_files(
        brute_force.read_table_as_dict(odd_dir, "landed_files")
    )
    parsed_files = [
        (header, rows)
        for header, rows in map(brute_force.parse, landed_files.values())
        if rows
    ]
    all_rows = [row for _, rows in parsed_files for row in rows]
    expected = []
    for name, n_files in Counter(
        name for header, _ in parsed_files for name in header
    ).items():
        non_null_values = [row[name] for row in all_rows if row.get(name) is not None]
        expected.append(
            (
                name,
                n_files,
                len(non_null_values),
                len(all_rows) - len(non_null_values),
                len(set(non_null_values)),
            )
        )
    assert_same_rows(queries.scan_drifted_bronze(spark, odd_dir), expected)


def test_changes_between_file_versions_match_reference(spark, odd_dir):
    arrivals = sorted(
        brute_force.read_table(odd_dir, "file_arrivals"),
        key=itemgetter("arrived_at", "arrival_id"),
    )
    expected, latest_by_file = [], {}
    for arrival_id, arrived_at, name, content in (
        arrival.values() for arrival in arrivals
    ):
        if not brute_force.is_loadable(name):
            continue
        single_file_conn = brute_force.connect_with_bronze_rows(
            odd_dir, brute_force.parse_bronze_rows(name, content, arrived_at)
        )
        new = dict(
            fetch_sql_rows(
                single_file_conn, "validated_observations", "observation_id, sale_price"
            )
        )
        previous_id, old = latest_by_file.get(name, (None, {}))
        n_matched = len(new.keys() & old.keys())
        n_unchanged = len(new.items() & old.items())
        expected.append(
            (
                arrival_id,
                name,
                previous_id,
                len(new) - n_matched,
                len(old) - n_matched,
                n_matched - n_unchanged,
                n_unchanged,
            )
        )
        latest_by_file[name] = arrival_id, new
    assert_same_rows(queries.replaced_file_changes(spark, odd_dir), expected)

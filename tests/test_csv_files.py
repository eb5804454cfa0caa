"""Tests for fingerprinting and reading raw files. The edge-case file contents are synthetic."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.dataset import RUN_TIME
from pricelake.errors import NoInputError
from pricelake.schemas import HEADER_TO_COLUMN, FILE_TABLE_SCHEMA
from pricelake.sources import fileio, queries
from pricelake.sources.csv_reader import read_raw_csv, read_records, with_lineage
from pricelake.sources.drift import build_header_drift_report
from pricelake.sources.files import (
    fingerprint_files,
    list_csv_files,
    extract_inline_headers,
    write_files,
)
from tests import brute_force
from tests.builders import make_csv_bytes, put_files, table, make_visit
from tests.comparing import assert_same_rows, collect_sorted_rows

HEADERS = list(HEADER_TO_COLUMN)
EDGE_CASE_VALUES = [
    'a;b "c"',
    "two\nlines",
    "two\r\nlines\n\n",
    "back\\slash\\",
    " padded ",
    "",
    "NULL",
    '"',
    "x" * 5000,
]
ROWS = [make_visit(n, address_extra=value) for n, value in enumerate(EDGE_CASE_VALUES)]
ASCII_ROWS = [make_visit(n, city="Sem Acento") for n in range(50)]

EDGE_CASE_FILES = {
    "plain.csv": make_csv_bytes(ROWS),
    "marked.csv": make_csv_bytes(ROWS, HEADERS[::-1], "utf-8-sig", "\r\n"),
    "late accent+100% [1].csv": make_csv_bytes(
        [*ASCII_ROWS, make_visit(city="Maceió")], encoding="latin-1"
    ),
    "_narrow:wide.csv": make_csv_bytes(ROWS, ["Produto", "Turno", "cep"]).rstrip(b"\n"),
    "spaced.csv": b'\n\r\n"Produto";"Cep"\n\n"";1\n;\n\r\n',
    "marked latin.csv": b"\xef\xbb\xbfProduto;Municipio\nGNV;Macei\xf3\n",
    "header.csv": make_csv_bytes([]),
    "empty.csv": b"",
    "upper.CSV": make_csv_bytes(ROWS),
    "old/inner.csv": make_csv_bytes(ROWS),
}


def expected_records(files):
    rows_per_file = (
        brute_force.parse_bronze_rows(*file, RUN_TIME)
        for file in brute_force.filter_loadable_files(files).items()
    )
    return [tuple(row.values()) for rows in rows_per_file for row in rows]


def test_encoding_and_header_are_detected_per_file(spark, tmp_path):
    assert_same_rows(
        read_raw_csv(spark, put_files(tmp_path, EDGE_CASE_FILES), RUN_TIME),
        expected_records(EDGE_CASE_FILES),
    )


@pytest.mark.parametrize("packed", [False, True], ids=["in a folder", "in a table"])
def test_splitting_files_into_blocks_preserves_records(spark, tmp_path, packed):
    if packed:
        files = table(
            spark,
            brute_force.filter_loadable_files(EDGE_CASE_FILES).items(),
            FILE_TABLE_SCHEMA,
        )
    else:
        files = list_csv_files(spark, put_files(tmp_path, EDGE_CASE_FILES))
    fingerprints = fingerprint_files(files, block_bytes=37)
    assert fingerprints.selectExpr("max(size(cuts))").first()[0] > 40
    assert_same_rows(
        read_records(with_lineage(fingerprints, RUN_TIME), 0),
        expected_records(EDGE_CASE_FILES),
    )


@settings(deadline=None, database=None)
@given(
    values=st.lists(st.text('aé;"\n\r '), max_size=8),
    encoding=st.sampled_from(["utf-8", "utf-8-sig", "latin-1"]),
    block_bytes=st.integers(1, 40),
)
def test_split_offsets_align_with_record_boundaries(values, encoding, block_bytes):
    rows = [{"address_extra": value} for value in values]
    prefixes = [
        make_csv_bytes(rows[:count], ["Complemento", "Cep"], encoding, "\r\n")
        for count in range(len(rows) + 1)
    ]
    fingerprint = fileio.fingerprint(prefixes[-1], block_bytes)
    assert (
        {len(prefixes[0]), len(prefixes[-1])}
        <= set(fingerprint["cuts"])
        <= set(map(len, prefixes))
    )
    assert fingerprint["sha256"] == brute_force.sha256(prefixes[-1])
    assert (fingerprint["encoding"] == "utf-8") == brute_force.is_utf8(prefixes[-1])


def test_bare_carriage_return_is_preserved_in_field(spark, tmp_path):
    folder = put_files(tmp_path, {"a.csv": b'Produto;Cep\r\nGN\rV;1\r\n"\r";2\r\r\n'})
    assert collect_sorted_rows(
        read_raw_csv(spark, folder, RUN_TIME), "product", "postcode"
    ) == [("\r", "2\r"), ("GN\rV", "1")]


def test_inline_headers_match_fingerprint_headers(spark):
    extra_files = {
        "breaks.csv": b'a\rb;"c\n""d""";;\r\n1;2;3;4',
        "blank.csv": b"\r\n\n",
        "mark.csv": b"\xef\xbb\xbf",
    }
    files = table(spark, (EDGE_CASE_FILES | extra_files).items(), FILE_TABLE_SCHEMA)
    assert_same_rows(
        extract_inline_headers(files),
        fingerprint_files(files).select("file_name", "header"),
    )


def test_column_count_mismatch_raises_instead_of_shifting_columns(spark, tmp_path):
    folder = put_files(tmp_path, {"ragged.csv": b"Produto;Cep\nGNV;1;2\n"})
    with pytest.raises(Exception, match="Expected 2 columns"):
        read_raw_csv(spark, folder, RUN_TIME).collect()


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(NoInputError):
        read_raw_csv(
            spark, put_files(tmp_path, {"notes.txt": b"", "old/a.csv": b""}), RUN_TIME
        )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of its folder"):
        write_files(
            table(spark, [("../outside.csv", b"x")], FILE_TABLE_SCHEMA),
            f"{tmp_path}/inside",
        )
    assert not (tmp_path / "outside.csv").exists()


def test_header_drift_reports_missing_unknown_and_moved_columns(spark):
    drifted_headers = [
        HEADERS[1],
        HEADERS[0],
        *HEADERS[2:15],
        "bandeira",
        HEADERS[3],
        'a;"b"',
    ]
    files = {
        "standard.csv": make_csv_bytes([], encoding="utf-8-sig"),
        "empty.csv": b"",
        "d.csv": make_csv_bytes([], drifted_headers),
    }
    assert collect_sorted_rows(
        build_header_drift_report(
            fingerprint_files(table(spark, files.items(), FILE_TABLE_SCHEMA))
        )
    ) == [
        ("d.csv", "Bandeira", "missing", 16, None),
        ("d.csv", "Estado - Sigla", "moved", 2, 1),
        ("d.csv", "Regiao - Sigla", "moved", 1, 2),
        ("d.csv", 'a;"b"', "unknown", None, 18),
        ("d.csv", "bandeira", "unknown", None, 16),
    ]


def test_read_raw_csv_matches_reference_parser(spark, odd_dir):
    landed_files = brute_force.read_table_as_dict(odd_dir, "landed_files")
    assert_same_rows(
        queries.read_raw_csv(spark, odd_dir), expected_records(landed_files)
    )


def test_landed_file_inventory_matches_reference(spark, odd_dir):
    landed_files = brute_force.filter_loadable_files(
        brute_force.read_table_as_dict(odd_dir, "landed_files")
    )
    expected = []
    for name, content in landed_files.items():
        canonical_name = min(
            other for other in landed_files if landed_files[other] == content
        )
        encoding = "utf-8" if brute_force.is_utf8(content) else "latin-1"
        metadata = (
            len(content),
            brute_force.sha256(content),
            encoding,
            content.startswith(b"\xef\xbb\xbf"),
        )
        expected.append(
            (name, *metadata, None if canonical_name == name else canonical_name)
        )
    assert_same_rows(queries.landed_file_inventory(spark, odd_dir), expected)


def test_header_drift_report_matches_reference(spark, odd_dir):
    expected = set()
    for name, content in brute_force.filter_loadable_files(
        brute_force.read_table_as_dict(odd_dir, "landed_files")
    ).items():
        header, _ = brute_force.parse(content)
        mismatches = [
            pair
            for pair in itertools.zip_longest(HEADERS, header)
            if header and pair[0] != pair[1]
        ]
        expected |= {(name, column) for pair in mismatches for column in pair if column}
    assert_same_rows(
        queries.header_drift_report(spark, odd_dir).select("file_name", "header"),
        expected,
    )

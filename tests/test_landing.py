"""Tests for fetching and landing sources. The URIs and corrupt archives are synthetic."""

import io
import zipfile
from urllib.error import HTTPError

import pytest

from pricelake.errors import NoInputError
from pricelake.schemas import MANIFEST_SCHEMA, PORTAL_SCHEMA
from pricelake.sources import fileio, queries
from pricelake.sources.landing import land_sources
from pricelake.sources.lookups import load_manifest
from tests import brute_force
from tests.builders import read_folder_files, put_files, table, make_zip_bytes
from tests.comparing import assert_same_rows, collect_sorted_rows

RESPONSES = {
    "new": b"new",
    "old": b"old",
    "rezipped": make_zip_bytes({"folder/x.csv": b"old"}, zipfile.ZIP_STORED),
    "several": make_zip_bytes(
        {"notes.txt": b"notes", "B.CSV": b"first", "a.csv": b"second"}
    ),
    "no-csv": make_zip_bytes({"notes.txt": b"notes"}),
    "cut-short": make_zip_bytes({"a.csv": b"content"})[:-30],
    "corrupt": make_zip_bytes({"a.csv": b"content"}, zipfile.ZIP_STORED).replace(
        b"content", b"CONTENT"
    ),
}


def statuses(report):
    return [
        status
        for _, status in collect_sorted_rows(report.entries, "entry_no", "status")
    ]


@pytest.mark.parametrize(
    "through_portal", [True, False], ids=["from a portal table", "from their addresses"]
)
def test_entries_are_applied_in_order_and_failures_leave_files_unchanged(
    spark, tmp_path, caplog, through_portal
):
    remote = put_files(tmp_path / "remote", RESPONSES)
    folder = put_files(
        tmp_path / "downloads",
        {"same.csv": b"old", "kept.csv": b"old", "mirrored.csv": b"old"},
    )
    entries = [
        ("same", "zip", "rezipped", "unchanged"),
        ("mirrored", None, "new", "landed"),
        ("mirrored", "csv", "absent", "error"),
        ("mirrored", "ZIP", "new", "unchanged"),
        ("mirrored", "csv", "old", "landed"),
        ("sub/chosen", "zip", "several", "landed"),
        *(
            ("kept", "zip", uri, "error")
            for uri in ("no-csv", "cut-short", "corrupt", "new", "absent")
        ),
        ("../escaped", "csv", "new", "error"),
    ]
    manifest = [
        (entry_no, name, kind, f"{remote}/{uri}")
        for entry_no, (name, kind, uri, _) in enumerate(entries)
    ]
    responses = [
        (f"{remote}/{uri}", 200, content) for uri, content in RESPONSES.items()
    ] + [(f"{remote}/absent", 404, b"")]
    portal = table(spark, responses, PORTAL_SCHEMA) if through_portal else None
    report = land_sources(table(spark, manifest[::-1], MANIFEST_SCHEMA), folder, portal)
    assert statuses(report) == [status for *_, status in entries]
    assert (report.n_landed, report.n_unchanged, report.n_errors) == (3, 2, 7)
    assert read_folder_files(folder) == {
        "same.csv": b"old",
        "kept.csv": b"old",
        "mirrored.csv": b"old",
        "sub/chosen.csv": b"first",
    }
    assert not (tmp_path / "escaped.csv").exists()
    assert "1 archives hold several CSV files" in caplog.text


def test_force_lands_unchanged_content(spark, tmp_path):
    folder = put_files(tmp_path, {"a.csv": b"old"})
    manifest = table(spark, [(1, "a", "csv", "uri")], MANIFEST_SCHEMA)
    portal = table(spark, [("uri", 200, b"old")], PORTAL_SCHEMA)
    assert statuses(land_sources(manifest, folder, portal, force=True)) == ["landed"]


@pytest.mark.parametrize(
    ("entries", "message"),
    [([], "lists no source"), ([(1, "a", None, "x")], "Every source")],
)
def test_landing_fails_when_no_source_succeeds(spark, tmp_path, entries, message):
    with pytest.raises(NoInputError, match=message):
        land_sources(
            table(spark, entries, MANIFEST_SCHEMA),
            str(tmp_path),
            table(spark, [], PORTAL_SCHEMA),
        )


def test_failed_and_truncated_downloads_leave_no_file(monkeypatch, tmp_path):
    def fake_urlopen(uri, timeout):
        if uri.endswith("refused"):
            raise HTTPError(uri, 503, "unavailable", None, None)
        body = io.BytesIO(b"content")
        body.length = 100 if uri.endswith("broken") else 0
        return body

    monkeypatch.setattr(fileio, "urlopen", fake_urlopen)
    for name in ("refused", "broken"):
        with pytest.raises(fileio.SourceError):
            fileio.store(
                fileio.read_chunks(f"https://portal.example/{name}"),
                str(tmp_path),
                name,
            )
    fileio.store(
        fileio.read_chunks("https://portal.example/whole"), str(tmp_path), "whole"
    )
    assert read_folder_files(tmp_path) == {"whole": b"content"}


def test_yaml_manifest_entries_are_numbered_in_order(spark, tmp_path):
    pytest.importorskip("yaml")
    text = "sources:\n  - {name: 2024, kind: zip, uri: /a.zip}\n  - {nome: b, url: /b.csv}\n"
    manifest = load_manifest(
        spark, f"{put_files(tmp_path, {'sources.yml': text.encode()})}/sources.yml"
    )
    assert collect_sorted_rows(manifest) == [
        (1, "2024", "zip", "/a.zip"),
        (2, "b", None, "/b.csv"),
    ]


def test_land_sources_matches_reference(spark, odd_dir, tmp_path):
    expected, expected_files = brute_force.land(odd_dir)
    assert_same_rows(queries.land_sources(spark, odd_dir, str(tmp_path)), expected)
    assert read_folder_files(tmp_path / "downloads") == expected_files


def test_extract_archive_csv_matches_reference(spark, odd_dir, tmp_path):
    zip_uris = {
        entry["uri"]
        for entry in brute_force.read_table(odd_dir, "source_manifest")
        if entry["kind"] == "zip"
    }
    expected, expected_files = [], {}
    for response in brute_force.read_table(odd_dir, "portal_files"):
        if response["uri"] not in zip_uris or response["status_code"] >= 400:
            continue
        match brute_force.read_csv_members(response["file_bytes"]):
            case None:
                outcome = ("unreadable", None, None, None, None)
            case []:
                outcome = ("no_csv", 0, None, None, None)
            case [(name, content), *other_members]:
                digest = brute_force.sha256(content)
                expected_files[f"{digest}.csv"] = content
                outcome = (
                    "several" if other_members else "ok",
                    1 + len(other_members),
                    name,
                    len(content),
                    digest,
                )
        expected.append((response["uri"], *outcome))
    assert_same_rows(
        queries.extract_archive_csv(spark, odd_dir, str(tmp_path)), expected
    )
    assert read_folder_files(tmp_path / "extracted") == expected_files

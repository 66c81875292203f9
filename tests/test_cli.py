"""End-to-end tests of the file-based jobs, run through the CLI."""

import gzip
import json
import os
import subprocess
import sys
import time
from pathlib import Path

import pytest

from termselect.cli import main
from termselect.plans import deliveries
from termselect.sources.filesystem import FileSystem
from termselect.sources.scratch import new_scratch_path

# Synthetic reviews. The last line is deliberately truncated.
REVIEWS = """\
{"category":"Audio","reviewText":"Bass, bass and TREBLE!","overall":5}
{"category":"Audio","reviewText":"bass cable woofer"}
{"category":"Audio","reviewText":""}
{"category":"Garden","reviewText":"hose cable"}
{"category":"Garden","reviewText":"the hose 2x nozzle"}
{"category":"apps","reviewText":"Straße STRASSE cable"}
{"category":"Silent"}
{"reviewText":"orphan"}
{"category":"","reviewText":"orphan"}
{"category":"Audio","reviewText":"cut off"""

EXPECTED_REPORT = """\
Audio bass:3.7333 woofer:1.5556 treble:1.5556 cable:0.1944
Garden hose:7.0000 nozzle:2.9167 cable:0.0583
apps strasse:7.0000 cable:1.5556
bass cable hose nozzle strasse treble woofer
"""

EXPECTED_SHORT_REPORT = """\
Audio bass:3.7333 woofer:1.5556
Garden hose:7.0000 nozzle:2.9167
apps strasse:7.0000 cable:1.5556
bass cable hose nozzle strasse woofer
"""


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "reviews.json").write_text(REVIEWS, encoding="utf-8")
    (tmp_path / "stop.txt").write_bytes(b"the\r\nand\nthe\n")
    return tmp_path


def run(*args):
    main([str(arg) for arg in args])


def report(folder, *options, source="reviews.json"):
    output = folder / "report.txt"
    run(
        "report",
        folder / source,
        "--stopwords",
        folder / "stop.txt",
        "--output",
        output,
        *options,
    )
    return output.read_bytes().decode()


def read_json_stdout(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_report_overwrites_output_and_leaves_no_temp_files(folder, caplog):
    assert report(folder) == EXPECTED_REPORT
    assert "7 reviews in 4 categories" in caplog.text
    assert report(folder, "--top-n", 2) == EXPECTED_SHORT_REPORT
    assert {path.name for path in folder.iterdir()} == {
        "reviews.json",
        "stop.txt",
        "report.txt",
    }


def test_report_reads_nested_directories_and_compressed_files(folder):
    lines = REVIEWS.encode().splitlines(keepends=True)
    (folder / "tree" / "below").mkdir(parents=True)
    (folder / "tree" / "a.json").write_bytes(b"".join(lines[:4]))
    (folder / "tree" / "below" / "b.json.gz").write_bytes(
        gzip.compress(b"".join(lines[4:]))
    )
    assert report(folder, source="tree") == EXPECTED_REPORT


@pytest.mark.parametrize("n_lines", [0, 3], ids=["no reviews", "one category"])
def test_empty_selection_writes_empty_dictionary_line(folder, n_lines):
    (folder / "few.json").write_text(
        "\n".join(REVIEWS.splitlines()[:n_lines]), encoding="utf-8"
    )
    assert report(folder, source="few.json") == "\n"


def test_failed_run_preserves_existing_report(folder):
    (folder / "report.txt").write_text("old")
    (folder / "broken.json.gz").write_text("not compressed")
    files_before = set(folder.iterdir())
    with pytest.raises(Exception, match="broken.json.gz"):
        report(folder, source="broken.json.gz")
    assert (folder / "report.txt").read_text() == "old"
    assert set(folder.iterdir()) == files_before


def test_report_cleans_up_scratch_files_on_success_and_failure(spark, folder):
    scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    files_before = FileSystem(spark, scratch_dir).names(scratch_dir)
    report(folder)
    with pytest.raises(IsADirectoryError):
        run("report", folder / "reviews.json", "--output", folder)
    assert FileSystem(spark, scratch_dir).names(scratch_dir) == files_before


def test_report_logs_missing_stop_word_list(folder, caplog):
    report(folder)
    assert "No stop list" not in caplog.text
    run("report", folder / "reviews.json", "--output", folder / "report.txt")
    assert "No stop list" in caplog.text


def test_count_prints_or_saves_stats_and_select_reads_them(folder, capsys):
    sizes = {"Audio": 3, "Garden": 2, "Silent": 1, "apps": 1}
    run("count", folder / "reviews.json")
    assert read_json_stdout(capsys) == [
        {"category": name, "n_c": size} for name, size in sizes.items()
    ]

    stats_path = folder / "stats.json"
    run("count", folder / "reviews.json", "--output", stats_path)
    assert json.loads(stats_path.read_text()) == sizes

    stats_path.write_text('{\n "Garden": 2,\n "Other": 5\n}')
    run("select", folder / "reviews.json", "--stats", stats_path, "--top-n", 2)
    terms = [{"term": "hose", "chi2": 7.0}, {"term": "the", "chi2": 35 / 12}]
    assert read_json_stdout(capsys) == [{"category": "Garden", "terms": terms}]


def test_word_count_prints_or_saves(folder, capsys):
    (folder / "notes.txt").write_text("To be, or not\n\nto BE 2 be\n")
    counts = [("be", 3), ("to", 2), ("not", 1), ("or", 1)]
    run("word-count", folder / "notes.txt")
    assert [tuple(record.values()) for record in read_json_stdout(capsys)] == counts

    run("word-count", folder / "notes.txt", "--output-path", folder / "out")
    lines = [
        line
        for part in folder.glob("out/part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(tuple(json.loads(line).values()) for line in lines) == sorted(counts)
    assert read_json_stdout(capsys) == []


@pytest.mark.parametrize("max_names", [5000, 0], ids=["filtered", "joined"])
def test_incremental_merge_matches_batch_report(folder, monkeypatch, max_names):
    monkeypatch.setattr(deliveries, "_MAX_NAMES_IN_FILTER", max_names)
    lines = REVIEWS.encode().splitlines(keepends=True)
    landing_dir = folder / "landing"
    output = folder / "report.txt"
    landing_dir.mkdir()
    options = [
        "--state",
        folder / "state",
        "--stopwords",
        folder / "stop.txt",
        "--output",
        output,
    ]
    for day, batch in [("first day 100%", lines[:4]), ("second", lines[4:])] * 2:
        (landing_dir / day).mkdir(exist_ok=True)
        (landing_dir / day / "same name.json").write_bytes(b"".join(batch))
        run("merge", landing_dir, *options)
    assert output.read_text(encoding="utf-8") == EXPECTED_REPORT


def test_merge_skips_already_processed_files(folder):
    landing_dir = folder / "landing"
    landing_dir.mkdir()
    (landing_dir / "old.json.gz").write_bytes(gzip.compress(REVIEWS.encode()))
    options = ["--state", folder / "state", "--stopwords", folder / "stop.txt"]
    run("merge", landing_dir, *options)
    (landing_dir / "old.json.gz").write_text("no longer readable")
    (landing_dir / "new.json").write_text("{}")
    run("merge", landing_dir, *options, "--output", folder / "report.txt")
    assert (folder / "report.txt").read_text(encoding="utf-8") == EXPECTED_REPORT


def test_watch_counts_all_files_regardless_of_modification_time(folder):
    landing_dir = folder / "landing"
    output = folder / "stats.json"
    landing_dir.mkdir()
    for n_files in (1, 2):
        (landing_dir / f"{n_files}.json").write_text(REVIEWS, encoding="utf-8")
        old_mtime = time.time() - n_files * 365 * 86400
        os.utime(landing_dir / f"{n_files}.json", (old_mtime, old_mtime))
        run(
            "watch",
            landing_dir,
            "--state",
            folder / "state",
            "--output",
            output,
            "--once",
        )
        assert json.loads(output.read_text())["Audio"] == 3 * n_files


def test_ingest_and_resume_run_on_tables(odd_dir, folder, capsys):
    run("ingest", odd_dir, "--output", folder / "loaded")
    assert len(list(folder.glob("loaded/outcome=*"))) == 2
    run("resume", odd_dir, "--state", folder / "state", "--top-n", 1)
    assert {record["rank"] for record in read_json_stdout(capsys)} == {1}


def test_runs_query_by_name(spark, odd_dir, capsys):
    run("query", "category_counts", odd_dir)
    assert {"category": "Silent", "n_c": 1} in read_json_stdout(capsys)


def test_module_entry_point_runs_in_ascii_locale(folder, monkeypatch):
    monkeypatch.setenv("LC_ALL", "C")
    command = [sys.executable, "-m", "termselect", "report", folder / "reviews.json"]
    options = ["--stopwords", folder / "stop.txt", "--output", folder / "report.txt"]
    result = subprocess.run(
        command + options,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert b"7 reviews in 4 categories" in result.stderr
    assert (folder / "report.txt").read_text(encoding="utf-8") == EXPECTED_REPORT

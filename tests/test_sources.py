"""Tests for reading JSON lines and auxiliary files, and for writing results safely."""

import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, concat, length, lit, repeat

from termselect.operators.evaluation import create_local_dataframe
from termselect.plans.ingest import audit_lines, ingest_reviews
from termselect.sources import stored_tables
from termselect.sources.filesystem import FileSystem, write_text_file
from termselect.sources.json_lines import parse_reviews, read_reviews
from termselect.sources.results import FORMATS, write_results
from termselect.sources.scratch import (
    materialize,
    release,
    get_shared_folder,
    replace_materialized,
)
from termselect.sources.statistics import read_statistics, write_statistics
from termselect.sources.stored_tables import (
    KEPT_VERSIONS,
    AppendTable,
    KeyedTable,
    SnapshotStore,
)
from termselect.sources.tables import SCHEMAS
from termselect.sources.text_files import (
    read_lines,
    read_stopword_entries,
    read_stopwords,
    write_line_files,
    write_stopwords,
)
from tests.comparing import assert_same_rows, rows_of
from tests.odd_rows import EDGE_CASE_LINES

# Synthetic lines, most of them intentionally invalid.
EXPECTED_OUTCOMES = {
    " \t": "blank",
    "\xa0": "malformed",
    "{'category':'a'}": "malformed",
    '{"category":"a"} junk': "malformed",
    '{"category":"a"}]': "malformed",
    '{"category":"a"},': "malformed",
    '{"category":"a"},{}]': "malformed",
    '{"category":"a",}': "malformed",
    '{"category":"a","overall":01}': "malformed",
    '{"category":"a","helpful":[1,]}': "malformed",
    '{"category":"a","reviewText":"raw\ttab"}': "malformed",
    '{"category":"a","reviewText":"bad \\x escape"}': "malformed",
    '{"category":"a"} // note': "malformed",
    "1, 2": "malformed",
    "NaN": "not_object",
    '""': "not_object",
    "[]": "not_object",
    "null": "not_object",
    '{"category":7,"reviewText":"b"}': "no_category",
    '{"category":{"a":1},"reviewText":"b"}': "no_category",
    '{"CATEGORY":"a","reviewText":"b"}': "no_category",
    '{"category":"a","reviewText":7}': "no_text",
    '{"category":"a","reviewText":"b","reviewText":""}': "no_text",
    '{"category":" ","reviewText":" ","overall":NaN}': "usable",
    '\t{"\\u0063ategory":"a","reviewText":"b","x":{"y":1,"y":2}} ': "usable",
    '\ufeff{"category":"a"}': "malformed",
    '{"category":"a","overall":+INF}': "malformed",
    '{"category":"a","overall":[-INF]}': "malformed",
    '{"category":"a","overall":+Infinity}': "malformed",
    '{"category":"a","overall":-INFnfinity}': "malformed",
    "+INF": "malformed",
    '{"category":"+INF \\" -INF","overall":-Infinity}': "no_text",
    '{"category":"a","overall":' + "9" * 1200 + "}": "no_text",
    '{"category":"a","deep":' + "[" * 1500 + "]" * 1500 + "}": "no_text",
    '{"category":"a","' + 'k\\"' * 60_000 + '" : 1}': "no_text",
    '{"category":"a","' + "k" * 60_000 + '\\x":1}': "malformed",
    '{"category":"a","' + '\\"' * 60_000: "malformed",
}


def create_lines_df(spark, lines):
    rows = [(line_id, f"file{line_id}", line) for line_id, line in enumerate(lines)]
    return create_local_dataframe(spark, rows, SCHEMAS["review_lines"])


def create_failing_df(spark):
    return spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7, "halfway").isNull()
    )


def test_classifies_each_line_by_parse_outcome(spark):
    lines = list(EXPECTED_OUTCOMES)
    audit = audit_lines(create_lines_df(spark, lines)).collect()
    assert {lines[row.first_line_id]: row.outcome for row in audit} == EXPECTED_OUTCOMES
    parsed_rows = parse_reviews(create_lines_df(spark, lines), keep=["line"]).collect()
    assert {row.line for row in parsed_rows} == {
        line
        for line, outcome in EXPECTED_OUTCOMES.items()
        if outcome in ("no_text", "usable")
    }


def test_text_over_twenty_million_characters_is_not_truncated(spark):
    text = concat(repeat(lit("word "), 4_200_000), lit("+INF"))
    line = concat(lit('{"category":"a","reviewText":"'), text, lit('"}'))
    reviews = parse_reviews(spark.range(1).select(line.alias("line")))
    assert rows_of(reviews.select("category", length("text"))) == [("a", 21_000_004)]


@pytest.mark.parametrize("order", [1, -1])
def test_skips_lines_starting_with_byte_order_mark(spark, tmp_path, order):
    lines = ['\ufeff{"category":"marked"}', '{"category":"plain"}'][::order]
    single_file_df = (
        create_lines_df(spark, lines).withColumn("file_name", lit("one")).coalesce(1)
    )
    write_line_files(single_file_df, str(tmp_path / "files"))
    assert rows_of(read_reviews(spark, str(tmp_path / "files"))) == [("plain", None)]


def reference_parse_review(line):
    try:
        value = json.loads(line)
    except json.JSONDecodeError:
        return None
    fields = (
        [value.get(key) for key in ("category", "reviewText")]
        if type(value) is dict
        else []
    )
    fields = [field if isinstance(field, str) else None for field in fields]
    return fields if fields and fields[0] else None


def test_parsing_fuzzed_lines_matches_python_json(spark):
    # Generate lines with values of every type, then randomly corrupt most of them.
    values = [
        "0",
        "-1.5e3",
        "1e999",
        "true",
        "false",
        "null",
        "NaN",
        "-Infinity",
        "[1, {}]",
        "{}",
    ]
    values += [
        json.dumps(value) for value in [*values, "", 'a "b"', '"c"', "ß\n", "truer"] * 2
    ]
    values += ['{"a": {"b": 1, "b": 2}}', '"é😀"']
    rng, lines = random.Random(0), []
    for _ in range(20_000):
        keys = rng.choices(["category", "reviewText", "other"], k=rng.randint(1, 4))
        line = "{" + ", ".join(f'"{key}": {rng.choice(values)}' for key in keys) + "}"
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(line))
            noise = rng.choice(["", *"{}[],:\"'\\ \t\x00\xa0.-0e/"])
            line = line[:position] + noise + line[position + rng.randint(0, 1) :]
        lines.append(line)
    expected = [
        (i, *fields)
        for i, line in enumerate(lines)
        if (fields := reference_parse_review(line))
    ]
    assert len(expected) > 2000
    assert_same_rows(
        rows_of(parse_reviews(create_lines_df(spark, lines), keep=["line_id"])),
        expected,
    )


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    lines = create_lines_df(spark, EDGE_CASE_LINES)
    typed, quarantine = map(rows_of, ingest_reviews(lines, str(tmp_path / "out")))
    assert sorted(row[0] for row in typed + quarantine) == list(
        range(len(EDGE_CASE_LINES))
    )
    assert len(quarantine) == 15 and set(quarantine) <= set(rows_of(lines))

    rerun = ingest_reviews(lines, str(tmp_path / "out"))
    assert_same_rows(rows_of(rerun.typed), typed)
    assert_same_rows(rows_of(rerun.quarantine), quarantine)


def test_line_files_round_trip(spark, tmp_path):
    lines = [*EDGE_CASE_LINES, "nul\x00 and   stay"]
    write_line_files(create_lines_df(spark, lines), str(tmp_path / "files"))
    assert_same_rows(rows_of(read_lines(spark, str(tmp_path / "files"))), zip(lines))


def test_stop_lists_are_read_verbatim(spark, tmp_path):
    words = ["the", "the", "", " a", "The", "ß"]
    path = str(tmp_path / "stop.txt")
    write_stopwords(
        create_local_dataframe(spark, list(zip(words)), "word STRING"), path
    )
    assert_same_rows(rows_of(read_stopword_entries(spark, path)), zip(words))
    assert_same_rows(rows_of(read_stopwords(spark, path)), zip(set(words)))


@pytest.mark.parametrize("sizes", [{}, {'É "x"\\\n': 2**40, " ": 0, "a": 1, "A": 2}])
def test_statistics_round_trip_as_single_json_object(spark, tmp_path, sizes):
    path = tmp_path / "stats.json"
    categories = create_local_dataframe(
        spark, list(sizes.items()), "category STRING, n_c BIGINT"
    )
    write_statistics(categories, str(path))
    assert json.loads(path.read_text(encoding="utf-8")) == sizes
    assert dict(rows_of(read_statistics(spark, str(path)))) == sizes


def test_malformed_statistics_file_raises(spark, tmp_path):
    (tmp_path / "stats.json").write_text('{"a": 1, "b"')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_statistics(spark, str(tmp_path / "stats.json")).collect()


@pytest.mark.parametrize("file_format", FORMATS)
def test_results_preserve_precision_and_require_explicit_overwrite(
    spark, tmp_path, file_format
):
    rows = [("a\n", 1 / 3), ("", 5e-324), (None, 1e23)]
    output_dir = str(tmp_path / "out")
    df = create_local_dataframe(spark, rows, "term STRING, chi2 DOUBLE")
    write_results(df.limit(1), output_dir, file_format)
    with pytest.raises(FileExistsError):
        write_results(df, output_dir, file_format)
    reloaded_df = write_results(df, output_dir, file_format, replace=True)
    assert_same_rows(rows_of(reloaded_df), rows, tolerance=0)


def test_previous_result_survives_failed_write_and_is_backed_up_on_overwrite(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out/"
    write_results(spark.range(2), output_dir)
    with pytest.raises(Exception, match="halfway"):
        write_results(create_failing_df(spark), output_dir, replace=True)
    assert spark.read.parquet(output_dir).count() == 2
    assert write_results(spark.range(5), output_dir, replace=True).count() == 5
    (backup_dir,) = tmp_path.glob("out.replaced-*")
    assert spark.read.parquet(str(backup_dir)).count() == 2


def test_unrelated_files_are_never_overwritten_or_deleted(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    lines = create_local_dataframe(spark, [("a",)], "line STRING")
    for target in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write_results(lines, str(target), replace=True)
    with pytest.raises(IsADirectoryError):
        write_text_file(lines, str(tmp_path))
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).discard(str(tmp_path / "thesis.txt"))
    assert (tmp_path / "thesis.txt").read_text() == "years of work"


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id BIGINT")
    assert rows_of(table.read()) == []
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    with pytest.raises(Exception, match="halfway"):
        table.append(1, create_failing_df(spark))
    table.append(10, spark.range(2, 3))
    assert sorted(rows_of(table.read())) == [(0,), (1,), (2,)]
    assert sorted(rows_of(table.read(before=10))) == [(0,), (1,)]


def test_snapshot_store_writes_atomically_and_prunes_only_its_own_versions(
    spark, tmp_path
):
    def open_store():
        return SnapshotStore(
            spark, str(tmp_path / "store"), a="id BIGINT", b="id BIGINT"
        )

    open_store().write(a=spark.range(1), b=spark.range(1))
    store = open_store()
    with pytest.raises(Exception, match="halfway"):
        store.write(a=spark.range(5), b=create_failing_df(spark))
    assert store.read("a").count() == 1

    for size in range(2, KEPT_VERSIONS + 3):
        store.write(a=spark.range(size), b=spark.range(0))
    assert store.versions() == [0, *range(2, KEPT_VERSIONS + 2)]
    assert (store.read("a").count(), store.read("a", before=3).count()) == (size, 3)


def test_keyed_table_upserts_rows_and_compacts_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "RUNS_PER_MERGE", 2)

    def open_table():
        return KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])

    open_table().replace(0, spark.range(3).withColumn("value", lit(0)))
    table = open_table()
    for batch_id in [1, 2, 3, 4, 4]:
        updates_df = spark.range(batch_id, batch_id + 2).withColumn(
            "value", lit(batch_id)
        )
        table.replace(batch_id, updates_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "run-0-1",
        "run-0-4",
        "run-4-5",
    ]
    previous_values = dict(rows_of(open_table().lookup(spark.range(500), before=4)))
    assert previous_values == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert dict(rows_of(open_table().lookup(spark.range(3, 5), before=5))) == {
        3: 3,
        4: 4,
    }


def test_only_materialized_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = replace_materialized(source_df, source_df.filter("id > 0"))
    second_df = replace_materialized(first_df, first_df.filter("id > 1"))
    release(source_df, second_df.select("id"))
    assert (source_df.count(), second_df.count()) == (3, 1)
    assert not any(map(FileSystem(spark, str(tmp_path)).exists, first_df.inputFiles()))


def test_materialize_truncates_lineage_by_writing_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session_stub(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_folder(make_session_stub("yarn", "hdfs:///work/")) == "hdfs:///work"
    )
    assert get_shared_folder(make_session_stub("local[2]", None)).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", None))

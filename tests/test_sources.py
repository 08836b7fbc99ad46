"""Test file readers, writers and stored tables."""

import csv
import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lanecost.errors import ConfigurationError, MissingInputError, UnusableDataError
from lanecost.sources import files, reports, scratch, stored_table
from lanecost.sources.csv_files import read_csv, read_written_csv, write_csv
from lanecost.sources.stored_table import StoredTable
from lanecost.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows

# Synthetic strings that exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    "a\r\nb",
    "a\nb",
    "x\r",
    " x ",
    "\t",
    "\\",
    '\\"',
    "#c",
    "NULL",
    "📦",
    "z" * 70_000,
]
EDGE_CASE_STRINGS += ['a,\0"b', 'some more text,\0"and\0\n' * 9, "\ufeffmarked"]
KEY_VALUE_SCHEMA = "k int, v string"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_STRINGS] + [
        (None, None),
        ("a", "b"),
        ("a", "b"),
    ]
    write_csv(
        create_small_dataframe(
            spark, [*rows, ("", "")], "a string, b string"
        ).repartition(3),
        f"{tmp_path}/t",
    )
    for reader in (read_csv, read_written_csv):
        assert_same_rows(
            reader(spark, f"{tmp_path}/t", "a string, b string").collect(),
            [*rows, (None, None)],
        )


def test_csv_files_may_differ_in_column_order_line_ending_and_compression(
    spark, tmp_path
):
    with open(tmp_path / "windows.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [("v", "extra", "k"), *((text, "x", 1) for text in EDGE_CASE_STRINGS)]
        )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'"k","v"\n2.0,two\n,\n'))
    (tmp_path / "part[1].csv").write_text("k,v\n3,three")
    (tmp_path / "empty.csv").touch()
    expected = [
        *((1, text) for text in EDGE_CASE_STRINGS),
        (2, "two"),
        (None, None),
        (3, "three"),
    ]
    assert_same_rows(
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect(), expected
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 100, 10**9])
def test_csv_rows_are_independent_of_split_size(spark, tmp_path, split_bytes):
    raw_to_parsed = {
        '5" disk': '5" disk',
        '"a\n9,b\n\n"': "a\n9,b\n\n",
        '"""\n"",""\r\n"': '"\n","\r\n',
        "plain": "plain",
    }
    records = list(enumerate(list(raw_to_parsed) * 9))
    body = "".join(f"{k},,{v}" + ("\n", "\r\n", "\n  \n")[k % 3] for k, v in records)
    (tmp_path / "t.csv").write_bytes(f'\ufeff"k","two\nlines",v\r\n{body}'.encode())
    actual = (
        read_csv(spark, f"{tmp_path}/t.csv", KEY_VALUE_SCHEMA, split_bytes)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert_same_rows(
        (row[:2] for row in actual), [(k, raw_to_parsed[v]) for k, v in records]
    )
    assert (len({row[2] for row in actual}) > 1) == (split_bytes < 10**9)


def test_reads_long_csv_header_ending_in_carriage_return(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"x" * 40_000 + b",k,v\r0,1,a\r0,2,b\r")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/t.csv", KEY_VALUE_SCHEMA).collect(),
        [(1, "a"), (2, "b")],
    )


# Intentionally malformed records.
@pytest.mark.parametrize("record", [b"1,a,b", b"1", b'1,"never closed\n2,b', b"1,\xff"])
def test_malformed_csv_record_raises_with_file_name(spark, tmp_path, record):
    (tmp_path / "broken.csv").write_bytes(b"k,v\n0,fine\n" + record + b"\n")
    with pytest.raises(Exception, match="broken.csv is not valid CSV"):
        read_csv(spark, str(tmp_path), "k int").collect()


@pytest.mark.parametrize("many_files", [1, 100])
def test_fingerprint_depends_only_on_data_files(
    spark, tmp_path, monkeypatch, many_files
):
    monkeypatch.setattr(files, "_MANY_FILES", many_files)
    fingerprints = []
    for name, text in [("a", "1"), ("_SUCCESS", "x"), ("a", "12"), ("b", "1")]:
        (tmp_path / name).write_text(text)
        fingerprints.append(files.Location(spark, tmp_path).fingerprint())
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_csv_non_finite_numbers_become_null_and_invalid_input_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("x,y\n1e3,1\nNaN,2\n-inf,three\n")
    path = f"{tmp_path}/t.csv"
    assert [row.x for row in read_csv(spark, path, "x double").collect()] == [
        1000.0,
        None,
        None,
    ]
    with pytest.raises(Exception, match="holds: three"):
        read_csv(spark, path, "y int").collect()
    with pytest.raises(UnusableDataError, match="lacks the columns z"):
        read_csv(spark, path, "z int")


def test_corridor_report_is_sorted_and_round_trips_exactly(spark, tmp_path):
    rows = [
        ("", " ", 5, 0.1 + 0.2, 1 / 3, 0.0),
        ('a,"b"', "AA", 6, None, None, 1.0),
        ("c", "AA", 7, 1e-9, 2e17, 0.5),
    ]
    reports.write_corridor_report(
        create_small_dataframe(spark, rows, reports.CORRIDOR_SCHEMA), f"{tmp_path}/r"
    )
    assert_same_rows(
        reports.read_corridor_report(spark, f"{tmp_path}/r").collect(),
        rows,
        tolerance=0,
    )
    part_files = sorted(tmp_path.glob("r/*.csv"))
    written_rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["total_orders"] for row in written_rows] == ["7", "5", "6"]


def test_margin_summary_is_single_json_object_or_empty(spark, tmp_path):
    summary_df = create_small_dataframe(
        spark, [(1.0, 2.0, 0.1, None, 4.0, None, None, None, 10)], reports.MARGIN_SCHEMA
    )
    reports.write_margin_summary(summary_df, f"{tmp_path}/one")
    (file,) = tmp_path.glob("one/*.json")
    assert list(json.loads(file.read_text())) == summary_df.columns
    (tmp_path / "indented.json").write_text(
        json.dumps(json.loads(file.read_text()), indent=4)
    )
    assert (
        reports.read_margin_summary(spark, f"{tmp_path}/indented.json").collect()
        == summary_df.collect()
    )
    reports.write_margin_summary(summary_df.limit(0), f"{tmp_path}/none")
    assert reports.read_margin_summary(spark, f"{tmp_path}/none").collect() == []


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/things")


def test_table_supports_replace_and_append(stored, pairs):
    with pytest.raises(MissingInputError, match="'things' is missing"):
        stored.read()
    stored.append(pairs((1, "gone")))
    stored.replace(pairs((1, "a")))
    stored.append(pairs((1, "a"), (2, "b")).select("v", "k"))
    assert_same_rows(stored.read().collect(), [(1, "a"), (1, "a"), (2, "b")])
    assert [Path(folder).name for folder in stored.superseded()] == ["v00000001"]


def test_interrupted_write_is_not_visible_to_readers(stored, pairs):
    def write_then_fail(path):
        pairs((1, "half done")).write.parquet(path)
        raise InterruptedError

    stored.replace(pairs((1, "a")))
    with pytest.raises(InterruptedError):
        stored.publish(write_then_fail)
    assert_same_rows(stored.read().collect(), [(1, "a")])
    stored.append(pairs((2, "b")))
    stored.upsert(pairs((3, "c")), ["k"])
    assert_same_rows(stored.read().collect(), [(1, "a"), (2, "b"), (3, "c")])


def test_batch_merging_and_compaction_preserve_upserts_and_deletes(
    stored, pairs, monkeypatch
):
    monkeypatch.setattr(stored_table, "BATCHES_PER_FOLD", 2)
    stored.replace(pairs((1, "a"), (2, "b"), (3, "c"), (5, "e")))
    stored.upsert(
        pairs((1, None), (4, "d")), ["k"], deleted=pairs((2, None), (3, None))
    )
    stored.append(pairs((3, "back")))
    stored.upsert(pairs((4, "newer")), ["k"], batch=7)
    expected = [(1, None), (3, "back"), (4, "newer"), (5, "e")]
    assert_same_rows(stored.read().collect(), expected)
    assert stored.compact().notes.keys() == {"schema", "batch"}
    assert_same_rows(stored.read().collect(), expected)


def test_repeated_upserts_have_bounded_write_amplification(stored, pairs):
    stored.replace(pairs())
    for batch in range(64):
        stored.upsert(pairs((batch, "new")), ["k"])
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(stored.folder.path).rglob("*.parquet")
        )
        <= 64 * 4
    )
    assert_same_rows(stored.read().collect(), [(batch, "new") for batch in range(64)])


def test_scratch_tables_use_checkpoint_dir_and_old_iterations_are_deleted(spark):
    state = scratch.IterationState("test")
    first_df = state.advance(spark.range(3))
    first_file, *_ = (
        Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()
    )
    assert str(first_file).startswith(
        scratch.get_application_folder(spark).removeprefix("file:")
    )
    assert state.advance(first_df.selectExpr("id + 1 AS id")).count() == 3
    assert not first_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///shared"

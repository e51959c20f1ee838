"""Test Parquet input, JSON Lines output, the commit log and the shared checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shardwright import CommitConflict, InvalidRequest, ShardwrightError, runtime
from shardwright.operators.documents import serialize_documents
from shardwright.sources.commits import CommitLog
from shardwright.sources.json_lines import write_records
from shardwright.sources.parquet import scan_parquet
from tests.comparison import rows


def test_scan_parquet_handles_schema_drift_across_paths(spark, parquet_file):
    first_path = parquet_file([(1, "x"), (2, None)], "n int, name string")
    second_path = parquet_file(
        [("extra", 3, "other case")], "added string, n bigint, NAME string"
    )
    df = scan_parquet(
        spark, [first_path, second_path], StructType.fromDDL("n bigint, name string")
    )
    assert rows(df, "_origin.delivery", "_origin.row_index", "n", "name") == [
        (0, 0, 1, "x"),
        (0, 1, 2, None),
        (1, 0, 3, None),
    ]


def test_partition_column_uses_declared_type(spark, parquet_file, tmp_path):
    (tmp_path / "branch=007").mkdir()
    parquet_file([(1,)], "n int", tmp_path / "branch=007" / "rows.parquet")
    df = scan_parquet(spark, [tmp_path], StructType.fromDDL("branch string, n int"))
    assert rows(df.drop("_origin")) == [("007", 1)]


def test_scan_parquet_fails_fast_on_invalid_input(spark, parquet_file, tmp_path):
    schema = StructType.fromDDL("n int")
    with pytest.raises(InvalidRequest, match="declared as int, but .* holds bigint"):
        scan_parquet(spark, [parquet_file([(1,)], "n bigint")], schema)
    with pytest.raises(InvalidRequest, match="cannot read"):
        scan_parquet(spark, [tmp_path / "absent"], schema)
    with pytest.raises(InvalidRequest, match="no input path"):
        scan_parquet(spark, [], schema)


def test_json_lines_preserve_nulls_and_special_characters(table, tmp_path):
    texts = {"1": 'a "quote"\\\r\nand \u2028 😀 \x00', "2": None, "3": ""}
    records = serialize_documents(
        table(texts.items(), "_id string, text string"), "notes", "note"
    )
    read_back = write_records(records, str(tmp_path / "out"))

    lines = [
        json.loads(line)
        for file in tmp_path.glob("out/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(lines, key=lambda line: line["_id"]) == [
        {"_index": "notes", "_type": "note", "_id": doc_id, "_source": {"text": text}}
        for doc_id, text in texts.items()
    ]
    assert {
        doc_id: json.loads(body)["text"]
        for doc_id, body in rows(read_back, "_id", "_source")
    } == texts


def test_commit_log_counts_commits_and_rejects_overwrites(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(10):
        assert log.count() == version
        log.add(version, {"writer": "first"})
    with pytest.raises(CommitConflict):
        log.add(9, {"writer": "second"})
    assert log.read(9) == {"writer": "first"}


def test_scratch_path_uses_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_file = checkpoint_dir / "someone-else"
    sibling_file.write_text("keep")
    with pytest.raises(ZeroDivisionError), runtime.scratch_path(spark) as scratch_dir:
        Path(scratch_dir, "half-written").write_text("")
        raise ZeroDivisionError
    assert Path(scratch_dir).parent == checkpoint_dir
    assert not Path(scratch_dir).exists() and sibling_file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ShardwrightError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_spark)

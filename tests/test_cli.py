"""Tests for the index CLI (build through export) and the built-in job runner."""

import json
from pathlib import Path

import pytest

from shardwright import cli
from shardwright.jobs import __main__ as job_runner
from shardwright.jobs.indices import INDEX_SETTINGS
from shardwright.sizing import inference
from tests import notes


@pytest.fixture
def run(repository, configure, capsys):
    """Provide a CLI runner for the repository that returns the exit code and parsed output (stderr on failure)."""
    configure("spark.sql.session.timeZone", "UTC")

    def run_cli(*args):
        exit_code = cli.main([*args, "--repository", repository.root])
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else json.loads(captured.out)

    return run_cli


@pytest.fixture
def build(parquet_file, tmp_path):
    (tmp_path / "mapping.json").write_text(json.dumps({"properties": notes.FIELDS}))
    (tmp_path / "settings.json").write_text(json.dumps(INDEX_SETTINGS))
    return f"""build {parquet_file(notes.NOTES, notes.SCHEMA)}
        --index-name notes --document-type note --snapshot-name first --shard-count 3
        --table-schema id=string,owner=string,size=string,note=string --field-map id=id,size=size,note=note
        --id-field id --partition-field owner
        --mapping {tmp_path}/mapping.json --settings {tmp_path}/settings.json""".split()


def test_build_publish_verify_export_and_optimize(run, build, tmp_path):
    exit_code, summary = run(*build)
    assert exit_code == 0
    assert [
        summary[metric] for metric in ("rows_read", "documents", "rejected", "replaced")
    ] == [7, 5, 1, 1]

    exit_code, stderr = run("verify", "--index-name", "notes")
    assert exit_code == cli.EXIT_FAILED and "not in the catalog" in stderr
    assert run("publish") == (0, {"published_generation": 0})
    assert run("verify", "--index-name", "notes") == (0, summary)

    assert run(
        "export", "--index-name", "notes", "--output", str(tmp_path / "lines")
    ) == (0, summary)
    assert (
        sum(
            len(file.read_bytes().splitlines())
            for file in tmp_path.glob("lines/part-*")
        )
        == 8
    )

    exit_code, optimized = run("optimize", "--index-name", "notes")
    assert (
        exit_code == 0
        and optimized["documents"] == 5
        and optimized["index_id"] != summary["index_id"]
    )

    exit_code, audit = run("audit", "--output", str(tmp_path / "audit"))
    restorable = {state: counts["restorable"] for state, counts in audit.items()}
    assert exit_code == 0 and restorable == {"current": 1, "pending": 1}


def test_build_accepts_large_inferred_mapping(spark, run, build, tmp_path):
    entries_sql = "array(named_struct('field', if(id = 0, 'size', concat('f', id)), 'content', '1.5')) AS entries"
    mapping_path = str(tmp_path / "proposal.json")
    inference.write_inferred_mapping(
        inference.infer_field_types(
            spark.range(2000).selectExpr(entries_sql), "entries"
        ),
        mapping_path,
    )
    exit_code, summary = run(*build, "--mapping", mapping_path)
    assert len(json.loads(Path(mapping_path).read_text())["properties"]) == 2000 and (
        exit_code,
        summary["rejected"],
    ) == (0, 1)


def test_invalid_options_write_nothing(run, build, repository):
    exit_code, stderr = run(*build, "--shard-count", "0")
    assert exit_code == cli.EXIT_INVALID and "at least one shard" in stderr
    with pytest.raises(SystemExit):
        run(*build, "--mapping", "no-such-file.json")
    assert not Path(repository.root).exists()


def test_job_runner_lists_and_runs_job_by_name(
    spark, data_dir, configure, tmp_path, capsys
):
    configure("spark.sql.session.timeZone", "UTC")
    with pytest.raises(SystemExit):
        job_runner.main(["--help"])
    assert "Cars as documents" in capsys.readouterr().out
    job_runner.main(["field_mapping", data_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "label",
        "label_exact",
        "power",
        "mpg",
    ]

"""Test that streaming output is unaffected by micro-batch boundaries or by replay after a failure."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwright import NotPublished, build_index
from shardwright.catalog.store import CatalogStore
from shardwright.index.writer import write_snapshot
from shardwright.streaming.base import parquet_stream_source
from shardwright.streaming.indexing import DocumentUpserts, TermDictionary
from shardwright.streaming.monitoring import IngestMonitor
from shardwright.streaming.publishing import ContinuousPublisher
from shardwright.streaming.tables import RollingTable
from tests import notes
from tests.catalogs import MALFORMED_BODY, MANIFESTS_SCHEMA, body
from tests.comparison import rows


@pytest.fixture
def feed(parquet_file, tmp_path, monkeypatch):
    """Return a function that runs a streaming job with one input file per micro-batch.

    The job fails after applying the second batch but before committing it to the checkpoint, so Spark
    replays that batch on restart.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batches(job, schema, *batches):
        source = parquet_stream_source(str(landing_dir), StructType.fromDDL(schema))
        original_apply = job.apply

        def apply_and_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise InterruptedError

        for batch_index, records in enumerate(batches):
            parquet_file(records, schema, landing_dir / f"{batch_index}.parquet")
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(job, "apply", apply_and_fail)
                    job.catch_up(source)
            job.catch_up(source)

    return run_batches


def test_upserts_keep_latest_version_with_out_of_order_input(
    spark, feed, repository, tmp_path
):
    job = DocumentUpserts(spark, str(tmp_path / "job"), notes.make_build_request())
    feed(job, notes.SCHEMA, notes.NOTES[3:], notes.NOTES[1:3], notes.NOTES[:1])
    documents = job.documents.read()
    assert rows(documents, "_version.sequence", "_rows") == [
        (2, 2),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
    ]
    assert rows(job.rejects.read(), "_version.sequence", "reason") == [
        (3, "not_a_number")
    ]
    snapshot = write_snapshot(documents, repository, notes.make_build_request().index)
    assert rows(snapshot.table("terms").filter("_shard = 1"), "term") == [
        ("new",),
        ("words",),
    ]


def test_redelivered_documents_are_indexed_once(spark, feed, tmp_path):
    first = (5, "x", "a", "1", "one two two")
    second = (3, "y", "a", "1", "Two")
    invalid = (1, "z", "a", "bad", "two three")
    null_text = (2, "w", "a", "1", None)
    request = notes.make_build_request(
        field_map={"id": "id", "size": "size", "note": "note", "received": "seq"}
    )
    job = TermDictionary(spark, str(tmp_path / "job"), request, "received")
    feed(
        job, notes.SCHEMA, [first, first], [second, first, invalid], [second, null_text]
    )
    terms = rows(job.terms.read(), "term", "doc_freq", "total_tf", "first_received")
    assert terms == [("one", 1, 1, 5), ("two", 2, 3, 3)]
    assert rows(job.postings.read(), "_id", "positions") == [
        ("x", [0]),
        ("x", [1, 2]),
        ("y", [0]),
    ]
    assert rows(job.rejects.read(), "_id", "raw_value") == [("z", "bad")]


def test_daily_counts_include_late_arriving_rows(spark, feed, tmp_path):
    fields = {
        "id_field": "id",
        "local_time_field": "seen",
        "received_field": "received",
    }
    job = IngestMonitor(spark, str(tmp_path / "job"), **fields)
    january_ts = datetime(2024, 1, 2, tzinfo=UTC)
    july_ts = datetime(2024, 7, 1, tzinfo=UTC)
    feed(
        job,
        "id string, seen string, received timestamp",
        [("a", "2024-01-01 01:00:00", january_ts), (None, None, july_ts)],
        [("", "2024-01-01 00:59:59", january_ts), (None, "noon", january_ts)],
        [("a", "2024-13-01 00:00:00", january_ts)],
    )
    assert rows(job.days.read()) == [
        (date(2024, 1, 2), 4, 1, 1, 1, 1),
        (date(2024, 7, 1), 1, 1, 0, 0, 0),
    ]
    assert (
        len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == job.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_inherits_session_config_without_modifying_it(
    spark, feed, configure, monkeypatch, tmp_path
):
    job = DocumentUpserts(spark, str(tmp_path / "job"), notes.make_build_request())
    captured = []
    job.state_partitions = 2
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    with monkeypatch.context() as patch:
        patch.setattr(spark.conf, "set", lambda *args: captured.append(args))
        patch.setattr(
            job,
            "apply",
            lambda batch, _: captured.append(
                batch.selectExpr("current_timezone()").first()[0]
            ),
        )
        feed(job, notes.SCHEMA, notes.NOTES)
    assert captured == ["Asia/Kathmandu"]


def test_publishes_manifests_once_and_quarantines_malformed_ones(spark, feed, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "catalogs"), founders=[1, 2])
    job = ContinuousPublisher(spark, str(tmp_path / "job"), store)
    feed(
        job,
        MANIFESTS_SCHEMA,
        [(9, 1, "a", body("a newest u9"))],
        [
            (3, 1, "a", body("a older u3")),
            (4, 2, "b", MALFORMED_BODY),
            (5, 2, "b", body("b only u5")),
        ],
        [
            (10, 1, "a", body("a no-snapshot")),
            (11, 77, "c", body("c unknown-repository u11")),
        ],
    )
    current = store.reopened().current()
    assert rows(current.indices, "repo_id", "generation", "index_id") == [
        (1, 1, "newest"),
        (2, 0, "only"),
    ]
    assert rows(current.snapshots, "snapshot_uuid") == [("u3",), ("u5",), ("u9",)]
    assert rows(job.quarantine.read(), "manifest_id", "raw_body") == [
        (4, MALFORMED_BODY)
    ]


def test_new_stream_reusing_batch_id_is_not_treated_as_replay(spark, table, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "catalogs"), founders=[1])
    for i, name in enumerate(["earlier", "later"]):
        job = ContinuousPublisher(spark, str(tmp_path / name), store)
        job.apply(
            job.transform(
                table([(i, 1, "", body(f"{name} id {name}"))], MANIFESTS_SCHEMA)
            ),
            batch_id=0,
        )
    assert rows(store.reopened().current().indices, "index_name") == [
        ("earlier",),
        ("later",),
    ]


def test_builds_are_published_as_they_are_staged(
    spark, repository, parquet_file, tmp_path
):
    publisher = ContinuousPublisher(spark, str(tmp_path / "job"), repository.catalog())
    query = publisher.start(repository.arriving_manifests())
    try:
        snapshot = build_index(
            notes.make_build_request(parquet_file(notes.NOTES, notes.SCHEMA)),
            repository,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert repository.restore("notes") == snapshot
    assert repository.publish() is None


def test_job_starts_after_get_or_create_reconfigures_session(
    spark, parquet_file, tmp_path
):
    (tmp_path / "landing").mkdir()
    parquet_file(notes.NOTES, notes.SCHEMA, tmp_path / "landing" / "0.parquet")
    job = DocumentUpserts(spark, str(tmp_path / "job"), notes.make_build_request())
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    SparkSession.builder.config(
        "spark.checkpoint.dir", f"{checkpoint_dir}/again"
    ).getOrCreate()
    try:
        job.catch_up(
            parquet_stream_source(
                str(tmp_path / "landing"), StructType.fromDDL(notes.SCHEMA)
            )
        )
    finally:
        SparkSession.builder.config(
            "spark.checkpoint.dir", checkpoint_dir
        ).getOrCreate()
    assert job.documents.read().count() == 5


def test_rolling_table_compacts_segments_and_supports_time_travel(
    spark, table, tmp_path
):
    totals = RollingTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    with pytest.raises(NotPublished):
        totals.read()
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        totals.add(batch_id, table([("a", 10**batch_id)], "key string, n bigint"))
    assert rows(totals.read()) == [("a", 111_111)]
    assert rows(totals.read(as_of=2)) == [("a", 111)]
    assert len({file.rsplit("/", 1)[0] for file in totals.read().inputFiles()}) == 2

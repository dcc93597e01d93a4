import pytest

from formshift.jobs import migration as J
from tests.compare import assert_same

CASES = [
    ("migrate_core_visits", J.migrate_core_visits, J.MIGRATE_CORE_VISITS_SQL),
    ("migrate_core_visits_stream", J.migrate_core_visits_stream, J.MIGRATE_CORE_VISITS_STREAM_SQL),
    ("visit_corrections", J.visit_corrections, J.VISIT_CORRECTIONS_SQL),
    ("latest_visit_submissions", J.latest_visit_submissions, J.LATEST_VISIT_SUBMISSIONS_SQL),
    ("upsert_migrated_visits", J.upsert_migrated_visits, J.UPSERT_MIGRATED_VISITS_SQL),
    ("upsert_migrated_visits_stream", J.upsert_migrated_visits_stream, J.UPSERT_MIGRATED_VISITS_STREAM_SQL),
    ("rule_coverage", J.rule_coverage, J.RULE_COVERAGE_SQL),
    ("dropped_source_columns", J.dropped_source_columns, J.DROPPED_SOURCE_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_migration_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_produced_columns_are_those_of_the_migrated_visits(spark, odd):
    columns = {r["column"]: r["position"] for r in J.migrate_visits_columns(spark, odd).collect()}
    assert [*J.KEEP, *sorted(columns, key=columns.get)] == J.migrate_visits(spark, odd).columns
    assert sorted(columns.values()) == list(range(1, len(columns) + 1))


def test_streamed_upsert_over_several_uploads_and_a_replay(spark, odd):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from formshift.operators.visits import VisitStore
    from formshift.plans.core import CORE_OUTPUT, migrate_core
    from formshift.sources import load_table
    from formshift.streaming import upsert_stream

    visits = load_table(spark, odd, "visit_forms")
    run = tempfile.mkdtemp(prefix="run-upsert-")
    uploads = os.path.join(run, "uploads")
    # Uploads arrive as separate files, newest load years first, so corrections
    # often come before the rows they replace.
    years = sorted((r[0] for r in visits.select(F.year("received_at")).distinct().collect()), reverse=True)
    for i, chunk in enumerate([years[k::3] for k in range(3)]):
        visits.where(F.year("received_at").isin(*chunk)).coalesce(1).write.parquet(os.path.join(uploads, f"part{i}"))
    store = VisitStore(spark, os.path.join(run, "store"))
    keep = ("record_id", "received_at")
    for checkpoint in ("first", "replay"):
        upsert_stream(spark, os.path.join(uploads, "*"), visits.schema, migrate_core, store, os.path.join(run, checkpoint),
                      files_per_trigger=1).awaitTermination()
        assert_same(store.read().select(*keep, *CORE_OUTPUT), odd, J.UPSERT_MIGRATED_VISITS_SQL)
    assert len(store.batches()) >= 6


def test_store_keeps_all_rows_when_reopened_and_writes_only_its_batches(spark):
    import datetime as dt
    import tempfile

    from formshift.operators.visits import VisitStore

    schema = "record_id long, received_at timestamp, v string"
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    path = tempfile.mkdtemp(prefix="run-store-")
    current = lambda: {r["record_id"]: r["v"] for r in VisitStore(spark, path).read().collect()}
    assert VisitStore(spark, path).read(spark.createDataFrame([], schema).schema).columns == ["record_id", "received_at", "v"]
    VisitStore(spark, path).merge(spark.createDataFrame([(i, t0, f"v{i}") for i in range(200)], schema))
    # One corrected record and one stale copy of another.
    small = spark.createDataFrame([(7, t1, "new"), (8, dt.datetime(2019, 1, 1), "old")], schema)
    for _ in range(2):
        name = VisitStore(spark, path).merge(small)
        assert spark.read.parquet(f"{path}/{name}").count() == 2
    rows = current()
    assert len(rows) == 200 and rows[7] == "new" and rows[8] == "v8"
    VisitStore(spark, path).compact()
    assert len(VisitStore(spark, path).batches()) == 1 and current() == rows


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path, parts):
    spark.read.parquet(f"{odd}/visit_forms.parquet").repartition(parts).write.parquet(str(tmp_path / "visit_forms.parquet"))
    for job, sql in ((J.migrate_core_visits_stream, J.MIGRATE_CORE_VISITS_STREAM_SQL),
                     (J.upsert_migrated_visits_stream, J.UPSERT_MIGRATED_VISITS_STREAM_SQL)):
        assert_same(job(spark, str(tmp_path)), odd, sql)


def test_stream_restart_from_checkpoint_neither_loses_nor_repeats_rows(spark, odd):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from formshift.plans.core import CORE_OUTPUT, core_rule_table
    from formshift.sources import load_table
    from formshift.streaming import migrate_stream

    visits = load_table(spark, odd, "visit_forms")
    run = tempfile.mkdtemp(prefix="run-stream-")
    uploads, sink, checkpoint = (os.path.join(run, n) for n in ("uploads", "table", "checkpoint"))
    parity = F.col("record_id") % 3
    keep = ("record_id", "received_at")

    def upload(i):
        visits.where(parity == i).coalesce(1).write.parquet(os.path.join(uploads, f"part{i}"))

    def run_stream():
        migrate_stream(spark, os.path.join(uploads, "*"), visits.schema, core_rule_table(spark), sink, checkpoint,
                       keep=keep, output=CORE_OUTPUT, files_per_trigger=1).awaitTermination()

    upload(0)
    upload(1)
    run_stream()
    first = spark.read.parquet(sink).count()
    upload(2)
    run_stream()
    run_stream()
    assert first < visits.count()
    assert_same(spark.read.parquet(sink).select(*keep, *CORE_OUTPUT), odd, J.MIGRATE_CORE_VISITS_SQL)


def test_latest_submission_limits_each_key_before_the_shuffle(spark, odd):
    from formshift.operators.visits import latest_submissions
    from formshift.sources import load_table

    plan = latest_submissions(load_table(spark, odd, "visit_forms"))._jdf.queryExecution().executedPlan().toString()
    # The plan prints top-down: what follows the exchange runs before it. A
    # partial limit there means a hot record id sends one row per task.
    exchange = plan.find("Exchange hashpartitioning(record_id")
    assert exchange != -1
    below = plan[exchange:]
    assert "WindowGroupLimit" in below and "Partial" in below

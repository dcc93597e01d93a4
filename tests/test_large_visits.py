"""Steps over wide visit records that must not grow with the table: what one task
reads, sorts and keeps."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formshift.jobs import migration
from formshift.operators.visits import VisitStore, latest_submissions, split_by_keys, submission_changes
from formshift.plans.sites import migrate_by_site


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checked_visits_are_set_apart_without_a_sort(spark, odd, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (seen.append(spark.conf.get(name)), write(self, *a, **b))[1])
    migration.validate_migrated_visits(spark, odd)
    assert seen == ["2"] and spark.conf.get(name) == before


def test_only_repeated_records_are_compared(spark):
    rows = spark.range(2000).select(F.col("id").alias("record_id"), F.lit(1).alias("received_at"))
    rows = rows.unionAll(spark.createDataFrame([(5, 2), (5, 2), (None, 1), (None, 3)], rows.schema.simpleString()[7:-1].replace(":", " ")))
    several, single = split_by_keys(rows, spark.createDataFrame([(5,), (None,)], "record_id long"))
    assert several.where("record_id = 5 OR record_id IS NULL").count() == 5
    assert several.count() < 20 and several.count() + single.count() == 2004
    latest = latest_submissions(rows)
    assert {tuple(r) for r in latest.where("record_id = 5 OR record_id IS NULL").collect()} == {(5, 2), (None, 3)}
    assert latest.count() == 2001 and "LeftSemi" in plan(latest)


def test_a_merge_computes_its_batch_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, None), (None, 1, "c"), (None, 3, "d"), (3, None, "e")]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "record_id long, received_at long, v string")
    store = VisitStore(spark, str(tmp_path / "store"))
    store.merge(batch)
    assert computed.value == len(rows) and not list((tmp_path / "store" / "_incoming").iterdir())
    assert {tuple(r) for r in store.read().collect()} == {(1, 2, "b"), (2, 1, None), (None, 3, "d"), (3, None, "e")}


def test_only_corrected_records_fetch_their_answers(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "a")], "record_id long, received_at long, NOTE string")
    changes = submission_changes(rows)
    assert [(r.record_id, r.old_text, r.new_text) for r in changes.collect()] == [(1, "a", "b")]
    assert "LeftSemi" in plan(changes)


def test_records_meet_their_site_rules_where_they_are(spark):
    records = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0)], "site string, SEX double")
    rules = spark.createDataFrame(
        [(s, 1, "direct", 1, "SEX", "birthsex", "Response LEVELS", 1, "1", code) for s, code in (("a", "x"), ("c", "y"))],
        "site string, workbook_id long, rule_class string, rule_pos int, source string, target string, kind string, entry_pos int,"
        " source_value string, target_value string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        migrated = migrate_by_site(records, rules)
        top = next(line for line in plan(migrated).splitlines() if "Join" in line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in top
    assert sorted(map(tuple, migrated.collect()), key=str) == [("a", "x"), ("a", None), ("b", None)]

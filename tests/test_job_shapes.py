"""Jobs whose whole output no SQL can state: their stated parts are checked
exactly, the rest by brute force or by properties."""

import datetime as dt

from pyspark.sql import functions as F

from formshift.jobs import dictionary as DJ
from formshift.jobs import migration as MJ
from formshift.jobs import records as RJ
from formshift.plans.audit import audit_drift
from formshift.plans.compare import compare_releases
from formshift.sources import load_table
from tests.compare import assert_same

# Columns of the exported records whose text is fully stated: strings verbatim
# (null as NA) and whole numbers as plain decimal text.
EXACT_TEXT = """
SELECT CAST(record_id AS VARCHAR) AS record_id, coalesce(source_file, 'NA') AS source_file,
       coalesce(ADC_SUB_ID, 'NA') AS adc_sub_id, coalesce(CAST(ADC_CNTR_ID AS VARCHAR), 'NA') AS adc_cntr_id,
       coalesce(PACKET, 'NA') AS packet, coalesce(A1_EX_INI, 'NA') AS a1_ex_ini,
       coalesce(A1_FORM_DT, 'NA') AS a1_form_dt, coalesce(B1_FORM_DT, 'NA') AS b1_form_dt,
       coalesce(D2_FORM_DT, 'NA') AS d2_form_dt, coalesce(CAST(VISITMO AS VARCHAR), 'NA') AS visitmo,
       coalesce(CAST(VISITYR AS VARCHAR), 'NA') AS visityr, coalesce(CAST(SEX AS VARCHAR), 'NA') AS sex,
       coalesce(HISPORX, 'NA') AS hisporx, coalesce(ZIP, 'NA') AS zip
FROM visit_forms
"""


def test_exported_records_keep_text_and_integers_exactly(spark, odd):
    df = RJ.write_records(spark, odd)
    cols = ["record_id", "source_file", "adc_sub_id", "adc_cntr_id", "packet", "a1_ex_ini", "a1_form_dt",
            "b1_form_dt", "d2_form_dt", "visitmo", "visityr", "sex", "hisporx", "zip"]
    assert_same(df.select(*cols), odd, EXACT_TEXT)


def test_select_ordered_follows_the_list(spark, odd):
    order = [r["name"] for r in load_table(spark, odd, "name_lists").where("list_name = 'output_order'")
             .orderBy("line_no").select(F.lower(F.regexp_replace("line", r"^\s+|\s+$", "")).alias("name")).collect()]
    have = {c.lower() for c in load_table(spark, odd, "visit_forms").columns}
    want, seen = ["record_id", "received_at"], {"record_id", "received_at"}
    for n in order:
        if n in have and n not in seen:
            want.append(n)
            seen.add(n)
    df = RJ.select_ordered(spark, odd)
    assert df.columns == want
    assert df.count() == load_table(spark, odd, "visit_forms").count()


def test_migration_keeps_rows_and_orders_columns(spark, odd):
    visits = load_table(spark, odd, "visit_forms")
    applied = MJ.apply_rules(spark, odd)
    assert applied.count() == visits.count()
    assert applied.columns[:2] == ["record_id", "received_at"]
    migrated = MJ.migrate_visits(spark, odd)
    assert migrated.count() == visits.count()
    order = MJ.output_order(spark, odd)
    positions = [order.index(c) for c in migrated.columns[2:]]
    assert positions == sorted(positions)
    assert set(migrated.columns[2:]) <= set(applied.columns[2:]) | set(order)
    # Every value is text and nothing is left null: null is written as NA.
    assert all(t == "string" for _, t in migrated.dtypes)
    assert migrated.where(F.greatest(*[F.col(c).isNull() for c in migrated.columns])).count() == 0


def test_report_tables_hold_every_section_row(spark, odd):
    run_date = dt.date(2024, 5, 1).isoformat()
    written = DJ.write_report(spark, odd, run_date).collect()
    rows = load_table(spark, odd, "dictionary_rows")
    comparison = compare_releases(rows)
    audit = audit_drift(load_table(spark, odd, "target_fields"), rows)
    want = {f"comparison_{k}": v.count() for k, v in comparison.items()}
    want.update({f"audit_{k}": v.count() for k, v in audit.items()})
    got = {}
    for r in written:
        assert r["run_date"] == run_date
        got[r["section"]] = got.get(r["section"], 0) + r["rows"]
    assert {k: v for k, v in want.items() if v} == got
    # Audit sections are split by form as well as by date.
    assert any(r["form"] is not None for r in written if r["section"].startswith("audit_"))


def test_migration_fill_rates_cover_every_centre_and_target(spark, odd):
    out = MJ.migration_fill_rates(spark, odd)
    visits = load_table(spark, odd, "visit_forms")
    centres = visits.select("ADC_CNTR_ID").distinct().count()
    targets = len(MJ.migrate_visits(spark, odd).columns) - 2
    assert out.count() == centres * targets
    rows = {r["adc_cntr_id"]: r["rows"] for r in out.select("adc_cntr_id", "rows").distinct().collect()}
    assert sum(rows.values()) == visits.count()
    assert out.where("filled > rows").count() == 0

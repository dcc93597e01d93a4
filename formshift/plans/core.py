"""The core visit migration: three fixed rules that every centre's data needs.

* ``PTID__A1`` is the participant id, read from the physical ``ADC_SUB_ID``
  column through the per-form header alias;
* ``BIRTHSEX`` recodes ``SEX`` (1 and 2 keep their codes);
* ``PDAGE`` is the age at Parkinson's onset, ``PDYR`` minus ``BIRTHYR``, written
  only where the ``PD`` gate is set (9999 means unknown and becomes 999).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshift.plans.migrate import apply_rules, prepare_records
from formshift.profile import Profile, study_profile

# The three rules as rule-table rows:
# (file, rule_class, rule_pos, source, target, entry_pos, pair_pos, kind,
#  source_value, target_value, reversible, note)
CORE_RULES = (
    ("core_rules.json", "direct", 1, "PTID__A1", "PTID__A1", 1, 1, "Conformity", "Any text.", "Any text", "Yes", "NA"),
    ("core_rules.json", "conditional", 1, "SEX", "BIRTHSEX", 1, 1, "Response LEVELS", "1", "1", "Yes", "NA"),
    ("core_rules.json", "conditional", 1, "SEX", "BIRTHSEX", 2, 1, "Response LEVELS", "2", "2", "Yes", "NA"),
    ("core_rules.json", "structured", 1, "PDYR", "PDAGE", 1, 1, "Structured mapping", "PDAGE + BIRTHYR", "PDYR – BIRTHYR", "Yes", "NA"),
)

CORE_OUTPUT = ("ptid__a1", "birthsex", "pdage")

_SCHEMA = (
    "file string, rule_class string, rule_pos bigint, source string, target string, entry_pos bigint, "
    "pair_pos bigint, kind string, source_value string, target_value string, reversible string, note string"
)


def core_rule_table(spark: SparkSession) -> DataFrame:
    """The core rules as a rule table."""
    return spark.createDataFrame(list(CORE_RULES), _SCHEMA)


def migrate_core(records: DataFrame, profile: Profile | None = None, keep=("record_id", "received_at")) -> DataFrame:
    """Apply the core rules: ``keep`` columns, then ptid__a1, birthsex, pdage."""
    profile = profile or study_profile()
    prepared = prepare_records(records, profile)
    out = apply_rules(prepared, core_rule_table(records.sparkSession), profile, keep=keep)
    return out.select(*keep, *CORE_OUTPUT)

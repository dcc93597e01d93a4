"""formshift: move wide, coded study records between form-set versions on Spark.

The package builds classified rule sets from mapping sheets, applies them to
records as one DataFrame projection, compares data-dictionary releases field by
field and audits mapping sheets against the current dictionary.

Layout:
  functions/  Column expressions (missing tokens, integer text, padding, choices)
  operators/  DataFrame -> DataFrame transforms (recodes, cleaning, comparison)
  sources/    readers and writers (CSV records, JSON rule documents, dictionaries,
              name lists, spreadsheet workbooks, reports)
  plans/      whole jobs: rule compilation and migration, rule building,
              dictionary comparison, drift audit
  streaming/  the migration as a Structured Streaming query
  jobs/       ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"

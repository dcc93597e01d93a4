"""Readers and writers: records, rule documents, dictionaries, name lists,
workbooks and reports."""

from formshift.sources.tables import load_table, line_positions
from formshift.sources.rules import (
    RULE_DOCUMENT_SCHEMA,
    export_rule_files,
    flatten_rule_documents,
    read_rules,
    read_rule_documents,
    write_rules,
)
from formshift.sources.dictionary import (
    DICTIONARY_COLUMNS,
    EXPORT_HEADERS,
    load_dictionary_exports,
    read_dictionary,
    write_dictionary_files,
)
from formshift.sources.name_lists import read_name_list, names_from_table
from formshift.sources.reports import write_report, write_report_table
from formshift.sources.workbooks import read_workbooks, sheet_rows

__all__ = [
    "DICTIONARY_COLUMNS",
    "EXPORT_HEADERS",
    "RULE_DOCUMENT_SCHEMA",
    "export_rule_files",
    "flatten_rule_documents",
    "line_positions",
    "load_dictionary_exports",
    "load_table",
    "names_from_table",
    "read_dictionary",
    "read_name_list",
    "read_rule_documents",
    "read_rules",
    "write_dictionary_files",
    "write_report",
    "write_report_table",
    "read_workbooks",
    "sheet_rows",
    "write_rules",
]

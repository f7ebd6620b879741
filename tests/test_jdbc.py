"""Statements the JDBC reader sends; no database is contacted."""

from __future__ import annotations

from types import SimpleNamespace

from lexitag.sources.jdbc import (
    ReadRanges,
    append_jdbc_rows,
    column_query,
    distinct_column_query,
    quote_identifier,
    read_jdbc_names,
    read_jdbc_names_in_parallel,
)


class Recorder:
    """Stands in for a reader, a writer and the rows; keeps the options it is given."""

    def __init__(self):
        self.sent = {}

    def option(self, key, value):
        self.sent[key] = value
        return self

    def options(self, **values):
        self.sent |= values
        return self

    def format(self, kind):
        return self.option("format", kind)

    def mode(self, mode):
        return self.option("mode", mode)

    def select(self, *names):
        return self.option("columns", names)

    def load(self):
        return self

    def save(self):
        self.sent["saved"] = True

    @property
    def write(self):
        return self


def test_distinct_load_is_pushed_down_and_quoted():
    assert distinct_column_query("Retail_Historical") == (
        'SELECT DISTINCT "strain" AS strain FROM "Retail_Historical"'
    )
    assert column_query("Master_Strain_List") == 'SELECT "strain" AS strain FROM "Master_Strain_List"'


def test_quotes_inside_names_are_doubled():
    assert quote_identifier('we"ird') == '"we""ird"'


def test_distinct_names_are_read_with_one_statement():
    reader = Recorder()
    read_jdbc_names(SimpleNamespace(read=reader), "jdbc:x", "Menu", {"user": "u"})
    assert reader.sent == {
        "format": "jdbc", "url": "jdbc:x", "user": "u", "query": 'SELECT DISTINCT "strain" AS strain FROM "Menu"'
    }


def test_large_tables_are_read_by_ranges():
    reader = Recorder()
    ranges = ReadRanges("listing_id", 1, 9000, 16)
    read_jdbc_names_in_parallel(SimpleNamespace(read=reader), "jdbc:x", "Menu", {"fetchsize": "10"}, ranges)
    assert reader.sent == {
        "format": "jdbc", "url": "jdbc:x", "fetchsize": "10", "columns": ("strain",),
        "dbtable": '(SELECT "listing_id" AS part_id, "strain" AS strain FROM "Menu") names',
        "partitionColumn": "part_id", "lowerBound": 1, "upperBound": 9000, "numPartitions": 16,
    }


def test_new_rows_are_appended():
    rows = Recorder()
    append_jdbc_rows(rows, "jdbc:x", "Matches", {"user": "u"})
    assert rows.sent == {
        "columns": ("strain", "master_strain"), "format": "jdbc", "user": "u", "url": "jdbc:x",
        "dbtable": '"Matches"', "mode": "append", "saved": True,
    }

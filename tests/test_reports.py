"""Tests that parse the generated HTML reports and compare them with the underlying tables."""

from datetime import date
from html.parser import HTMLParser

from accessgov.plans import publishing
from accessgov.plans.statements import load_statements
from tests.helpers import (
    DEFAULT_APP,
    DEFAULT_CONNECTION,
    bag,
    collect_as_dict,
    write_tables,
)

STATEMENTS = load_statements()


class ParsedPage(HTMLParser):
    """Parse an HTML file into its tags, links, table rows and labelled metrics."""

    def __init__(self, path):
        super().__init__()
        self.tags = set()
        self.links = []
        self.rows = []
        self.figures = {}
        self._text, self._cells, self._label = "", [], ""
        self.feed(path.read_bytes().decode())

    def handle_starttag(self, tag, attrs):
        self.tags.add(tag)
        if tag in ("td", "dt", "dd"):
            self._text = ""
        elif tag == "a":
            self.links.append(dict(attrs)["href"])

    def handle_data(self, data):
        self._text += data

    def handle_endtag(self, tag):
        if tag == "td":
            self._cells.append(self._text)
        elif tag == "tr" and self._cells:
            self.rows.append(tuple(self._cells))
            self._cells = []
        elif tag == "dt":
            self._label = self._text
        elif tag == "dd":
            self.figures[self._label] = self._text


def read_linked_page_rows(index_path):
    """Recursively collect the table rows of all pages linked from an index page, in link order."""
    page = ParsedPage(index_path)
    linked_paths = [
        index_path.parent / link for link in page.links if link.endswith(".htm")
    ]
    assert all(
        (index_path.parent / link).resolve().name == "index.html"
        for link in page.links[: -len(linked_paths) or None]
    )
    return (
        [row for path in linked_paths for row in read_linked_page_rows(path)]
        if linked_paths
        else page.rows
    )


def test_dashboard_has_only_index_pages_for_empty_input(spark, empty_dir, tmp_path):
    manifest_df = publishing.dashboard_report(
        spark, empty_dir, output_dir=str(tmp_path)
    )
    assert collect_as_dict(manifest_df, "file", "row_count") == {
        f"{folder}index.html": 0
        for folder in ("", "applications/", "departments/", "gaps/")
    }
    overview = ParsedPage(tmp_path / "dashboard" / "index.html")
    assert overview.links == [] and set(overview.figures.values()) == {"0"}


def test_critical_department_without_coverage_ranks_weakest(spark, tmp_path):
    apps = [
        DEFAULT_APP | {"app_id": f"A{n}", "data_sensitivity": "HIGH"}
        for n in range(1, 4)
    ]
    apps += [
        apps[0] | {"app_id": "new", "department": "Ventures"},
        DEFAULT_APP | {"app_id": "idle", "department": "Archive"},
    ]
    connections = [
        DEFAULT_CONNECTION,
        DEFAULT_CONNECTION | {"connection_status": "PENDING"},
    ]
    summary_df = publishing.executive_summary(
        spark, write_tables(tmp_path, app_inventory=apps, connection_log=connections)
    )
    weakest_df = (
        summary_df.filter("section LIKE '%weakest%'")
        .orderBy("item_no")
        .select("item", "value")
    )
    assert weakest_df.collect() == [
        ("Ventures", 0.0),
        ("Finance", 50.0),
        ("Archive", 0.0),
    ]


def test_executive_summary_handles_empty_input(spark, empty_dir, tmp_path):
    publishing.executive_summary(spark, empty_dir, date(2026, 4, 1), str(tmp_path))
    page = ParsedPage(tmp_path / "executive_summary" / "2026-04" / "index.html")
    assert set(page.figures.values()) == {"0", "0.0%", "none"}

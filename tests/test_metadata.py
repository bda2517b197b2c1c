"""Tests for the jobs that read or edit XML, using a DOM parser as the reference, and for the outboxes."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

import pytest
from tablesync.plans.checks import definition_field_drift
from tests.builders import FleetBuilder, read_table, rows_of, values
from tests.compare import select

REVISE_TIMESTAMP = "2024-11-11T07:00:00"
REVISE_DATE_PATH = ["dataIdInfo", "idCitation", "date", "reviseDate"]
EDIT_COLUMNS = [
    "created_levels",
    "old_value",
    "new_value",
    "element_count",
    "xml_after",
]


def parse(document: str | None) -> minidom.Element | None:
    try:
        return (
            None if document is None else minidom.parseString(document).documentElement
        )
    except ExpatError:
        return None


def find_child_elements(element: minidom.Element, name: str) -> list[minidom.Element]:
    return [
        node
        for node in element.childNodes
        if node.nodeName == name and node.namespaceURI is None
    ]


def normalize_element(element: minidom.Element) -> list:
    """Return the parts an edit must preserve: name, attributes, then alternating text and child elements."""
    attributes = {
        name: value
        for name, value in element.attributes.itemsNS()
        if name[0] != minidom.XMLNS_NAMESPACE
    }
    parts = [(element.namespaceURI, element.localName), attributes, ""]
    for node in element.childNodes:
        if node.nodeType == node.ELEMENT_NODE:
            parts += [normalize_element(node), ""]
        elif node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            parts[-1] += node.data
    return parts


def compute_expected_edit(document: str | None) -> dict:
    root = parse(document)
    if root is None:
        return {
            "outcome": "no_document" if document is None else "malformed",
            **dict.fromkeys(EDIT_COLUMNS),
        }
    edited_tree = node = normalize_element(root)
    created_levels = 0
    for name in REVISE_DATE_PATH:
        matches = [child for child in node[3::2] if child[0] == (None, name)]
        if not matches:
            matches = [[(None, name), {}, ""]]
            created_levels = created_levels + 1
            node += [matches[0], ""]
        node = matches[0]
    old_value, node[2] = node[2] or None, REVISE_TIMESTAMP
    return {
        "outcome": "stamped",
        "created_levels": created_levels,
        "old_value": old_value,
        "new_value": REVISE_TIMESTAMP,
        "element_count": 1 + len(root.getElementsByTagName("*")) + created_levels,
        "xml_after": edited_tree,
    }


def extract_actual_edit(row: dict) -> dict:
    assert row["xml_after"] is None or row["xml_after"].startswith("<?xml ")
    normalized_row = {
        **row,
        "xml_after": row["xml_after"] and normalize_element(parse(row["xml_after"])),
    }
    return {name: value for name, value in normalized_row.items() if name != "item_id"}


def read_metadata_documents(data_dir: str) -> dict[str, str | None]:
    return {
        item["item_id"]: item["metadata_xml"]
        for item in read_table(data_dir, "portal_items")
    }


def write_portal_dataset(directory, documents: list[str]) -> str:
    builder = FleetBuilder()
    for i, document in enumerate(documents):
        builder.portal_item(f"{i:02d}", metadata_xml=document)
    return builder.write(directory)


def compute_expected_date_finding(
    displayed_date: str | None, changed_at: datetime | None
) -> tuple:
    if changed_at is None:
        return displayed_date, None, "untracked", None
    expected = changed_at.astimezone(ZoneInfo("America/New_York")).replace(
        tzinfo=None, microsecond=0
    )
    try:
        parsed = datetime.strptime(displayed_date or "", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return displayed_date, expected.isoformat(), "unreadable", None
    lag = (expected - parsed).total_seconds()
    return (
        displayed_date,
        expected.isoformat(),
        "current" if lag == 0 else "behind" if lag > 0 else "ahead",
        lag,
    )


def test_definition_field_drift_matches_dom_reference(spark, any_fleet):
    definitions = select(
        any_fleet,
        """-- uses: registration_status
        SELECT table_owner, table_name, first(definition ORDER BY objectid)
        FROM registration_status JOIN geo_items ON lower(item_name) = 'hub.' || table_owner || '.' || table_name
        WHERE registration = 'registered' GROUP BY ALL""",
    )
    columns, expected = defaultdict(set), []
    for column in read_table(any_fleet, "column_catalog"):
        columns[column["table_schema"], column["table_name"]].add(
            column["column_name"].lower()
        )
    for owner, name, definition in definitions:
        elements = [parse(definition)]
        if elements[0] is None:
            expected.append((owner, name, "unreadable", ""))
            continue
        for tag in ("Fields", "Field", "Name"):
            elements = [
                child
                for element in elements
                for child in find_child_elements(element, tag)
            ]
        fields = {normalize_element(element)[2].lower() for element in elements} - {""}
        expected += [
            (owner, name, "definition_only", field)
            for field in fields - columns[owner, name]
        ]
        expected += [
            (owner, name, "table_only", column)
            for column in columns[owner, name] - fields
        ]
    result = definition_field_drift(spark, any_fleet)
    assert values(result, *result.columns) == sorted(expected)

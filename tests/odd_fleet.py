"""Generate a random fleet from low-cardinality values so nulls, ties, duplicates and case variants often co-occur.

All data is synthetic, including the intentionally malformed values and documents.
"""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

from tests.builders import FleetBuilder, utc

OWNERS = ["parks", "Parks", "viewer_parks", "water", "staff_records"]
NAMES = ["trees", "tree", "pools", "_tmp", "bus_stops", "mains", "meters", "wells"]
ROLES = [
    "parks",
    "water",
    "water_read",
    "viewer",
    "postgres",
    "PUBLIC",
    "departments",
    "db2_admin",
    "temp1",
    "temp2",
]

SETTINGS = {
    "share_privileges": [
        "enterprise",
        "enterprise",
        "'water , ago,water'",
        "' '",
        "',water'",
        "null",
    ],
    "override_viewer_account": ["water", "viewer_water", "viewer_viewer_parks", "''"],
    "oracle_account_name": ["OLD_PARKS", "false"],
    "migrated": ["no", "~", "true"],
    "upload_to_ago": ["yes", "true", "0"],
    "upload_to_carto": ["true", "[]"],
    "ago_access": ["public", "Public", "citywide"],
    "ago_alternate_upload_name": ["Open_Trees", "'bus stops'"],
    "rowcount_difference_threshold": ["-10", "0", "50", "300"],
    "execution_timeout": ["'120'", "0", "10"],
    "index_fields": [
        "'reading, ,edited_at,reading'",
        "shape,is_active,amount",
        "notes, Status",
        "opened_on",
    ],
    "schedule_interval": [
        "'@daily'",
        "'0 */12 * * 1-5'",
        "'0,30 0 * * 0,6'",
        "'0 0 1 * *'",
        "'0 24 * * *'",
    ],
    "track_history": ["true", "yes"],
    "force_viewer_registered": ["true", "false", "false"],
    "skip_optional_tasks": ["true", "false"],
    "dept_managed_etl": ["true", "false", "false"],
}

CONTENT_VALUES = {
    "address": [None, "", "1 Elm St", "1 elm st ", "Śćbi Ln"],
    "category": [None, "a", "ab"],
    "status": [None, "", "b"],
    "amount": [None, Decimal("0.00"), Decimal("-3.50"), Decimal("999999999999.99")],
    "reading": [None, 0.0, -0.0, float("nan"), float("inf"), 0.1],
    "is_active": [None, True, False],
    "opened_on": [None, date(1900, 1, 1), date(2024, 2, 29)],
    "edited_at": [
        None,
        *(
            utc("1969-12-31T23:00") + timedelta(minutes=m)
            for m in (0, 30, 60.01, 75, 89.9, 500)
        ),
    ],
    "attrs": [
        None,
        '{"a": 1, "b": 2}',
        '{"b":2,"a":1.0}',
        '{"a": true, "b": 2}',
        "{a: 1}",
    ],
    "keywords": [None, [], [None], [""], ["x", "y"], ["y", "x"], ["x,y"]],
    "notes": [None, "", "long " * 20],
    "shape": [None, b"", b"\x00", b"\xff\xfe"],
}
RECORD_IDS = [None, None, -(2**63), -17, -1, 2**63 - 1, *range(60), *range(4090, 4100)]

TIMES = [
    "2024-10-01T00:00",
    "2024-10-21T03:59:59",
    "2024-10-21T04:00",
    "2024-11-04T04:30",
    "2024-11-11T00:00",
]
RUN_IDS = [
    "manual__1",
    "manual__2",
    "scheduled__2024-10-14T00:00:00+00:00",
    "scheduled__2024-11-08T12:00:00+00:00",
    "scheduled__2024-11-10T00:00:00+00:00",
    "scheduled__2024-11-10T00:30:00+00:00",
    "scheduled__2024-11-11T00:00:00+00:00",
    "scheduled__2024-11-09T00:00:00",
]
VALID_FACTS = {
    "TABLE_DIFFERENT": ["true", "false", "false"],
    "XMIN": ["9", "10", "007"],
    "ROW_COUNT": ["10", "31", "49", "85", "100", "114", "115"],
}
INVALID_FACTS = [None, "", "0", "-1", "True", " 5", "5\n", "1" * 19, "٣"]

DEFINITIONS = [
    "<T><Name>n</Name><Fields><Field><Name>RECORD_ID</Name></Field><Field><Name>a&amp;b</Name></Field></Fields></T>",
    "<T><Name></Name><Fields><Field><Name/></Field></Fields></T>",
    "<T><Name>two\nlines</Name><Name>second\r</Name><Fie",
    "<T/>",
    None,
]
DOCUMENTS = [
    None,
    "<metadata/>",
    "<metadata><dataIdInfo>",
    *(
        f"<metadata><dataIdInfo><idCitation><date><reviseDate>{revise_date}</reviseDate></date></idCitation>"
        "</dataIdInfo></metadata>"
        for revise_date in (
            "2024-10-21T00:00:00",
            "2024-03-10T02:30:00",
            "2024-02-30T00:00:00",
            " 2024-10-21T00:00:00",
        )
    ),
]


def write_edge_case_fleet(data_dir: Path, seed: int) -> str:
    fleet, rng = FleetBuilder(), Random(seed)
    shared_batches = [
        [_random_row(rng) for _ in range(size)] for size in (1, 6, 10, 12, 45)
    ]
    for owner, table_name in product(OWNERS, NAMES):
        _add_configs(fleet, rng, owner, table_name)
        _add_rows(fleet, rng, owner, table_name, shared_batches)
        _add_registration(fleet, rng, owner, table_name)
        _add_runs(fleet, rng, owner, table_name)
        _add_external_entries(fleet, rng, owner, table_name)
    for schema, table_name in product(
        sorted({*OWNERS, *(f"viewer_{owner}" for owner in OWNERS)}), NAMES
    ):
        _add_database_table(fleet, rng, schema, table_name)
    for rows in fleet.tables.values():
        rng.shuffle(rows)
    return fleet.write(data_dir)


def _add_configs(fleet: FleetBuilder, rng: Random, owner: str, table_name: str) -> None:
    file_names = [
        f"{table_name}.yml",
        f"{table_name.upper()}.v2.yaml",
        f"{table_name}.yaml",
        f"{table_name}.YML",
        f"old/{table_name}.yml",
    ]
    for file_name in rng.sample(file_names, 2):
        lines = [
            f"{key}: {rng.choice(SETTINGS[key])}"
            for key in rng.sample(list(SETTINGS), 7)
        ]
        lines += [
            f"account_name: {owner}",
            "status: " + rng.choice(["enabled"] * 9 + ["disabled", "Enabled"]),
        ]
        lines += rng.choice(
            [["share_privileges: water"]] * 6
            + [[]] * 6
            + [["index_fields: [a]"], ["is_view: 1"]]
        )
        rng.shuffle(lines)
        fleet.add(
            "config_files", file_path=f"{owner}/{file_name}", body="\n".join(lines)
        )


def _random_row(rng: Random) -> dict:
    content = {
        column: rng.choice(choices) for column, choices in CONTENT_VALUES.items()
    }
    return {"record_id": rng.choice(RECORD_IDS), **content}


def _add_rows(
    fleet: FleetBuilder,
    rng: Random,
    owner: str,
    table_name: str,
    shared_batches: list[list[dict]],
) -> None:
    viewer_rows = [
        row
        for batch in rng.sample(shared_batches, rng.choice([0, 1, 1, 2]))
        for row in batch
    ]
    viewer_rows += [_random_row(rng) for _ in range(rng.choice([0, 0, 3, 14]))]
    source_rows = list(viewer_rows)
    for _ in range(rng.choice([0, 1, 4]) if viewer_rows else 0):
        column = rng.choice([*CONTENT_VALUES, "attrs", "attrs"])
        row_index = rng.randrange(len(viewer_rows))
        updated_row = {
            **source_rows[row_index],
            column: rng.choice(CONTENT_VALUES[column]),
        }
        source_rows[row_index] = rng.choice(
            [updated_row, updated_row, rng.choice(viewer_rows)]
        )
    source_rows = rng.choice(
        [source_rows] * 5
        + [source_rows * 2, source_rows[2:], [*source_rows, _random_row(rng)], []]
    )
    for target_table, rows in (
        ("source_rows", source_rows),
        ("viewer_rows", rng.choice([viewer_rows] * 9 + [[]])),
    ):
        object_ids = [None, *range(len(rows))]
        rows_with_ids = [
            {**row, "xmin": rng.randint(8, 11), "objectid": rng.choice(object_ids)}
            for row in rows
        ]
        fleet.rows(target_table, table_name, rows_with_ids, owner)


def _add_registration(
    fleet: FleetBuilder, rng: Random, owner: str, table_name: str
) -> None:
    n_registry_rows, n_item_rows = rng.choice(
        [(0, 0)] * 5 + [(1, 1), (2, 2), (2, 2), (1, 0), (0, 1)]
    )
    for _ in range(n_registry_rows):
        fleet.add(
            "geo_registry",
            registration_id=-len(fleet.tables["geo_registry"]),
            table_schema=owner,
            table_name=rng.choice([table_name, table_name, table_name.upper()]),
            rowid_column=rng.choice(["objectid", "OBJECTID", "fid", None]),
        )
    for _ in range(n_item_rows):
        item = {
            "item_name": f"Hub.{owner}.{table_name.upper()}",
            "definition": rng.choice(DEFINITIONS),
        }
        fleet.add("geo_items", objectid=-len(fleet.tables["geo_items"]), **item)


def _add_database_table(
    fleet: FleetBuilder, rng: Random, schema: str, table_name: str
) -> None:
    if rng.random() < 0.9:
        column_types = {
            "shape": rng.choice(["bytea", "bool"]),
            "objectid": rng.choice(["integer", "bigint"]),
        }
        extra_columns = rng.choice(
            [{}] * 20 + [{"Status": "text"}, {"record_id": "int8"}]
        )
        fleet.database_table(
            schema,
            table_name,
            **column_types,
            **extra_columns,
            flag="boolean" if table_name == "pools" else "text",
        )
    roles = [schema, *rng.sample(ROLES, 5)]
    privileges = ["SELECT"] * 5 + ["UPDATE"]
    grants = {
        (rng.choice(roles), rng.choice(roles), rng.choice(privileges))
        for _ in range(12)
    }
    for grantor, grantee, privilege in sorted(grants):
        grant_fields = {
            "table_schema": schema,
            "table_name": table_name,
            "is_grantable": rng.choice(["YES", "YES", "NO"]),
        }
        fleet.add(
            "table_grants",
            grantor=grantor,
            grantee=grantee,
            privilege_type=privilege,
            **grant_fields,
        )


def _add_runs(fleet: FleetBuilder, rng: Random, owner: str, table_name: str) -> None:
    for run_id in rng.sample(RUN_IDS, rng.randint(0, len(RUN_IDS))):
        for attempt in range(1, rng.choice([2, 2, 3])):
            fact_types = [fact_type for fact_type in VALID_FACTS if rng.random() < 0.95]
            facts = {
                fact_type: rng.choice(
                    VALID_FACTS[fact_type] if rng.random() < 0.95 else INVALID_FACTS
                )
                for fact_type in fact_types
            }
            timestamp = rng.choice(TIMES)
            for _ in range(rng.choice([1, 1, 2])):
                fleet.run(
                    table_name,
                    run_id,
                    timestamp,
                    owner,
                    attempt,
                    **facts,
                    OTHER_TABLE_DIFFERENT="true",
                )
    if rng.random() < 0.8:
        timestamps = [
            None,
            *map(utc, TIMES),
            utc("2024-11-11T12:00:00.5"),
            utc("2024-03-10T07:00"),
        ]
        fleet.add(
            "change_tracker",
            table_owner=owner,
            table_name=table_name,
            xmin_num=rng.choice([None, 9, 11, 11]),
            status=rng.choice([None, "finished"]),
            row_count=rng.choice([None, 6, 10, 12]),
            recorded=rng.choice(timestamps),
            data_last_updated=rng.choice(timestamps),
        )


def _add_external_entries(
    fleet: FleetBuilder, rng: Random, owner: str, table_name: str
) -> None:
    paths = [
        f"{owner}.{table_name}",
        f"HUB.viewer_{owner}.{table_name}",
        f" {owner}.{table_name}",
        f"{owner}_{table_name}x",
        None,
        "",
    ]
    timestamps = [
        "2024-10-21T00:00:00Z",
        "2024-10-21T00:00:00",
        "2024-13-01T00:00:00Z",
        "2023-01-01T00:00:00Z",
        None,
    ]
    record = {
        "source_path": rng.choice(paths),
        "data_last_updated": rng.choice(timestamps),
    }
    for _ in range(rng.choice([1, 1, 2])):
        fleet.add("catalog_records", catalog_id=f"c{rng.randrange(40)}", **record)
    fleet.portal_item(
        f"item{len(fleet.tables['portal_items'])}",
        title=rng.choice(
            [
                table_name.upper(),
                f"Copy of {table_name}",
                f"{table_name} {table_name}",
                "Bus Stops",
                "",
                None,
            ]
        ),
        service_name=rng.choice([table_name, "open_trees"] + [None] * 6),
        item_type=rng.choice(["Feature Service"] * 3 + ["CSV"]),
        item_access=rng.choice(["public", "org"]),
        created_at=utc(rng.choice(["2022-01-01", "2023-01-01"])),
        metadata_xml=rng.choice(DOCUMENTS),
    )

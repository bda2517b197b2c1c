"""Tests for loading, validating and parsing config files."""

from dataclasses import replace
from pathlib import Path

from tablesync.fleet import Fleet, Options
from tablesync.plans.configs import config_load, dataset_settings, job_definitions
from tests.builders import FleetBuilder, read_table, values
from tests.compare import assert_same_rows

ENABLED_CONFIG_YAML = "account_name: parks\nstatus: enabled\n"

# Synthetic config bodies, many intentionally malformed, mapped to their expected outcomes.
CONFIG_STATUS_CASES = {
    "{account_name: parks, status: enabled}": "enabled",
    "base: &base {account_name: parks}\n<<: *base\nstatus: >-\n  enabled": "enabled",
    "status: disabled\r\n"
    + ENABLED_CONFIG_YAML
    + "7: seven\nexecution_timeout: '007'": "enabled",
    ENABLED_CONFIG_YAML
    + "share_privileges: []\nrowcount_difference_threshold: 0.0": "enabled",
    ENABLED_CONFIG_YAML + "description: " + "long " * 2000: "enabled",
    ENABLED_CONFIG_YAML + "view_name: v": "view",
    "account_name: parks\nstatus: disabled\nis_view: true": "disabled",
    "account_name: parks\nstatus: [enabled]": "other_status",
    **dict.fromkeys(["", "# nothing", "{}", "[]", "no", "0", "''"], "empty"),
    **dict.fromkeys(
        [
            "words",
            "- a",
            "account_name: 5",
            "account_name: ''",
            ENABLED_CONFIG_YAML + "---\n" + ENABLED_CONFIG_YAML,
        ],
        "invalid",
    ),
    **{
        ENABLED_CONFIG_YAML + line: "invalid"
        for line in (
            "share_privileges: [a]",
            "rowcount_difference_threshold: true",
            "rowcount_difference_threshold: '10'",
            "execution_timeout: 1.5",
            'execution_timeout: "5\\n"',
            "since: 2024-13-45",
            "hook: !!python/name:os.getcwd",
            "flag: !!bool maybe",
            'odd: "\\ud800"\t',
            "nul: \x00",
            "deep: " + "[" * 50_000,
        )
    },
}


def test_invalid_configs_are_rejected_with_reason_without_failing_load(spark, tmp_path):
    fleet, expected_outcomes = FleetBuilder(), {}
    for i, (body, outcome) in enumerate(CONFIG_STATUS_CASES.items()):
        fleet.add("config_files", file_path=f"parks/t{i}.yml", body=body)
        expected_outcomes[f"parks/t{i}.yml"] = outcome
    data_dir = fleet.write(tmp_path / "in")
    options = Options(output_dir=str(tmp_path / "out"))

    assert (
        dict(values(config_load(spark, data_dir, options), "file_path", "outcome"))
        == expected_outcomes
    )
    reasons = dict(
        values(
            Fleet(spark, data_dir, options).table("rejected_configs").read(),
            "file_path",
            "reason",
        )
    )
    assert set(reasons) == {
        path
        for path, outcome in expected_outcomes.items()
        if outcome in ("empty", "invalid")
    }
    assert all(reasons.values())


def write_config_files(config_dir: Path, files: dict[str, bytes]) -> Options:
    for relative_path, body in files.items():
        (config_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (config_dir / relative_path).write_bytes(body)
    return Options(config_dir=str(config_dir))


def test_loads_config_dir_with_unusual_file_names(spark, tmp_path):
    paths = [
        "a/X.yml",
        "a/p.q.yaml",
        "a/_y.yml",
        "_b/[1] é.yml",
        "root.yml",
        "a/nested/n.yml",
        "a/z.YML",
    ]
    options = write_config_files(
        tmp_path,
        {
            **dict.fromkeys(paths, ENABLED_CONFIG_YAML.encode()),
            "a/latin.yml": b"note: \xe9",
        },
    )
    assert values(
        config_load(spark, "unused", options), "file_path", "outcome", "table_name"
    ) == [
        ("_b/[1] é.yml", "enabled", "[1] é"),
        ("a/X.yml", "enabled", "x"),
        ("a/_y.yml", "enabled", "_y"),
        ("a/latin.yml", "invalid", "latin"),
        ("a/nested/n.yml", "ignored", None),
        ("a/p.q.yaml", "enabled", "p"),
        ("a/z.YML", "ignored", None),
        ("root.yml", "ignored", None),
    ]


def test_config_dir_and_config_table_produce_same_work_list(
    spark, sample_fleet, tmp_path
):
    files = {
        row["file_path"]: row["body"].encode()
        for row in read_table(sample_fleet, "config_files")
    }
    dir_settings_df = dataset_settings(
        spark, sample_fleet, write_config_files(tmp_path, files)
    )
    assert_same_rows(
        dir_settings_df.toArrow(), dataset_settings(spark, sample_fleet).toArrow()
    )


def test_yaml_comment_does_not_affect_outcome(spark, tmp_path):
    fleet = FleetBuilder()
    lines = {"flow": "opts: {a:, b: 1}", "links": "links: [http://x/y?a=1]"}
    for name, line in lines.items():
        fleet.add(
            "config_files",
            file_path=f"parks/{name}.yml",
            body=ENABLED_CONFIG_YAML + line,
        )
        fleet.add(
            "config_files",
            file_path=f"parks/{name}_noted.yml",
            body=f"{ENABLED_CONFIG_YAML}{line}\n# {'long ' * 2000}",
        )
    outcomes = [
        outcome
        for _, outcome in values(
            config_load(spark, fleet.write(tmp_path)), "file_path", "outcome"
        )
    ]
    assert outcomes == ["enabled", "enabled", "invalid", "invalid"]


def test_cached_work_list_is_reused_until_config_changes(spark, tmp_path, options):
    config_path = tmp_path / "parks" / "trees.yml"
    config_path.parent.mkdir()
    config_path.write_text(ENABLED_CONFIG_YAML + "share_privileges: water")
    options = replace(options, config_dir=str(tmp_path))

    def get_shares_and_cache_hit() -> tuple[list, bool]:
        datasets_df = Fleet(spark, str(tmp_path), options).work_list()
        return values(datasets_df, "shares"), any(
            "/work_list/" in file for file in datasets_df.inputFiles()
        )

    dataset_settings(spark, str(tmp_path), options)
    assert get_shares_and_cache_hit() == ([("water",)], True)
    config_path.write_text(ENABLED_CONFIG_YAML + "share_privileges: roads")
    assert get_shares_and_cache_hit() == ([("roads",)], False)
    dataset_settings(spark, str(tmp_path), options)
    assert get_shares_and_cache_hit() == ([("roads",)], True)


def test_fractional_run_timeout_is_rounded_up(spark, tmp_path):
    fleet = FleetBuilder()
    cases = [(90.5, 91), ("0.5", 1), (60.0, 60), (float("inf"), None), ("soon", None)]
    for i, (timeout, _) in enumerate(cases):
        fleet.config(f"t{i}", dagrun_timeout=timeout)
    actual = values(
        job_definitions(spark, fleet.write(tmp_path)),
        "table_name",
        "run_timeout_seconds",
    )
    assert [seconds for _, seconds in actual] == [seconds for _, seconds in cases]

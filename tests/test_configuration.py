"""Edge-case tests for rule sets and schema registries. The payloads are synthetic."""

import json
from random import Random

import pytest

from tests.building import BASE_TIME
from tests.comparing import assert_matches_sql
from tests.odd_tables import RULES, generate_edge_case_tables, write_tables
from txnsieve.catalog import CATALOG


@pytest.mark.parametrize(
    "name", ["rule_table_validation", "rule_change_impact", "schema_conformance"]
)
def test_jobs_handle_empty_config_tables(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, {"txn_messages": generate_edge_case_tables()["txn_messages"]}
    )
    assert_matches_sql(CATALOG[name](spark, data_dir), name, data_dir)


def test_rule_change_impact_is_empty_without_current_rule_set(spark, tmp_path):
    other_rules = [rule for rule in RULES if "current" not in rule]
    data_dir = write_tables(
        tmp_path, {**generate_edge_case_tables(), "validation_rules": other_rules}
    )
    assert CATALOG["rule_change_impact"](spark, data_dir).isEmpty()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_schema_conformance_with_little_or_no_field_overlap(spark, tmp_path, seed):
    rng, field_names = Random(seed), "abcdefg"
    registry = [
        (version, name, rng.choice(("string", "number")), rng.random() < 0.5)
        for version in range(8)
        for name in rng.sample(field_names[:-1], rng.randint(1, 3))
    ]
    payloads = [
        {name: rng.choice(("x", 1, None)) for name in rng.sample(field_names, i % 4)}
        for i in range(400)
    ]
    messages = [
        (offset, 0, BASE_TIME, None, json.dumps(fields).encode())
        for offset, fields in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path, {"txn_messages": messages, "payload_schemas": registry}
    )
    assert_matches_sql(
        CATALOG["schema_conformance"](spark, data_dir), "schema_conformance", data_dir
    )

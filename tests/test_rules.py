"""Rule checks, with the expected problems written out; the rules are made up for the test."""

import tempfile

import pytest

from wordloom.plans import rules
from wordloom.plans.rules import current_output, refresh_rule_outputs, rule_problems


@pytest.mark.parametrize(
    "operator,argument,problems",
    [
        ("relations_by_verb", "/pledge/", []),
        ("relations_by_verb", "12", ["bad_verb"]),
        ("relations_by_verb", " ", ["bad_verb"]),
        ("relations_by_verb", None, ["bad_verb"]),
        ("guess", None, ["bad_operator"]),
        ("relations_by_pattern", "{}=verb >nsubj {}=subject", ["missing_name"]),
        ("match_token_pattern", "[word:/(open/]", ["bad_pattern"]),
    ],
)
def test_problems_of_a_rule(spark, operator, argument, problems):
    rule = {"operator": operator, "argument": argument, "entity_type": None, "grouped": None, "dictionary_path": None}
    assert rule_problems(spark, rule, {}) == problems


def test_a_new_version_replaces_earlier_output_even_with_no_rows(spark, monkeypatch):
    kind = "rule_id bigint, version int, match string"
    rows = {1: [(7, 1, "Ana")], 2: []}
    monkeypatch.setattr(rules, "run_rule", lambda spark, data_dir, rule: spark.createDataFrame(rows[rule["version"]], kind))
    root = tempfile.mkdtemp(prefix="wordloom-rules-")
    rule = {"rule_id": 7, "version": 1, "target": "people", "enabled": True, "problems": []}
    assert refresh_rule_outputs(spark, "", root, [rule]) == [(7, 1, "people", True)]
    assert refresh_rule_outputs(spark, "", root, [rule]) == [(7, 1, "people", False)]
    assert current_output(spark, root, "people").count() == 1
    assert refresh_rule_outputs(spark, "", root, [rule | {"version": 2}]) == [(7, 2, "people", True)]
    assert current_output(spark, root, "people").count() == 0

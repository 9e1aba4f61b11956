"""Test document validation, parsing and flattening. All documents, including the malformed ones, are synthetic."""

import json
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from scorebook import plain_sql, schemas
from scorebook.operators.documents import (
    census,
    files,
    flatten,
    loading,
    parsing,
    profiling,
    queries,
)
from scorebook.operators.documents.rules import CleaningRules, with_city
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Tables
from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    count_rows_by_value,
    document,
    make_df,
    get_executed_plan,
    make_raw_matches,
)
from tests.worked_example import FINAL_MATCH

KINGS, CAPITALS = "Punjab Kings", "Delhi Capitals"


def reference_json_status(text: str) -> str:
    def reject_constant(name):
        raise ValueError(name)

    try:
        return (
            "good"
            if isinstance(json.loads(text, parse_constant=reject_constant), dict)
            else "not_object"
        )
    except ValueError:
        return "bad_json"


def generate_mutated_documents(count: int) -> list[str]:
    rng = random.Random(5)
    seeds = [
        '{"info":{"teams":["A\\n","\\u00e9"]},"x":[-1.5e3,true,null,{}]}',
        "{}",
        "[{}]",
        '"text"',
        "10",
        "null",
    ]
    tokens = [
        *"{}[]\",:'\\ \t\r\n\f\0 ﻿0-+.e/",
        "NaN",
        "Infinity",
        "{}",
        "]}",
        ",{}",
        "/**/",
        "",
    ]
    texts = list(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def test_json_validation_matches_strict_python_parser(spark):
    texts = generate_mutated_documents(4000)
    files_df = make_df(
        spark,
        [(f"{i}.json", 1, None, text) for i, text in enumerate(texts)],
        schemas.MATCH_FILES_SCHEMA,
    )
    validated_df = files.validate_files(files_df)
    assert count_rows_by_value(validated_df.select("doc", "status")) == Counter(
        (text, reference_json_status(text)) for text in texts
    )
    bad_json_flags_df = parsing.parse_documents(validated_df).select(
        "doc", col("reason").eqNullSafe("bad_json")
    )
    assert count_rows_by_value(bad_json_flags_df) == Counter(
        (text, reference_json_status(text) != "good") for text in texts
    )


def test_match_id_is_derived_from_file_name(spark):
    expected = [
        ("007.json", 7, "good"),
        ("9" * 18 + ".json", 10**18 - 1, "good"),
        *[
            (name, None, "bad_name")
            for name in (
                "1" * 19 + ".json",
                "-7.json",
                " 7.json",
                "٧.json",
                ".json",
                "7\n.json",
            )
        ],
        *[(name, None, "ignored") for name in ("7.JSON", "7.json.tmp", "7.json\n")],
    ]
    files_df = make_df(
        spark,
        [(name, 1, None, '{"match_id": 9}') for name, *_ in expected],
        schemas.MATCH_FILES_SCHEMA,
    )
    assert_rows_equal(
        files.validate_files(files_df).select("file_name", "match_id", "status"),
        *expected,
    )


def test_documents_are_rejected_with_first_applicable_reason(spark):
    cases = [
        ({}, None),
        (
            {"info": None, "innings": [None, {"overs": [None, {"deliveries": None}]}]},
            None,
        ),
        (
            {
                "info": {"dates": ["", "x"], "season": [1], "venue": {"a": 1}},
                "unreadable": 1,
                "__seal": 1,
            },
            None,
        ),
        ({"info": {"dates": ["2024-02-29"]}}, None),
        ({"info": {"dates": ["2023-02-29"]}}, "bad_date"),
        ({"info": {"dates": ["0000-01-01"]}}, "bad_date"),
        ({"info": {"dates": ["2023-01-01\n"]}}, "bad_date"),
        ({"info": {"dates": [20230101]}}, "bad_date"),
        ({"info": {"dates": ["never"], "teams": "A v B"}}, "bad_type"),
        ({"info": {"outcome": {"by": {"runs": 3.0}}}}, "bad_type"),
        ({"info": {"outcome": {"by": {"runs": "3"}}}}, "bad_type"),
        ({"innings": [{"overs": [{"over": 2**31}]}]}, "bad_type"),
        (
            {
                "innings": [
                    {"overs": [{"deliveries": [{"wickets": [{"fielders": ["Y"]}]}]}]}
                ]
            },
            "bad_type",
        ),
        ('{"info": 5} trailing', "bad_json"),
        ("[]", "bad_json"),
        ("null", "bad_json"),
    ]
    parsed_df = parsing.parse_documents(
        make_raw_matches(
            spark, {match_id: doc for match_id, (doc, _) in enumerate(cases)}
        )
    )
    assert_rows_equal(
        parsed_df.select("match_id", "reason"),
        *[(match_id, reason) for match_id, (_, reason) in enumerate(cases)],
    )


def test_build_matches_applies_default_cleaning_rules(spark):
    matches_df = flatten.build_matches(
        parsing.scan_raw(make_raw_matches(spark, {101: FINAL_MATCH, 102: {}})),
        CleaningRules.defaults(spark),
    )
    team_fields = (KINGS, CAPITALS, CAPITALS, "field", KINGS)
    assert_rows_equal(
        matches_df,
        (
            101,
            "2008",
            date(2008, 4, 20),
            *team_fields,
            "runs",
            3,
            "A",
            "Feroz Shah Kotla",
            "Delhi",
            None,
            "Final",
        ),
        (102, *[None] * 7, "no result", *[None] * 6),
    )


def test_city_is_inferred_only_from_non_empty_venue(spark):
    locations = [
        (None, "Oval"),
        ("", "wankhede"),
        (None, "Chepauk, by Wankhede"),
        ("Ely", "Wankhede"),
        ("", ""),
        (None, None),
    ]
    raw_df = make_raw_matches(
        spark,
        {
            match_id: document(city=city, venue=venue)
            for match_id, (city, venue) in enumerate(locations)
        },
    )
    matches_df = flatten.build_matches(
        parsing.scan_raw(raw_df), CleaningRules.defaults(spark)
    )
    assert_rows_equal(
        matches_df.select("match_id", "city"),
        *enumerate(["Unknown", "Unknown", "Mumbai", "Ely", "", None]),
    )


def test_deliveries_are_flattened_and_numbered_in_playing_order(spark):
    rules = CleaningRules.defaults(spark)
    parsed_df = materialize(
        loading.parse_for_load(make_raw_matches(spark, {101: FINAL_MATCH}), rules)
    )
    validated_df = loading.validate_documents(parsed_df, rules, enforce_limits=True)
    deliveries_df = loading.build_delivery_rows(
        parsed_df, loading.compute_delivery_offsets(validated_df, last_used_id=10)
    )
    first_innings = (101, 1, KINGS, CAPITALS, 0)
    second_innings = (101, 2, CAPITALS, KINGS, 15)
    no_wicket = (0, None, None, None)
    assert deliveries_df.dtypes == make_df(spark, [], schemas.DELIVERIES_SCHEMA).dtypes
    assert_rows_equal(
        deliveries_df,
        (11, *first_innings, 1, "A", "X", "B", 4, 0, 4, *no_wicket, None),
        (12, *first_innings, 2, "A", "X", "B", 0, 1, 1, *no_wicket, "wides"),
        (13, *first_innings, 3, "A", "X", "B", 0, 2, 2, *no_wicket, "noballs"),
        (14, *first_innings, 4, "B", "X", "A", 0, 2, 2, *no_wicket, "legbyes"),
        (15, *first_innings, 5, "A", "X", "B", 0, 0, 0, 1, "caught", "A", "", None),
        (
            16,
            *first_innings,
            6,
            "C",
            "X",
            "B",
            0,
            0,
            0,
            1,
            "run out",
            "B",
            "Y, Z",
            None,
        ),
        (17, *second_innings, 1, "Y", "A", "Z", 6, 0, 6, *no_wicket, None),
        (
            18,
            *second_innings,
            2,
            "Y",
            "A",
            "Z",
            0,
            0,
            0,
            1,
            "retired out",
            "Y",
            None,
            None,
        ),
    )


def test_parsed_matches_are_stored_in_row_groups_small_enough_to_decode(spark):
    raw_df = make_raw_matches(
        spark, {match_id: document(1) for match_id in range(600)}
    ).coalesce(1)
    (path,) = materialize(
        loading.parse_for_load(raw_df, CleaningRules.defaults(spark))
    ).inputFiles()
    assert pq.read_metadata(path).num_row_groups == 3


@pytest.mark.parametrize("name", ["build_matches", "build_deliveries"])
def test_flattening_parses_once_without_shuffle(spark, small_dir, settings, name):
    settings({"spark.sql.files.openCostInBytes": 1})
    plan = get_executed_plan(getattr(queries, name)(spark, small_dir))
    assert plan.count("ReadSchema: struct<match_id:bigint,doc:string>") == 1
    assert plan.count("from_json(StructField(items") == 1
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["build_matches", "build_deliveries"])
def test_flattening_matches_sql_when_aliases_are_too_large_to_broadcast(
    spark, odd_dir, as_if_large, name
):
    result_df = getattr(queries, name)(spark, odd_dir)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("from_json(StructField(items") == 1
    assert_equals_sql(result_df, odd_dir, plain_sql.statement(name))


def test_duplicate_extras_key_counts_once_with_last_value(spark):
    text = '{"innings":[{"overs":[{"deliveries":[{"extras":{"byes":1,"wides":null,"byes":"4"}}]}]}]}'
    breakdown_df = profiling.extras_breakdown(
        parsing.scan_raw(make_raw_matches(spark, {1: text}))
    )
    assert_rows_equal(breakdown_df, (None, "byes", 1, 4, 0), (None, "wides", 1, 0, 1))


def test_document_key_census_counts_nested_key_paths(spark):
    documents = {
        1: '{"a": 1, "a": [[true, null]], "\\u00e9": 1e400, "info": {"players": {"P": [], "Q": ["x"]}}}',
        2: '{"x.y": 1, "x": {"y": 2}, "": {"": "blank"}}',
        3: "[1]",
        4: '{"a": NaN}',
    }
    assert_rows_equal(
        census.document_key_census(make_raw_matches(spark, documents)),
        *[(path, "array", 1, 1) for path in ("a", "a[]")],
        *[(path, "object", 1, 1) for path in ("info", "info.players", "x", "")],
        *[(path, "string", 1, 1) for path in ("info.players.*[]", ".")],
        ("a[][]", "boolean", 1, 1),
        ("a[][]", "null", 1, 1),
        ("é", "number", 1, 1),
        ("info.players.*", "array", 2, 1),
        ("x.y", "number", 2, 1),
    )


def test_unused_aliases_do_not_cause_document_shuffle(spark, odd_dir, settings):
    tables = Tables(spark, odd_dir)
    unused_aliases_df = spark.range(5000).selectExpr(
        "sha2(string(id), 256)", "'unused'"
    )
    aliases_df = materialize(tables.team_aliases.union(unused_aliases_df))
    settings({"spark.sql.autoBroadcastJoinThreshold": 20_000})
    result_df = flatten.build_deliveries(tables.read(schemas.RAW_TABLE), aliases_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    assert_equals_sql(result_df, odd_dir, plain_sql.statement("build_deliveries"))


def test_count_key_paths_handles_nesting_beyond_default_parser_limit():
    depth = 12_000
    unclosed_json = '{"":' * depth + "1"
    path_counts = census._count_key_paths(unclosed_json + "}" * depth)
    assert len(path_counts) == depth and path_counts["." * (depth - 1), "number"] == 1
    assert not census._count_key_paths(unclosed_json)


def test_with_city_uses_lowest_matching_rule_no_in_large_rule_set(spark):
    rules_df = spark.range(5000).selectExpr(
        "-id AS rule_no", "'Ground ' || id AS venue_text", "'Town ' || id AS city"
    )
    venues = ["Ground 4999", "Ground 0", "Old Ground 50000", "Oval"]
    raw_df = make_raw_matches(
        spark,
        {match_id: document(venue=venue) for match_id, venue in enumerate(venues)},
    )
    cities_df = with_city(parsing.scan_raw(raw_df), rules_df).select("match_id", "city")
    assert_rows_equal(
        cities_df, *enumerate(["Town 4999", "Town 0", "Town 500", "Unknown"])
    )


def test_json_exceeding_spark_parser_limits_is_rejected_with_reason(spark):
    def wrap_in_unused_field(value: str) -> str:
        return f'{{"unused": {value}}}'

    documents = {
        1: wrap_in_unused_field("[" * 900 + "]" * 900),
        2: wrap_in_unused_field("[" * 1100 + "]" * 1100),
        3: wrap_in_unused_field("9" * 900),
        4: wrap_in_unused_field("9" * 1100),
        5: '{"info": 5, "info": {}}',
    }
    assert_rows_equal(
        parsing.reject_bad_documents(make_raw_matches(spark, documents)),
        (2, "bad_json"),
        (4, "bad_json"),
        (5, "bad_type"),
    )


def test_string_fields_reformat_floats_and_preserve_integers(spark):
    cases = {"2011": "2011", "9" * 30: "9" * 30}
    cases |= {"2011.10": "2011.1", "12345678.5": "1.23456785E7", "1e400": '"Infinity"'}
    raw_df = make_raw_matches(
        spark,
        {
            match_id: f'{{"info": {{"season": {text}}}}}'
            for match_id, text in enumerate(cases)
        },
    )
    assert_rows_equal(
        parsing.scan_raw(raw_df).select("match_id", "info.season"),
        *enumerate(cases.values()),
    )

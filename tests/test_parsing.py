"""Tests for reading, validating and applying the schema to landed files. All malformed inputs are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F

from scorebook.adhoc.files import landed_roots
from scorebook.functions import variants
from scorebook.plans.parsing import (
    scan_documents,
    split_documents,
    apply_document_schema,
)
from scorebook.plans.raw import load_files
from scorebook.quality.landed import summarize_documents
from scorebook.schemas.inputs import MATCH_FILES, MATCH_RAW
from scorebook.schemas.layers import RAW_MATCHES, REJECTED_DOCUMENTS
from scorebook.sources.landing import read_landing
from tests.support import plain_json
from tests.support.frames import make_arrow_table, to_multiset, make_df
from tests.support.matches import (
    UPLOAD_TS,
    make_file_records,
    write_landing_files,
    match,
)

VALID_DOCUMENT = '{"meta": {}, "info": {}, "innings": []}'


def make_files_df(spark, contents):
    return make_df(spark, MATCH_FILES, make_file_records(contents))


def test_rejects_files_that_are_not_entirely_valid_json(spark):
    texts = [
        VALID_DOCUMENT + suffix for suffix in (" x", "]", VALID_DOCUMENT, ",1", ",1]")
    ]
    texts += [
        "[" + VALID_DOCUMENT,
        f"[{VALID_DOCUMENT},]",
        "\ufeff" + VALID_DOCUMENT,
        "NaN",
        "'a'",
        "\f",
        '"open',
        "1,2",
    ]
    texts += [
        '{"meta": {}, "meta": {}, "info": {}, "innings": []}',
        f'[{VALID_DOCUMENT}, {{"deep": {{"a": 1, "\\u0061": 2}}}}]',
    ]
    parsed_df = split_documents(make_files_df(spark, {text: text for text in texts}))
    expected = [(0, "invalid_json", text) for text in texts]
    assert to_multiset(
        parsed_df.select("file_row", "reason", "rejected_text")
    ) == to_multiset(expected)


def make_document_with_field(value, key="extra"):
    return f'{{"meta": {{"revision": 7}}, "info": {{"{key}": {value}}}, "innings": []}}'


def test_loads_valid_documents_exceeding_spark_parser_limits(spark, warehouse):
    edge_cases = {
        "key": make_document_with_field(1, key="k" * 60_000),
        "deep": make_document_with_field("[" * 1100 + "]" * 1100),
        "deeper": make_document_with_field('{"a]": [' * 30_000 + "1" + "]}" * 30_000),
        "integer": make_document_with_field("9" * 1100),
        "fraction": make_document_with_field("-0." + "3" * 1100 + "e5"),
    }
    files_df = make_files_df(
        spark,
        {name: f"[{text} , 5,{VALID_DOCUMENT}]" for name, text in edge_cases.items()},
    )
    assert load_files(files_df, warehouse) == 10
    raw_df = warehouse.read(RAW_MATCHES)
    actual_df = apply_document_schema(raw_df).select(
        "stg_file_name", "stg_file_row_number", "meta.revision"
    )
    assert to_multiset(actual_df) == to_multiset(
        (name, *row) for name in edge_cases for row in [(1, 7), (3, None)]
    )
    assert to_multiset(
        warehouse.read(REJECTED_DOCUMENTS).select("reason", "rejected_text")
    ) == to_multiset([("not_object", "5")] * 5)
    info_by_file = dict(
        raw_df.filter("stg_file_row_number = 1")
        .selectExpr("stg_file_name", "to_json(info)")
        .collect()
    )
    assert (
        json.loads(info_by_file["key"]) == {"k" * 60_000: 1}
        and info_by_file["deep"].count("[") == 1100
    )


def test_rejects_malformed_json_exceeding_spark_parser_limits(spark):
    fragments = ["1 2", '{"a": 1, "a": 2}', "}", "[", "NaN", '"open']
    texts = [
        make_document_with_field("[" * 1100 + fragment + "]" * 1100)
        for fragment in fragments
    ] + [make_document_with_field("0" + "1" * 1100)]
    parsed_df = split_documents(make_files_df(spark, {text: text for text in texts}))
    assert to_multiset(parsed_df.select("reason")) == to_multiset(
        [("invalid_json",)] * len(texts)
    )


def test_size_limit_applies_per_document_not_per_file(spark):
    document = F.concat(
        F.lit(VALID_DOCUMENT[:-1] + ', "filler": "'),
        F.expr(f"repeat('x', {2**20} + int(id))"),
        F.lit('"}'),
    )
    large_array = F.concat(
        F.lit("["), F.repeat(F.concat(document, F.lit(",")), 139), document, F.lit("]")
    )
    text = F.when(F.col("id") == 0, large_array).otherwise(
        F.concat(F.lit("["), large_array, F.lit(f", {VALID_DOCUMENT}]"))
    )
    parsed_df = split_documents(
        spark.range(2, numPartitions=2).select("id", text.alias("file_text"))
    )
    assert to_multiset(parsed_df.groupBy("id", "reason").count()) == to_multiset(
        [(0, None, 140), (1, "too_large", 1), (1, None, 1)]
    )


def test_default_and_fallback_parsers_agree_on_ordinary_files(awkward, monkeypatch):
    def parse_files():
        parsed_df = split_documents(awkward.files(), "variant", keep_digits=True)
        return to_multiset(parsed_df.withColumn("document", F.to_json("document")))

    expected = parse_files()
    monkeypatch.setattr("scorebook.plans.parsing.LONG_DIGITS", "")
    assert parse_files() == expected


def test_quarantines_only_invalid_array_elements(spark, warehouse):
    json_array = f' [null, {VALID_DOCUMENT}, {{"Meta": {{}}}}, {{"meta": {{}}, "info": null}}, {{"meta": {{}}, "info": ""}}]\n'
    assert (
        load_files(
            make_files_df(spark, {"bundle": json_array, "none": "[]", "blank": "\r\n"}),
            warehouse,
        )
        == 1
    )
    assert to_multiset(
        warehouse.read(RAW_MATCHES).select("stg_file_row_number")
    ) == to_multiset([(2,)])
    assert to_multiset(
        warehouse.read(REJECTED_DOCUMENTS).select(
            "stg_file_row_number", "reason", "rejected_text"
        )
    ) == to_multiset(
        [
            (0, "empty_file", "\r\n"),
            (1, "not_object", "null"),
            (3, "bad_meta", '{"Meta":{}}'),
            (4, "bad_info", '{"info":null,"meta":{}}'),
            (5, "bad_innings", '{"info":"","meta":{}}'),
        ]
    )


def test_values_are_cast_strictly(spark):
    expected_by_literal = {
        "20": ("20", None, 20),
        "-3": ("-3", None, -3),
        '"007"': ("007", None, 7),
        '"-3"': ("-3", None, None),
        '" 3"': (" 3", None, None),
        '"3\\n"': ("3\n", None, None),
        "20.0": (None, None, None),
        "2e1": (None, None, None),
        "true": (None, None, None),
        "[1]": (None, None, None),
        '"I\\n"': (None, None, None),
        '"NULL"': ("NULL", None, None),
        str(2**63 - 1): (str(2**63 - 1), None, 2**63 - 1),
        str(2**63): (str(2**63), None, None),
        "9" * 38: ("9" * 38, None, None),
        "-" + "12" * 20: ("-" + "12" * 20, None, None),
        "1." + "5" * 40: (None, None, None),
        "7" * 5000: ("7" * 5000, None, None),
        '"2024-02-29"': ("2024-02-29", date(2024, 2, 29), None),
        '"2023-02-29"': ("2023-02-29", None, None),
        '"2024-02-29 "': ("2024-02-29 ", None, None),
    }
    template = '{"meta": {"data_version": @, "created": @, "revision": @}, "info": {}, "innings": []}'
    files_df = make_files_df(
        spark,
        {literal: template.replace("@", literal) for literal in expected_by_literal},
    )
    actual = {
        row.file_name: tuple(row.meta) for row in scan_documents(files_df).collect()
    }
    assert actual == expected_by_literal


def test_schema_is_applied_to_all_nested_fields_of_stored_documents(awkward, warehouse):
    load_files(awkward.files(), warehouse)
    expected = plain_json.parse_typed_documents(awkward.files().toArrow().to_pylist())

    def index_by_file_row(table):
        records = table.to_pylist(maps_as_pydicts="strict")
        return {
            (record["stg_file_name"], record["stg_file_row_number"]): record
            for record in records
        }

    assert index_by_file_row(
        apply_document_schema(warehouse.read(RAW_MATCHES)).toArrow()
    ) == index_by_file_row(make_arrow_table(MATCH_RAW, expected))


def test_raw_table_preserves_unknown_fields_and_distinguishes_integers_from_decimals(
    spark, warehouse
):
    documents = [match(overs=20, weather={"wind": [3, "NE"]}), match(overs=19.5)]
    load_files(make_files_df(spark, {"both": documents}), warehouse)
    raw_df = warehouse.read(RAW_MATCHES).orderBy("stg_file_row_number")
    round_tripped = [
        json.loads(text) for (text,) in raw_df.selectExpr("to_json(info)").collect()
    ]
    assert round_tripped == [document["info"] for document in documents]
    assert [
        row.overs
        for row in apply_document_schema(raw_df).select("info.overs").collect()
    ] == [20, None]


def test_landed_roots_preserves_source_json(spark, awkward, awkward_dir):
    files = awkward.files().toArrow().to_pylist()
    expected = {
        (file["file_name"], file_row): document["innings"]
        for file, file_row, document in plain_json.parse_loadable_documents(files)
    }
    rows = landed_roots(spark, awkward_dir).collect()
    assert {
        (row.file_name, row.file_row): json.loads(row.innings) for row in rows
    } == expected
    assert (
        landed_roots(spark, awkward_dir, rows[0].file_name)
        .select("file_name")
        .distinct()
        .count()
        == 1
    )


def test_read_landing_returns_one_row_per_file(spark, tmp_path):
    records = make_file_records(
        {
            "a.json": match(),
            "in depth/b+%20é.json.gz": "[\r\n]\n",
            "k=v/c": "x",
            "k=v/e m.json": "",
        }
    )
    files_df = read_landing(
        spark, write_landing_files(tmp_path / "land ing%", records) + "/"
    )
    expected = [
        (record["file_name"], record["file_text"], UPLOAD_TS) for record in records
    ]
    assert to_multiset(files_df) == to_multiset(expected)
    assert to_multiset(summarize_documents(files_df)) == to_multiset(
        [("a.json", 1, "2012", 9, 20, "Bangalore", None, None, "Alpha", 6, 7)]
    )


def test_empty_landing_directory_loads_no_rows(spark, tmp_path, warehouse):
    assert load_files(read_landing(spark, str(tmp_path)), warehouse) == 0


def test_well_typed_innings_skip_per_leaf_conversion(spark, warehouse, monkeypatch):
    document = match()
    document["innings"][1] |= {
        "team": "null",
        "target": {"overs": 19.5},
        "powerplays": [{"from": 0.1, "type": "x"}],
    }
    files_df = make_files_df(spark, {"a": document})
    load_files(files_df, warehouse)
    expected = scan_documents(files_df).select("innings").collect()
    monkeypatch.setattr(
        variants,
        "_leaf_conversion",
        lambda value, data_type: f"CAST(NULL AS {data_type.simpleString()})",
    )
    assert (
        apply_document_schema(warehouse.read(RAW_MATCHES)).select("innings").collect()
        == expected
    )


def test_single_mistyped_value_in_well_typed_innings_is_cast_strictly(spark, warehouse):
    text = json.dumps(match())
    values = [
        "2.0",
        "2e0",
        "2.5",
        "true",
        '"-3"',
        '" 3"',
        '"07"',
        '""',
        '"null"',
        "null",
        "7",
        "9" * 20,
        "[]",
        "{}",
    ]
    values += ["[1]", '{"a": 1}', '{"a: BIGINT, b": true}', "[null]"]
    fields = [
        '"batter": 4',
        '"bowler": "B3"',
        '"wides": 1',
        '"over": 1',
        '"name": "B1"',
        '"team": "Beta"',
    ]
    fields += ['"extras": {"wides": 1}', '"fielders": [{"name": "B1"}]']
    assert all(field in text for field in fields)
    texts = [
        text.replace(field, f"{field.partition(':')[0]}: {value}", 1)
        for field in fields
        for value in values
    ]
    files_df = make_files_df(
        spark, {str(index): file_text for index, file_text in enumerate(texts)}
    )
    assert load_files(files_df, warehouse) == len(texts)
    actual_df = apply_document_schema(warehouse.read(RAW_MATCHES)).select(
        "stg_file_name", "innings"
    )
    assert dict(actual_df.collect()) == dict(
        scan_documents(files_df).select("file_name", "innings").collect()
    )

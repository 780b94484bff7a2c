"""Tests that parsing JSON arrays by byte range matches whole-file parsing. All files are synthetic, many malformed."""

import json
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from adtally.session import overridden
from adtally.sources.json_arrays import array_elements

EDGE_CASE_TEXTS = [
    "",
    ",",
    '"',
    "\\",
    '\\"',
    "],[",
    '"},{"',
    "{",
    "]",
    "año,🙂",
    '\\\\",',
    "\n,",
]

MALFORMED_JSON = [
    b"",
    b" ",
    b",",
    b"[,]",
    b",[{}]",
    b"[{}],",
    b"[{},]",
    b"[,{}]",
    b"[{},,{}]",
    b"[{},{}",
    b"{},{}]",
    b"[{}],[{}]",
    b"[{},{}]]",
    b'{"a":1,"b":2}',
    b'[{"a":[1,2},3]]',
    b'[{"a":"open,{},{}]',
    b'[{"a":"\\,"},{}]',
    b'[{},{"a":"\xff"},{}]',
    b"\xef\xbb\xbf[{},{}]",
]


def random_value(rng, depth):
    kind = rng.choice(
        ["object", "object", "array", "text", "other"] if depth else ["text", "other"]
    )
    if kind == "object":
        return {
            key: random_value(rng, depth - 1)
            for key in rng.sample(EDGE_CASE_TEXTS, rng.randrange(4))
        }
    if kind == "array":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice(EDGE_CASE_TEXTS if kind == "text" else [None, True, -12, 0.5])


def serialize_objects(elements):
    return sorted(
        json.dumps(element) for element in elements if isinstance(element, dict)
    )


def parse_whole_file(content):
    try:
        value = json.loads(content.decode())
    except ValueError:
        return None
    return serialize_objects(value) if isinstance(value, list) else None


def parse_in_ranges(spark, directory, contents, range_bytes, fragments_per_batch):
    for index, content in enumerate(contents):
        (directory / f"{index} [x].json").write_bytes(content)
    conf = {
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(fragments_per_batch),
    }
    with overridden(spark, conf):
        rows = array_elements(
            spark, list(map(str, directory.glob("*.json"))), str(directory / "chunks")
        ).collect()
    elements_by_file = defaultdict(list)
    for file, body in rows:
        elements_by_file[int(Path(file).name.split()[0])].append(
            body and json.loads(body)
        )
    return [
        (
            serialize_objects(elements_by_file[index])
            if index in elements_by_file
            else None
        )
        for index in range(len(contents))
    ]


@pytest.mark.parametrize(
    ("range_bytes", "fragments_per_piece"), [(37, 3), (1000, 1), (10**6, 10_000)]
)
def test_range_parsing_matches_whole_file_parsing(
    spark, tmp_path, range_bytes, fragments_per_piece
):
    rng, contents = Random(range_bytes), [b"[]", b" [\n] \n", *MALFORMED_JSON]
    for indent in [None, 0, 2] * 8:
        elements = [random_value(rng, 3) for _ in range(rng.randrange(1, 9))]
        valid_json = json.dumps(elements, indent=indent, ensure_ascii=False).encode()
        offset = rng.randrange(len(valid_json))
        contents += [
            valid_json,
            valid_json[:offset]
            + rng.choice([b"", b'"', b",", b"]", b"{", b"\\"])
            + valid_json[offset + 1 :],
        ]
    actual = parse_in_ranges(
        spark, tmp_path, contents, range_bytes, fragments_per_piece
    )
    assert actual == [parse_whole_file(content) for content in contents]
    assert actual[: 2 + len(MALFORMED_JSON)] == [[], [], *[None] * len(MALFORMED_JSON)]


def test_large_single_line_array_is_chunked_and_one_syntax_error_rejects_file(
    spark, tmp_path
):
    elements = [
        {"id": i, "items": [{"note": '"},{'}, {"alpha": 1.5}]} for i in range(20_000)
    ]
    valid_json = json.dumps(elements).encode()
    malformed_json = valid_json.replace(b'"id": 12345', b'"id": 123x5')
    assert parse_in_ranges(
        spark, tmp_path, [valid_json, malformed_json], 100_000, 10_000
    ) == [serialize_objects(elements), None]
    chunks_df = spark.read.parquet(str(tmp_path / "chunks"))
    assert chunks_df.selectExpr("max(size(objects))").first()[0] < len(elements) / 10


def test_large_file_without_valid_top_level_array_is_rejected_before_chunking(
    spark, tmp_path
):
    valid_json = json.dumps([{"id": i} for i in range(20_000)]).encode()
    invalid_contents = [
        b'["' + valid_json[1:],
        b"[{" + valid_json[1:],
        valid_json[:-1],
        b'{"campaigns": ' + valid_json + b"}",
    ]
    assert parse_in_ranges(spark, tmp_path, invalid_contents, 100_000, 10_000) == [
        None
    ] * len(invalid_contents)
    assert spark.read.parquet(str(tmp_path / "chunks")).isEmpty()

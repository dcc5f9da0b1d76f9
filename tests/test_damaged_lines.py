"""Fuzz each parser against a pure Python reference implementation using thousands of randomly corrupted lines."""

import json
import math
import random
import re
from collections import Counter
from contextlib import suppress
from datetime import date, datetime

from tallymill.plans.access_logs.records import timed_requests
from tallymill.plans.comments.records import validate_full_comments, parse_comments
from tallymill.plans.graph.records import build_edge_list, parse_adjacency
from tallymill.plans.pageviews.records import parse_timed
from tallymill.plans.points.records import parse_points
from tallymill.plans.weather.records import validate_observations
from tallymill.sources.quarantine import select_accepted
from tallymill.sources.tables import LINE_SCHEMA
from tests.support import assert_rows, frame, make_file_rows

FUZZ_FRAGMENTS = [
    *"0123456789  \t\n\r\x0b\x00\x85\xa0,,::;.-+\"'\\/[]{}eEdxé٣😀",
    "",
    "",
    "",
    "null",
    "9" * 10,
]


def corrupt_lines(*lines):
    rng, corrupted = random.Random(10), []
    for _ in range(6000):
        line = rng.choice(lines)
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(line))
            line = (
                line[:start]
                + rng.choice(FUZZ_FRAGMENTS)
                + line[start + rng.choice([0, 1, 1, 3]) :]
            )
        corrupted.append(line)
    return corrupted


def _assert_same_parse(spark, lines, spark_parser, reference_parser):
    """Assert both parsers agree. `reference_parser` yields a line's rows; invalid lines yield none or raise ValueError."""
    expected = []
    for line in lines:
        with suppress(ValueError):
            expected.extend(reference_parser(line))
    assert len(expected) > len(lines) / 10
    assert_rows(
        spark_parser(
            frame(spark, make_file_rows("f", *lines), LINE_SCHEMA).repartition(2)
        ).drop("file_name"),
        expected,
    )


def _parse_int(text, bits):
    if not (
        re.fullmatch("[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        raise ValueError(text)
    return int(text)


def test_comment_parser_matches_reference(spark):
    def parse(line):
        record = json.loads(line)
        if isinstance(record, dict) and isinstance(record.get("subreddit"), str):
            author = record.get("author")
            yield record["subreddit"], _parse_int(str(record.get("score")), 64), (
                author if isinstance(author, str) else None
            )

    lines = corrupt_lines(
        '{"author":"a\\u00e9","x":[1,{"y":true}],"score":-1234567890,"subreddit":"news"}',
        '{"subreddit": "a", "score": "12", "author": 77}',
    )
    _assert_same_parse(spark, lines, lambda df: parse_comments(df, ["author"]), parse)


def test_full_comment_parser_matches_reference_for_all_json_types(spark):
    class RawNumber(str):
        """A JSON number preserved as its source text."""

    def to_compact_json(value):
        if isinstance(value, list):
            return f"[{','.join(map(to_compact_json, value))}]"
        if isinstance(value, dict):
            return f"{{{','.join(f'{to_compact_json(key)}:{to_compact_json(item)}' for key, item in value.items())}}}"
        if isinstance(value, RawNumber):
            return value
        # In compact JSON, Spark escapes characters above U+FFFF as surrogate pairs.
        return json.dumps(value, ensure_ascii=False).replace("😀", r"\uD83D\uDE00")

    def parse(line):
        record = json.loads(line, parse_int=RawNumber, parse_float=RawNumber)
        if isinstance(record, dict) and type(record.get("subreddit")) is str:
            edited = record.get("edited")
            archived = record.get("archived")
            edited_text = (
                edited
                if edited is None or isinstance(edited, str)
                else to_compact_json(edited)
            )
            score = _parse_int(str(record.get("score")), 64)
            yield record["subreddit"], score, edited_text, (
                archived if isinstance(archived, bool) else None
            )

    lines = corrupt_lines(
        '{"edited":[1.50,"~2",{"~":-0,"k":"3e1~"}],"archived":"true","score":7,"subreddit":"[a"}',
        '{"subreddit":"a", "edited": 1609, "archived":true, "score":"-10"}',
    )
    columns = ("subreddit", "score", "edited", "archived")
    _assert_same_parse(
        spark,
        lines,
        lambda df: select_accepted(validate_full_comments(df)).select(*columns),
        parse,
    )


def test_access_log_parser_matches_reference(spark):
    def parse(line):
        host, user, login, time, utc_offset, method, path, protocol, status, size = (
            line.split(" ")
        )
        other_fields = " ".join(
            [user, login, time, utc_offset, method, protocol, status, size]
        )
        pattern = r'- - \[\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d+\] "[A-Z]+ HTTP/\d\.\d" \d+ \d+'
        if re.fullmatch(pattern, other_fields, re.ASCII) and re.fullmatch(
            r"\S+ \S+", f"{host} {path}", re.ASCII
        ):
            yield host, datetime.strptime(time, "[%d/%b/%Y:%H:%M:%S"), path, _parse_int(
                size, 32
            )

    lines = corrupt_lines(
        'host.example - - [29/Feb/2020:23:59:50 -0400] "GET /a/b.html HTTP/1.0" 200 214748364'
    )
    _assert_same_parse(
        spark, lines, lambda df: timed_requests(df).drop("utc_time"), parse
    )


def test_observation_parser_matches_reference(spark):
    def parse(line):
        station, day, element, value, mflag, qflag, sflag, time = line.split(",")
        if station and element and re.fullmatch("[0-9]{8}", day):
            optional_fields = [field or None for field in (mflag, qflag, sflag, time)]
            yield station, date(
                int(day[:4]), int(day[4:6]), int(day[6:])
            ), element, _parse_int(value, 32), *optional_fields

    lines = corrupt_lines("CA001,20200229,TMAX,-214748364,,X,S,0700")
    _assert_same_parse(
        spark, lines, lambda df: select_accepted(validate_observations(df)), parse
    )


def test_pageview_parser_matches_reference(spark):
    def parse(line):
        slot, language, title, views, size = line.split(" ")
        if (
            slot
            and language
            and title
            and all(re.fullmatch("[0-9]{1,18}", count) for count in (views, size))
        ):
            yield slot, language, title, int(views), int(size)

    _assert_same_parse(
        spark,
        corrupt_lines('20210226-000000 en "Title 123456789 42'),
        parse_timed,
        parse,
    )


def test_point_parser_matches_reference(spark):
    def parse(line):
        x, y, *_ = line.split(" ")
        if (
            set(x + y) <= set("0123456789+-.eE")
            and math.isfinite(float(x))
            and math.isfinite(float(y))
        ):
            yield float(x), float(y)

    lines = corrupt_lines("-12.5 3e+2 more", ".5 7")
    _assert_same_parse(
        spark,
        lines,
        lambda df: parse_points(df.selectExpr("binary(line) AS payload")),
        parse,
    )


def test_adjacency_list_parser_matches_reference(spark):
    lines = corrupt_lines("12: 3  45\t3")
    edge_counts = Counter()
    for line in lines:
        with suppress(ValueError):
            (node,), neighbours = (
                re.findall(r"[^ \t]+", part) for part in line.split(":")
            )
            edge_counts.update((node, neighbour) for neighbour in neighbours)
    edges_df = build_edge_list(
        parse_adjacency(
            frame(spark, make_file_rows("f", *lines), LINE_SCHEMA).repartition(2)
        )
    )
    assert_rows(edges_df, [(*edge, n) for edge, n in edge_counts.items()])

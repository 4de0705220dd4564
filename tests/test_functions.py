"""Tests for row-level SQL expressions against worked examples and Python's standard library."""

import csv
import io
import random
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from demandcast.functions import csv_text, geohash
from demandcast.functions.losses import TAIL_WEIGHTS, demand_bin
from demandcast.functions.numeric import clip, group_mean, nan_to_null
from demandcast.functions.sql import select, text
from demandcast.operators.panel import fill_numbers, with_time
from demandcast.operators.spatial import with_geometry, with_position
from tests.helpers import NAN, column, make_df


def evaluate(spark, data_type, values, expr):
    df = make_df(spark, f"row_id int, x {data_type}", list(enumerate(values)))
    return column(select(df, "row_id", result=expr), "result")


def decode_geohash_by_bisection(code):
    """Return the centre and half-extents of a geohash's bounding box by alternately bisecting each axis."""
    bounds = [[Fraction(-180), Fraction(180)], [Fraction(-90), Fraction(90)]]
    for i, bit in enumerate(
        "".join(f"{geohash.ALPHABET.index(char):05b}" for char in code)
    ):
        axis = bounds[i % 2]
        axis[bit == "0"] = sum(axis) / 2
    lon, lat = bounds
    return [
        float(value / 2)
        for value in (sum(lat), sum(lon), lat[1] - lat[0], lon[1] - lon[0])
    ]


def test_slots_ignore_padding_and_round_down(spark):
    times = ["0:0", "2:14", "02:15", "13:45", "23:59"]
    df = with_time(
        make_df(spark, "row_id int, time_text string", list(enumerate(times)))
    )
    assert column(df, "slot") == [0, 8, 9, 55, 95]


@pytest.mark.parametrize(
    "malformed",
    [
        "7h15",
        "24:00",
        "7:60",
        "7:15:00",
        "-1:5",
        "7",
        "7:",
        "2.5:0",
        " 2: 5",
        "+2:+5",
        "-0:0",
        "",
        None,
    ],
)
def test_malformed_time_fails_the_job(spark, malformed):
    with pytest.raises(PySparkException, match="Malformed time"):
        with_time(make_df(spark, "time_text string", [(malformed,)])).collect()


def test_geohash_decoding_matches_bisection_for_any_length(spark):
    rng = random.Random(1)
    codes = [
        "s",
        "ezs42",
        "000000",
        "zzzzzz",
        *("".join(rng.choices(geohash.ALPHABET, k=n)) for n in range(1, 31)),
    ]
    decoded = {
        row.geohash: row
        for row in with_geometry(make_df(spark, "geohash string", zip(codes))).collect()
    }
    assert decoded["s"][1:3] == (22.5, 22.5)
    assert decoded["ezs42"][1:3] == (42.60498046875, -5.60302734375)
    for code in codes:
        assert list(decoded[code][1:5]) == pytest.approx(
            decode_geohash_by_bisection(code), rel=1e-14, abs=0
        )


def test_row_coordinates_equal_cell_centre(spark):
    (row,) = with_position(make_df(spark, "geohash string", [("qp02z1",)])).collect()
    assert (row.gh_lat, row.gh_lon) == (-5.48492431640625, 90.6646728515625)


@pytest.mark.parametrize("malformed", ["QP02Z1", "qp02a1", "qp02z1\n", ""])
def test_malformed_geohash_fails_the_job(spark, malformed):
    with pytest.raises(PySparkException, match="Malformed geohash"):
        with_geometry(make_df(spark, "geohash string", [(malformed,)])).collect()


def test_clip_preserves_nulls(spark):
    assert evaluate(
        spark, "double", [-0.1, 0.4, 1.2, None, NAN], clip(nan_to_null("x"))
    ) == [0.0, 0.4, 1.0, None, None]


def test_group_mean_of_identical_values_is_exact(spark):
    assert (
        make_df(spark, "x double", [(0.1,)] * 3).selectExpr(group_mean("x")).first()[0]
        == 0.1
    )


def test_missing_or_unparseable_numbers_are_filled_with_minus_one(spark):
    df = make_df(
        spark, "row_id int, x string", list(enumerate(["2", "two", None, "NaN"]))
    )
    assert column(fill_numbers(df, ["x"]), "x") == [2.0, -1.0, -1.0, -1.0]


def test_label_on_bin_edge_is_assigned_to_upper_bin(spark):
    labels = [-0.1, 0.0, 0.05, 0.15, 0.35, 0.65, 0.9, 1.0, 1.5]
    assert evaluate(spark, "double", labels, demand_bin("x")) == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
    ]


def test_tail_weights_multiply(spark):
    assert evaluate(spark, "double", [0.84, 0.85, 0.98], TAIL_WEIGHTS.weight("x")) == [
        1.0,
        2.5,
        12.5,
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.master}", "line\nbreak", "", "🌧"]
)
def test_string_literals_preserve_special_characters(spark, value):
    assert spark.range(1).selectExpr(text(value)).first()[0] == value


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a, "é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['a "long", text' * 2000, "", " x ", ""])
    lines = []
    for i, record in enumerate(records):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=csv.QUOTE_ALL if i % 3 else csv.QUOTE_MINIMAL,
            lineterminator="",
        ).writerow(record)
        lines.append(buffer.getvalue())
    fields_expr = f"transform({csv_text.split_fields('x')}, field -> {csv_text.unquote_field('field')})"
    assert evaluate(spark, "string", lines, fields_expr) == [
        [field or None for field in record] for record in records
    ]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(
            spark,
            "string",
            ['a,"b', '"a"b,c', 'a,"b""', None],
            csv_text.split_fields("x"),
        )
        == [None] * 4
    )


def test_numbers_are_parsed_strictly(spark):
    integers = ["7", "-7", " 7", "7.0", "2147483648", "٧"]
    assert evaluate(
        spark, "string", integers, csv_text.integer_or_null("x", "int")
    ) == [7, -7, *[None] * 4]
    numbers = ["1e-3", ".5", "1.", "1d", "NaN", "inf", "1e999", "0,5", "1 "]
    assert evaluate(spark, "string", numbers, csv_text.finite_or_null("x")) == [
        0.001,
        0.5,
        1.0,
        *[None] * 6,
    ]


def test_formatted_numbers_have_sixteen_significant_digits_and_no_trailing_zeros(spark):
    values = [0.0, 1.0, 0.5, 0.1 + 0.2, 1 / 3, 0.00012, 1e-10, 2.5e-7]
    assert evaluate(spark, "double", values, csv_text.format_16g("x")) == [
        f"{value:.16g}" for value in values
    ]

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import (
    as_text,
    contact_fields,
    floor_div,
    is_malformed_contact,
    minute_of_hour,
    parse_int_id,
    within_interval,
)
from tests.helpers import at


def test_parse_int_id_accepts_only_base10_integers(spark):
    ids = ["7", "007", " 17 ", "x", "n/a", "D-3", "", None, "1.0", "-4", "99999999999999999999"]
    df = spark.createDataFrame([(i,) for i in ids], "id STRING")
    got = [r[0] for r in df.select(parse_int_id("id")).collect()]
    assert got == [7, 7, 17, None, None, None, None, None, None, -4, None]


def test_contact_lines_split_like_the_database_writer(spark):
    # Made-up contact lines covering every shape the splitter must handle.
    lines = {
        "a,b,c": ("a", "b", "c"),
        "a,b,c,d": ("a", "b", "c"),
        ",,c": ("", "", "c"),
        "a,b,,d": ("a", "b", ""),
        '"a,x",b,c': ('"a', 'x"', "b"),
        " a , b , c ": (" a ", " b ", " c "),
        "a,b,c,,,": ("a", "b", "c"),
        "a,b,": None,
        "a,b": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in lines], "value STRING")
    out = df.select("value", is_malformed_contact(F.col("value")).alias("bad"),
                    *contact_fields(F.col("value"))).collect()
    for r in out:
        want = lines[r["value"]]
        assert r["bad"] == (want is None)
        if want is not None:
            assert (r["name"], r["department"], r["mail"]) == want


def test_floor_div_rounds_down_exactly(spark):
    vals = [0, 9, 10, 11, -1, -10, -11, 9007199254740993, 2**63 - 1, -(2**63), 2**62 + 7]
    df = spark.createDataFrame([(v,) for v in vals], "v BIGINT")
    got = [r[0] for r in df.select(floor_div("v", 10)).collect()]
    assert got == [v // 10 for v in vals]


def test_time_text_drops_trailing_zeros(spark):

    times = [at(5.5566), at(5), at(0.1)]
    df = spark.createDataFrame([(t, 12) for t in times], "t TIMESTAMP, v BIGINT")
    got = [tuple(r) for r in df.select(as_text("t"), as_text("v")).collect()]
    assert got == [
        ("2024-01-01 00:00:05.5566", "12"),
        ("2024-01-01 00:00:05", "12"),
        ("2024-01-01 00:00:00.1", "12"),
    ]


def test_minute_of_hour_and_interval_bounds(spark):
    df = spark.createDataFrame([(at(7 * 60 + 3), at(60 + 7 * 60))], "a TIMESTAMP, b TIMESTAMP")
    assert df.select(minute_of_hour("a")).first()[0] == "07"
    probe = spark.createDataFrame(
        [(at(100), at(40)), (at(100), at(160)), (at(100), at(39)), (at(100), at(161))],
        "c TIMESTAMP, t TIMESTAMP",
    )
    got = [r[0] for r in probe.select(within_interval("t", "c", "1 minute")).collect()]
    assert got == [True, True, False, False]


# Made-up contact-line alphabet: letters, spaces, quotes, commas and an accented letter.
LINES = st.text(alphabet=st.sampled_from(list('ab ,"é@.')), max_size=12)


def split_like_the_writer(line):
    """Reference behaviour: drop trailing commas, split at every comma, need three fields."""
    if line is None:
        return None
    parts = line.rstrip(",").split(",")
    return tuple(parts[:3]) if len(parts) >= 3 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), LINES), min_size=1, max_size=40))
def test_contact_split_matches_the_plain_rule(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i INT, value STRING")
    out = df.select("i", is_malformed_contact(F.col("value")).alias("bad"),
                    *contact_fields(F.col("value"))).collect()
    for r in out:
        want = split_like_the_writer(lines[r["i"]])
        assert r["bad"] == (want is None)
        if want is not None:
            assert (r["name"], r["department"], r["mail"]) == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" 0123+-x")), max_size=6)),
                min_size=1, max_size=40))
def test_id_parsing_matches_the_plain_rule(spark, ids):
    def plain(text):
        if text is None:
            return None
        t = text.strip(" ")
        digits = t[1:] if t[:1] in "+-" else t
        if not digits.isdigit():
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None

    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "i INT, id STRING")
    for r in df.select("i", parse_int_id("id").alias("n")).collect():
        assert r["n"] == plain(ids[r["i"]])

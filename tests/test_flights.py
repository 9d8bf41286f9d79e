from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from datasets import tables
from flightdeck.functions import csvtext
from flightdeck.plans import ingest
from flightdeck.sources.lines import flights_from_lines, normalize_lines, reject_counts


def raw_lines(scale):
    return pq.read_table(f"{tables(scale)}/ontime_lines.parquet").column("line").to_pylist()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_flights_match_csv_module(spark, scale):
    lines = raw_lines(scale)
    got = Counter(tuple(r) for r in ingest.load_flights(spark, tables(scale)).collect())
    assert got == Counter(brute.flights(lines))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reject_counts_by_reason(spark, scale):
    lines = raw_lines(scale)
    got = {r["reason"]: r["lines"] for r in ingest.flight_reject_counts(spark, tables(scale)).collect()}
    assert got == dict(brute.rejects(lines))
    assert sum(got.values()) + len(brute.flights(lines)) == len(lines)


def test_edge_lines(spark):
    base = ['2008'] + [''] * 44
    def line(**fields):
        f = list(base)
        for i, v in fields.items():
            f[int(i[1:])] = v
        return ",".join(f)
    # Raw lines made up for the test, several of them deliberately broken.
    rows = [
        line(f5="2008-03-04", f11="AAA", f17="BBB", f8='"C1"', f23="0600", f25="abc", f36="NaN"),
        line(f5="2008-02-30", f11="AAA", f17="BBB"),           # not a real date
        line(f5="2008-3-04", f11="AAA", f17="BBB"),            # not yyyy-MM-dd
        line(f5="2008-03-04", f11="AAAA", f17="BBB"),          # four-letter code
        line(f5="2008-03-04", f11="aaa", f17="BBB"),           # lower case code
        '2008,"unterminated',                                   # cut inside quotes
        "",                                                     # empty line
        "Year," + ",".join(["x"] * 44),                         # repeated header
        line(f5="2008-03-04", f11="AAA", f17="CCC", f12='"No Comma City"'),
    ]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = flights_from_lines(df).collect()
    assert [(r.origin, r.dest) for r in got] == [("AAA", "BBB"), ("AAA", "CCC")]
    assert got[0].dep_delay is None and got[0].arr_delay is None and got[0].carrier == "C1"
    counts = {r["reason"]: r["lines"] for r in reject_counts(df).collect()}
    assert counts == {"bad_date": 2, "bad_airport": 2, "malformed": 2, "header": 1}


def test_picked_fields(spark):
    # Lines made up for the test, some of them deliberately broken.
    expected = {
        'a,b,c,d,e,f': ["a", "c", "d"],
        '"a, ""x""",b,"","d\nd",e': ['a, "x"', "", "d\nd"],
        ',,,': ["", "", ""],
        'a,b,c': ["a", "c"],
        'a': ["a"],
        '': [""],
        'a,b,c,d,"e': [],
        'a,b,"c"x,d': [],
        'a,b"b,c,d': [],
        "a," * 100_000: ["a", "a", "a"],
        '"' + '""' * 100_000 + '",b,$1,\\': ['"' * 100_000, "$1", "\\"],
    }
    df = spark.createDataFrame([(line,) for line in expected], "line string")
    got = df.select("line", csvtext.pick_fields(df.line, [3, 0, 2, 3]).alias("fields")).collect()
    assert {r.line: r.fields for r in got} == expected


def test_normalize_keeps_fields_and_is_idempotent(spark):
    # The last three lines are made up for the test, one of them broken.
    lines = raw_lines("odd")[:3000] + ['a,"b ""q"", c",,"plain"', '"unterminated', ""]
    df = spark.createDataFrame([("a", "m", l) for l in lines], "archive string, member string, line string")
    once = normalize_lines(df)
    twice = normalize_lines(once)
    out1 = [r.line for r in once.collect()]
    out2 = [r.line for r in twice.collect()]
    assert out1 == out2
    for before, after in zip(lines, out1):
        parsed = brute.parse_csv(before)
        if parsed is None:
            assert after == before
        else:
            assert brute.parse_csv(after) == parsed
    assert out1[-3] == 'a,"b ""q"", c",,plain'

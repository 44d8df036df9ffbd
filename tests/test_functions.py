"""Column functions against hand-made vectors and plain-Python equivalents."""

import datetime as dt
import hashlib
import json
import urllib.parse
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncframe.functions import dates, hashing, jsontext, text
from syncframe.operators.targets import lookup_path


def one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("x")).first().x


def test_job_number(spark):
    schema = "p string, n bigint"
    jn = text.job_number(F.col("p"), F.col("n"))
    assert one(spark, jn, schema, "MN", 42) == "MN/42"
    assert one(spark, jn, schema, "MN", None) == "MN/"
    assert one(spark, jn, schema, "", 42) == "42"
    assert one(spark, jn, schema, "   ", 42) == "42"
    assert one(spark, jn, schema, None, 42) == "42"
    assert one(spark, jn, schema, None, None) is None
    assert one(spark, jn, schema, "mn ", 7) == "mn /7"


def test_street_line_keeps_single_space(spark):
    schema = "a string, b string"
    sl = text.street_line(F.col("a"), F.col("b"))
    assert one(spark, sl, schema, None, None) == " "
    assert one(spark, sl, schema, "Via", "Roma 1") == "Via Roma 1"


def test_billing_status(spark):
    schema = "f int, t decimal(18,2)"
    bs = text.billing_status(F.col("f"), F.col("t"))
    assert one(spark, bs, schema, 1, None) == "Fatturato"
    assert one(spark, bs, schema, 0, Decimal("10.00")) == "Acconto"
    assert one(spark, bs, schema, 0, Decimal("0.00")) == "Da fatturare"
    assert one(spark, bs, schema, None, Decimal("-5.00")) == "Da fatturare"


def test_parse_dmy(spark):
    p = dates.parse_dmy(F.col("s"))
    assert one(spark, p, "s string", "5/3/2024") == dt.date(2024, 3, 5)
    assert one(spark, p, "s string", "05/03/2024") == dt.date(2024, 3, 5)
    assert one(spark, p, "s string", "31/02/2024") is None
    assert one(spark, p, "s string", "") is None
    assert one(spark, p, "s string", None) is None


def test_format_iso(spark):
    f = dates.format_iso(F.col("d"))
    assert one(spark, f, "d date", dt.date(2024, 3, 5)) == "2024-03-05T00:00:00"
    assert one(spark, f, "d date", None) == ""


def test_utc_wall_clock(spark):
    f = dates.utc_wall_clock(F.col("s"))
    assert one(spark, f, "s string", "2024-06-01T08:00:00Z") == dt.datetime(2024, 6, 1, 8, 0)
    assert one(spark, f, "s string", "2024-06-01T10:00:00+02:00") == dt.datetime(2024, 6, 1, 8, 0)
    assert one(spark, f, "s string", None) is None


RECORD_SCHEMA = (
    "job_number string, site_code string, opened_on date, finished_on date, job_status string, "
    "billing_status string, note string, site struct<name:string,street:string,location:string,postcode:string,"
    "town:string,province:string>, admin struct<name:string,phone:string,mobile:string,emails:string,"
    "certified_emails:string>"
)


def test_record_fingerprint_vectors(spark):
    full = ("MN/42", "A7", dt.date(2024, 3, 5), None, "Aperta", "Acconto", "priorità alta",
            ("Condominio Sole", "Via Roma 1", "Scala B", "20100", "Milano", "MI"),
            ("Studio Alfa", "02111", "333222", "a@example.org; b@example.org", "x@pec.example"))
    closed = ("7", "", dt.date(2024, 1, 10), dt.date(2024, 2, 20), "Chiusa", "Fatturato", "",
              ("", " ", "", "", "", ""), ("", "", "", "", ""))
    df = spark.createDataFrame([full, closed], RECORD_SCHEMA)
    got = [r.x for r in df.select(hashing.record_fingerprint().alias("x")).collect()]
    assert got == [
        "c57668c8baf2586bfe98ef85254621f94ec4d5ad09c0fd576f6ac1b355e33262",
        "e34692688ee9a9d213f7961e95905651b99a34b37a79d8ab25cc4f519560ccd5",
    ]


def test_user_fingerprint_vector(spark):
    fp = hashing.user_fingerprint(F.col("a"), F.col("e"), F.col("f"), F.col("l"), F.col("p"))
    got = one(spark, fp, "a boolean, e string, f string, l string, p string",
              True, "n@example.org", "Nicolò", "Neri", None)
    assert got == "3101e160bc3010b42c0c977202b419f6d2826b67111f6cff4bbba10dfc6993ab"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=8))
def test_json_string_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.x for r in df.select(jsontext.json_string(F.col("s")).alias("x")).collect()]
    assert got == [json.dumps(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=127), max_size=16), min_size=1, max_size=8))
def test_percent_encode_matches_urllib(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.x for r in df.select(jsontext.percent_encode(F.col("s")).alias("x")).collect()]
    assert got == [urllib.parse.quote(v, safe="/~") for v in values]


def test_lookup_path_example(spark):
    got = one(spark, lookup_path(F.col("k")), "k string", "101-A7")
    assert got == ("/api/v3/projects?filters=%5B%7B%22name_and_identifier%22%3A%20%7B%22operator%22%3A%20%22%3D"
                   "%22%2C%20%22values%22%3A%20%5B%22101-A7%22%5D%7D%7D%5D")


def test_user_json_hash_equals_hashlib(spark):
    # Made-up users for the test.
    users = [(True, "a@b.c", 'Jo "J" \\ 😀', "Ré\n", ""), (False, None, None, "x", None)]
    df = spark.createDataFrame(users, "a boolean, e string, f string, l string, p string")
    got = [r.x for r in df.select(
        hashing.user_fingerprint(F.col("a"), F.col("e"), F.col("f"), F.col("l"), F.col("p")).alias("x")).collect()]
    want = [hashlib.sha256(json.dumps({"active": a, "email": e, "firstname": f, "lastname": l, "phone": p},
                                      sort_keys=True).encode()).hexdigest() for a, e, f, l, p in users]
    assert got == want

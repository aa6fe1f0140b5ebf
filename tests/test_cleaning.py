import json

from pyspark.sql import functions as F

from barlake.operators.cleaning import Cleaning, select_sources
from barlake.sources.envelopes import flatten_envelopes
from barlake.functions.text import split_ticker_argument
from barlake.session import COMPILED_BYTES, HUGE_METHOD
from barlake.sources.tables import read_table

CSV_COLS = "file_key string, line_no bigint, date string, open string, high string, low string, close string, volume string, Name string"

# A dirty CSV file, made up for the test: one row per cleaning rule.
DIRTY = [
    ("2020-01-02", "10", "12", "9", "11", "100", " aaa"),
    ("2020-01-02", "20", "22", "19", "21", "200", "AAA"),
    ("2020-01-03", None, "12", "9", "11", "100", "AAA"),
    ("2020-01-06", "10", "12", "9", "11", "100", "NA"),
    ("not-a-date", "10", "12", "9", "11", "100", "AAA"),
    ("2020-01-07", "ten", "12", "9", "11", "100", "AAA"),
    ("2020-01-08", "10", "12", "0", "11", "100", "AAA"),
    ("2020-01-09", "10", "8", "9", "11", "100", "AAA"),
    ("2020-01-09", "10", "12", "9", "11", "12.7", "AAA"),
    ("2020-01-10", "10", "12", "10.5", "11", "100", "AAA"),
    ("2020-01-13", "10", "10", "10", "10", "-5", "AAA"),
]


def dirty_csv(spark, key="source_dataset/AAA_data.csv"):
    rows = [(key, i + 2, *r) for i, r in enumerate(DIRTY)]
    return spark.createDataFrame(rows, CSV_COLS)


def test_dirty_file_funnel(spark):
    c = Cleaning(dirty_csv(spark), None)
    f = c.funnel().collect()[0].asDict()
    assert f == {
        "source": "dataset",
        "raw_rows": 11,
        "after_missing": 9,
        "after_typing": 7,
        "after_price": 6,
        "after_ohlc": 4,
        "after_duplicate": 3,
    }
    kept = sorted((r["position"], r["volume"], r["ticker"]) for r in c.clean.collect())
    assert kept == [(2, 100, "AAA"), (10, 12, "AAA"), (12, -5, "AAA")]


def test_quarantine_partitions_raw_rows(spark):
    c = Cleaning(dirty_csv(spark), None)
    q = {r["position"]: r["rule"] for r in c.quarantine().collect()}
    assert q == {3: "duplicate", 4: "missing", 5: "missing", 6: "typing", 7: "typing", 8: "price", 9: "ohlc", 11: "ohlc"}
    assert len(q) + c.clean.count() == 11


def test_exact_copy_of_a_line_is_a_duplicate(spark):
    base = dirty_csv(spark)
    copy = base.where("line_no = 2")
    c = Cleaning(base.unionByName(copy), None)
    assert c.clean.count() == 3
    dups = c.quarantine().where("rule = 'duplicate'").collect()
    assert sorted(r["position"] for r in dups) == [2, 3]
    per = c.per_origin().collect()[0]
    assert per["rows"] == 12 and per["kept"] == 3 and per["duplicate"] == 2


def test_first_arrival_is_by_file_then_line(spark):
    a = spark.createDataFrame(
        [("source_dataset/b.csv", 2, "2020-01-02", "1", "2", "1", "1.5", "10", "XYZ"),
         ("source_dataset/a.csv", 9, "2020-01-02", "1", "2", "1", "1.7", "10", "xyz")],
        CSV_COLS,
    )
    c = Cleaning(a, None)
    row = c.clean.collect()[0]
    assert row["origin_key"] == "source_dataset/a.csv" and row["close"] == 1.7
    conflicts = c.conflicts().collect()[0]
    assert conflicts["versions"] == 2 and conflicts["kept_close"] == 1.7


def test_typing_edges(spark):
    rows = [
        ("k", 2, "2014-02-30", "1", "1", "1", "1", "1", "A"),
        ("k", 3, "2014-02-28 00:00:00", "1", "1", "1", "1", "1", "B"),
        ("k", 4, "2012", "1", "1", "1", "1", "1", "C"),
        ("k", 5, "2014-03-03", "1e400", "1", "1", "1", "1", "D"),
        ("k", 6, "2014-03-03", "1d", "1", "1", "1", "1", "E"),
        ("k", 7, "2014-03-03", "12,5", "1", "1", "1", "1", "F"),
        ("k", 8, "2014-03-03", " 1.5 ", "1.5", "1.5", "1.5", "1", "\tg "),
        ("k", 9, "2014-03-03", "1", "1", "1", "1", "1", "ABCDEFGHIJK"),
        ("k", 10, "2014-03-03", "1", "1", "1", "1", "1", " qq"),
    ]
    c = Cleaning(spark.createDataFrame(rows, CSV_COLS), None)
    labels = {r["position"]: (r["rule"], r["ticker"]) for r in c.labelled.collect()}
    assert labels[2][0] == "typing"
    assert labels[3] == (None, "B")
    assert labels[4][0] == "typing"
    assert labels[5][0] == "typing" and labels[6][0] == "typing" and labels[7][0] == "typing"
    assert labels[8] == (None, "G")
    assert labels[9][0] == "typing"
    assert labels[10] == (None, "QQ")


def _payload(key, ingested, records):
    return (key, json.dumps({"ingested_at": ingested, "source": "quotes_api",
                             "params": {"tickers": ["AAA"], "period": "5d", "interval": "1d"},
                             "record_count": len(records), "records": records}, indent=2))


def test_envelopes_skip_bad_bodies_and_older_payload_wins(spark):
    rec = lambda close, name="AAA": {"date": "2024-01-02 00:00:00", "open": 10.0, "high": 12.0, "low": 9.0,
                                      "close": close, "volume": 100, "Name": name, "Dividends": 0.0}
    payloads = [
        _payload("source_api/bars_2.json", "2024-01-03T10:00:00+00:00", [rec(11.5)]),
        _payload("source_api/bars_1.json", "2024-01-02T23:00:00+00:00", [rec(11.0)]),
        ("source_api/bad.json", '{"ingested_at": "2024-01-01T00:00:00+00:00", "records": [{"date": '),
        ("source_api/empty.json", '{"ingested_at": "2024-01-01T00:00:00+00:00", "records": []}'),
        ("source_api/ingest_fast_1.json", '{"quotes": [{"ticker": "AAA"}]}'),
    ]
    df = spark.createDataFrame(payloads, "object_key string, body string")
    flat = flatten_envelopes(df)
    assert sorted(r["object_key"] for r in flat.collect()) == ["source_api/bars_1.json", "source_api/bars_2.json"]
    c = Cleaning(None, flat)
    row = c.clean.collect()[0]
    assert row["close"] == 11.0 and row["origin_key"] == "source_api/bars_1.json"


def test_envelope_values_keep_their_text(spark):
    body = '{"ingested_at": "2024-01-02T00:00:00+00:00", "records": [{"date": "2024-01-02 00:00:00", "open": 187.3400115966797, "high": NaN, "low": null, "close": 11820752.5, "volume": 1234, "Name": "aapl"}]}'
    flat = flatten_envelopes(spark.createDataFrame([("k", body)], "object_key string, body string")).collect()[0]
    assert flat["open"] == "187.3400115966797"
    assert flat["high"] == "NaN"
    assert flat["low"] is None
    assert flat["close"] == "11820752.5"
    assert flat["volume"] == "1234"
    assert flat["Name"] == "aapl"


def test_sources_argument():
    assert select_sources("both") == ["dataset", "api"]
    try:
        select_sources("mysql")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown sources value accepted")
    assert split_ticker_argument(" abc, ,Def") == ["ABC", "DEF"]


def test_clean_does_not_depend_on_partitioning(spark):
    base = dirty_csv(spark)
    one = sorted(map(tuple, Cleaning(base.coalesce(1), None).clean.collect()))
    many = sorted(map(tuple, Cleaning(base.repartition(7), None).clean.collect()))
    assert one == many
    _ = F


def test_texts_of_duplicates_are_shuffled_once(spark):
    # A line of the made-up file that won, twice more; each copy beyond the first is a duplicate.
    rows = dirty_csv(spark)
    again = rows.where("line_no = 2")
    found = Cleaning(rows.unionByName(again).unionByName(again), None, parse_once=True).duplicates()
    assert sorted(r["position"] for r in found.collect()) == [2, 2, 3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_reading_a_table_keeps_generated_code_compilable(spark, sf0001):
    spark.conf.unset(HUGE_METHOD)
    read_table(spark, sf0001, "csv_quotes")
    assert int(spark.conf.get(HUGE_METHOD)) <= COMPILED_BYTES
    # A limit that the session chose itself stays.
    spark.conf.set(HUGE_METHOD, "5000")
    read_table(spark, sf0001, "csv_quotes")
    assert spark.conf.get(HUGE_METHOD) == "5000"
    spark.conf.unset(HUGE_METHOD)


def test_each_text_is_parsed_once(spark):
    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields)
    spark.conf.set(fields, "1000")
    try:
        plan = Cleaning(dirty_csv(spark), None).valid._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(fields, before)
    # One pattern for the date and one for each price and the volume.
    assert plan.count("RLIKE") == 6

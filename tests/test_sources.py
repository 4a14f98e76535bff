"""File sources: CSV with rejected rows set aside, JSON objects as rows, XML rows, CSV round trip."""

import os
import tempfile

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from factmine.sources.files import read_csv, read_json_dict, read_xml_rows, write_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_keeps_quoted_commas_and_sets_bad_rows_aside(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # Made-up city rows: a quoted comma, leading blanks, and a latitude that is not a number.
    _write(d, "cities.csv", 'place_id,city,lat\n1,"Port, North",10.5\n2,  Elm,  20.25\n3,Oak,n/a\n')
    schema = StructType([StructField("place_id", LongType()), StructField("city", StringType()),
                         StructField("lat", DoubleType())])
    rejects = os.path.join(d, "rejects")
    good = {r.place_id: (r.city, r.lat) for r in read_csv(spark, os.path.join(d, "cities.csv"), schema,
                                                          rejects).collect()}
    assert good == {1: ("Port, North", 10.5), 2: ("Elm", 20.25)}
    assert [r.value for r in spark.read.text(rejects).collect()] == ["3,Oak,n/a"]


def test_json_objects_become_rows_whatever_the_layout(spark):
    d = tempfile.mkdtemp(prefix="json-")
    _write(d, "age.json", '{"Adult 18+": 2, "Child 0-11": 5}')
    _write(d, "type.json", '{\n  "Victim" : 3,\n\n  "Subject-Suspect":1\n}\n')
    rows = {(os.path.basename(r.file), r.key, r.value) for r in read_json_dict(spark, d).collect()}
    assert rows == {("age.json", "Adult 18+", 2), ("age.json", "Child 0-11", 5), ("type.json", "Victim", 3),
                    ("type.json", "Subject-Suspect", 1)}


def test_xml_rows_and_csv_round_trip(spark):
    d = tempfile.mkdtemp(prefix="xml-")
    _write(d, "dates.xml", "<dates><row><pk>1</pk><text>2013-01-01 00:00:00</text></row>"
                           "<row><pk>2</pk><text>2013-01-02 00:00:00</text></row></dates>")
    declared = StructType([StructField("pk", LongType()), StructField("text", StringType())])
    rows = read_xml_rows(spark, os.path.join(d, "dates.xml"), "row", declared)
    assert sorted((r.pk, r.text) for r in rows.collect()) == [(1, "2013-01-01 00:00:00"), (2, "2013-01-02 00:00:00")]
    out = os.path.join(d, "out")
    df = spark.createDataFrame([(1, 'say "hi", then go'), (2, None)], "id long, note string")
    write_csv(df, out)
    write_csv(df, out)  # a second write replaces the first
    back = spark.read.option("header", True).option("escape", '"').schema(df.schema).csv(out)
    assert sorted(back.collect()) == sorted(df.collect())


def test_broken_weight_files_are_reported(spark):
    from factmine.plans.warehouse import broken_weight_files
    # Made-up weight files: one good, one with a fractional weight, one that is a list, one cut short.
    raw = spark.createDataFrame([("age_weights", '{"Adult 18+": 2}'), ("type_weights", '{"Victim": 1.5}'),
                                 ("status_weights", '[1, 2]'), ("extra", '{"a": 1')],
                                "dict_name string, json_text string")
    got = sorted(r.dict_name for r in broken_weight_files(raw).collect())
    assert got == ["extra", "status_weights", "type_weights"]


def test_given_weight_files_are_whole(spark, sf):
    from factmine.plans.warehouse import weight_file_failures
    assert weight_file_failures(spark, sf).count() == 0

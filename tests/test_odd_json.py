"""Pages with odd but valid JSON, and with text that is not JSON; all bodies are made up for the tests."""

from pyspark.sql import functions as F

from faunaflow.functions.jsontext import int_text, parses
from faunaflow.operators import flatten, records

PAGE = "page_id long, table_name string, body string"


def test_elements_that_are_not_objects_keep_the_others(spark):
    rows = [(1, "species", '{"data":[{"id":"1"},5,{"ID":"x","id":"2"}]}'), (2, "species", '{"data":[{"id":"3"}]} <html>'), (3, "species", "{'data':[]}")]
    got = records.dimension_records(spark.createDataFrame(rows, PAGE)).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.rec) for r in got] == [(1, 0, {"id": "1"}), (1, 1, None), (1, 2, {"id": "2"})]


def test_sightings_that_are_not_objects_keep_the_others(spark):
    body = '{"data":{"sightings":[{"a":"1"},7],"forms":[3,{"id":"f","sightings":[true,{"b":"2"}]}]}}'
    got = flatten.explode_sightings(spark.createDataFrame([(1, "observations", body)], PAGE)).collect()
    assert [r.s for r in got if r.s] == [{"a": "1"}, {"b": "2"}]
    assert len(got) == 4


def test_repeated_colony_member(spark):
    observer = '[{"id_sighting":"9","extended_info":{"colony":{"nests":"1","nests":"2"}}}]'
    df = spark.createDataFrame([(observer,)], "o string").select(flatten.observer_parts(flatten.as_array_of_maps(F.col("o"))).alias("x"))
    assert df.select(flatten.observer_record(F.col("x")[0])["extended_info_colony_nests"]).first()[0] == "2"


def test_one_strict_test_of_json(spark):
    texts = {'{"a":1}': True, '{"a":1,"a":2}': True, "[]": True, '{"a":1} x': False, "{'a':1}": False, '{"a":[1': False, "": False, "1,2": False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(df.select("t", parses(F.col("t"))).collect()) == texts


def test_ids_with_a_line_end_are_no_integers(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in df.select(int_text(F.col("t"))).collect()] == [True, False, False]

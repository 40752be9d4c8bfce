"""Filling gaps, array lookups, documents of varying types, stems and JSON checks, on small rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessellake.functions.stemming import porter_stem
from tessellake.operators.arrays import lookup_many
from tessellake.operators.sequences import fill_from_neighbours
from tessellake.plans.air_quality import weather_condition_filled
from tessellake.plans.app_events import is_json
from tessellake.plans.members import typed_members


def test_gaps_take_the_last_known_value_then_the_first(spark):
    rng = random.Random(4)
    rows = [(key, at, rng.choice("xyz") if rng.random() < share else None)
            for key, share in (("often", 0.5), ("seldom", 0.03), ("never", 0.0)) for at in rng.sample(range(1000), 200)]
    rows.append(("one", 5, None))
    df = spark.createDataFrame(rows, "key string, at int, value string")
    found = {(r.key, r.at): r.filled and tuple(r.filled) for r in
             fill_from_neighbours(df, "key", "at", "value", F.floor(F.col("at") / 50)).collect()}
    assert len(found) == len(rows)
    for key, at, _ in rows:
        known = sorted((a, v) for k, a, v in rows if k == key and v is not None)
        want = max((x for x in known if x[0] <= at), default=known[0] if known else None)
        assert found[key, at] == want


def test_weather_condition_is_one_that_was_observed(spark, sf0001):
    rows = weather_condition_filled(spark, sf0001).collect()
    observed = {(r.city, r.ts): r.observed for r in rows}
    assert len(observed) == len(rows)
    assert all(r.condition == observed[r.city, r.source_ts] for r in rows)
    assert all(r.source_ts == r.ts for r in rows if r.observed is not None)


def test_lookup_keeps_the_lists_order(spark):
    lists = spark.createDataFrame([(1, [3, 9, 1, 3, 1, 7]), (2, []), (3, None), (4, [8]), (5, [None, 2])], "who int, ids array<int>")
    records = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, name string")
    found = {r.who: ([tuple(x) for x in r.found], r.unknown) for r in lookup_many(lists, "who", "ids", records, "id").collect()}
    assert found == {1: ([(3, "c"), (1, "a")], [9, 7]), 2: ([], []), 3: ([], []), 4: ([], [8]), 5: ([(2, None)], [])}


def test_fields_of_varying_type(spark):
    documents = {
        "array": ('{"Sports":{"Jouer":["b","a"],"Entrainer":["a"]},"Age":31}', 31, ["b", "a"], ["a"], True),
        "single": ('{"Sports":{"Jouer":"a","Entrainer":["a","c"]},"Age":{"$numberInt":"24"}}', 24, ["a"], ["a", "c"], False),
        "text": ('{"Sports":{"Jouer":"a"},"Age":"42"}', None, ["a"], None, None),
        "missing": ("{}", None, None, None, None),
        "null": ('{"Sports":{"Jouer":null,"Entrainer":"a"},"Age":null}', None, None, ["a"], None),
        "broken": ('{"Sports":', None, None, None, None),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in documents.items()], "athlete_id string, document string")
    assert {r[0]: tuple(r[1:]) for r in typed_members(df).collect()} == {k: v[1:] for k, v in documents.items()}


# Word pairs published with the algorithm.
STEMS = """caresses caress ponies poni ties ti caress caress cats cat feed feed agreed agre plastered plaster bled bled motoring motor sing sing
conflated conflat troubled troubl sized size hopping hop tanned tan falling fall hissing hiss fizzed fizz failing fail filing file happy happi
sky sky relational relat conditional condit rational ration valenci valenc hesitanci hesit digitizer digit conformabli conform radicalli radic
differentli differ vileli vile analogousli analog vietnamization vietnam predication predic operator oper feudalism feudal decisiveness decis
hopefulness hope callousness callous formaliti formal sensitiviti sensit sensibiliti sensibl triplicate triplic formative form formalize formal
electriciti electr electrical electr hopeful hope goodness good revival reviv allowance allow inference infer airliner airlin gyroscopic gyroscop
adjustable adjust defensible defens irritant irrit replacement replac adjustment adjust dependent depend adoption adopt homologou homolog
communism commun activate activ angulariti angular homologous homolog effective effect bowdlerize bowdler probate probat rate rate cease ceas
controll control roll roll generalizations gener oscillators oscil""".split()


@pytest.mark.parametrize(("word", "stem"), [*zip(STEMS[::2], STEMS[1::2], strict=True), ("is", "is"), ("été", "été"), ("it's", "it's"), ("", "")])
def test_published_stems(word, stem):
    assert porter_stem(word) == stem


def test_only_whole_json_texts_are_valid(spark):
    texts = {'{"a":1}': True, ' {"a":1,"a":2} ': True, "[1,2]": True, '"x"': True, '{"a":1} x': False, '{"a":1},{"b":2}': False, '{"a":1}]': False,
             '{"a":1},0]': False, '{"a":': False, "": False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    assert [r[0] for r in df.select(is_json("payload")).collect()] == list(texts.values())

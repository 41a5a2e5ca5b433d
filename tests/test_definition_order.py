"""Stored definitions that read each other, in any order."""

import itertools

import pytest

from sylva.operators import definitions as defs
from sylva.plans.indicators import derived_chain
from sylva.schemas import INDICATOR_DEFS
from tests.support import sf_dir

# Made-up definitions: c reads b, b reads a and an input.
TEXTS = {"ind_1_a": "SELECT 1 AS v", "ind_2_b": "SELECT v + 1 AS v FROM IND_1_A CROSS JOIN given",
         "ind_3_c": "WITH ind_9_x AS (SELECT * FROM ind_2_b) SELECT v + 1 AS v FROM ind_9_x"}


def test_any_listed_order(spark):
    def given(name):
        if name != "given":
            return False
        spark.range(1).createOrReplaceTempView(name)
        return True
    for order in itertools.permutations(TEXTS):
        defs.drop_definition_views(spark)
        spark.catalog.dropTempView("given")
        done = defs.register_in_order(spark, {n: TEXTS[n] for n in order}, ["ind_3_c"], given)
        assert done == ["ind_1_a", "ind_2_b", "ind_3_c"] and spark.table("ind_3_c").first().v == 3
    defs.drop_definition_views(spark)


@pytest.mark.parametrize("texts,message", [
    ({"ind_1_a": "SELECT * FROM ind_2_b", "ind_2_b": "SELECT * FROM ind_1_a"}, "ind_1_a -> ind_2_b -> ind_1_a"),
    ({"ind_1_a": "SELECT * FROM ind_1_a"}, "ind_1_a -> ind_1_a"),
    ({"ind_1_a": "SELECT * FROM ind_2_b", "ind_2_b": "SELECT * FROM nowhere"}, "ind_2_b reads nowhere"), ({}, "ind_1_a")])
def test_cycles_and_unknown_names_are_errors(spark, texts, message):
    defs.drop_definition_views(spark)
    with pytest.raises(defs.DefinitionError, match=message):
        defs.register_in_order(spark, texts, ["ind_1_a"])
    assert defs.definition_views(spark) == []


def test_only_what_the_target_needs_is_run(spark):
    rows = [(2, "internal", "b", "SELECT adm0, adm1, tcd, loss_yr, value * 2 AS value FROM ind_1_a"),
            (1, "internal", "a", "SELECT iso AS adm0, adm1, thresh AS tcd, year AS loss_yr, area_ha AS value FROM year_values"),
            (3, "internal", "broken", "SELECT * FROM nowhere")]
    found = derived_chain(spark, sf_dir("sf0.001"), spark.createDataFrame(rows, INDICATOR_DEFS), "ind_2_b")
    sums = {r[0]: r[1] for r in found.groupBy("view_name").sum("value").collect()}
    assert sums["ind_2_b"] == pytest.approx(2 * sums["ind_1_a"])
    assert not spark.catalog.tableExists("ind_1_a") and not spark.catalog.tableExists("year_values")

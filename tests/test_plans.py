"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from stayvalue import Valuation
from stayvalue.analysis.redemptions import response_quotes
from stayvalue.operators.offers import build_rates
from stayvalue.operators.properties import build_properties
from stayvalue.operators.rates import get_cheapest_nightly_rates


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_nightly_rates_use_column_pruning_predicate_pushdown_and_one_shuffle(
    messy, plan_of
):
    plan = plan_of(get_cheapest_nightly_rates(Valuation(messy).normalized))
    assert "EqualTo(rate_type,Flexible Rate)" in plan and "In(country, [CA,US])" in plan
    assert re.search(r"ReadSchema: struct<(.*total.*)>", plan)[1].count(":") == 9
    assert get_plan_operators(plan).count("Exchange") == 1 and "partial_min" in plan
    assert plan.count("regexp_replace(") == plan.count("regexp_extract_all(") == 1


def test_valuation_salts_hotel_keys_and_avoids_windows_and_python_udfs(messy, plan_of):
    valuation = Valuation(messy)
    for stage_df in (valuation.kept, valuation.report):
        plan = plan_of(stage_df)
        assert "hashpartitioning(_salt" in plan
        assert not [
            operator
            for operator in get_plan_operators(plan)
            if "Window" in operator or "Python" in operator
        ]


@pytest.mark.parametrize("consume", [build_rates, response_quotes])
def test_offer_filters_do_not_reparse_response_body(messy, plan_of, consume):
    assert (
        plan_of(consume(messy.offer_responses)).count("from_json(StructField(_answer")
        == 1
    )


def test_property_filters_do_not_reparse_kml_file(messy, plan_of):
    plan = plan_of(
        build_properties(messy.catalog_files, messy.award_chart, messy.brand_chains)
    )
    assert [
        operator for operator in get_plan_operators(plan) if "Python" in operator
    ] == ["ArrowEvalPython"]

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from trailflow.operators import checks, shaping
from trailflow.plans import tables as plans
from tests.oracle import assert_matches

PEOPLE = "id bigint, name string, age bigint"


def test_basic_table_helpers(spark):
    df = spark.createDataFrame([(1, "John", 25), (2, "Jane", 30)], PEOPLE)
    assert checks.columns_match(df, ["id", "name", "age"])
    renamed = shaping.rename(df, {"id": "user_id", "name": "user_name"})
    assert renamed.columns == ["user_id", "user_name", "age"]
    assert [tuple(r) for r in shaping.project(df, ["id", "name"]).collect()] == [(1, "John"), (2, "Jane")]
    two = spark.createDataFrame([("John", 25), ("Jane", 30)], "name string, age bigint")
    added = shaping.with_constants(two, {"id": 0, "gender": "unknown"})
    assert set(added.columns) == {"name", "age", "id", "gender"}
    assert dict(added.dtypes)["id"] == "bigint"


def test_rename_chain_swap_and_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a bigint, p bigint, `x.y` bigint")
    assert shaping.rename(df, {"a": "p2", "p2": "q", "zz": "w", "x.y": "z"}).columns == ["q", "p", "z"]
    with pytest.raises(ValueError):
        shaping.rename(df, {"a": "p"})


def test_copy_columns_resolves_chains(spark):
    df = spark.createDataFrame([(1, "e", "p")], "id bigint, email string, phone string")
    out = shaping.copy_columns(df, {"contact": "email", "email": "phone", "backup": "contact"})
    assert out.columns == ["id", "email", "phone", "contact", "backup"]
    assert tuple(out.first()) == (1, "p", "p", "e", "e")
    with pytest.raises(ValueError):
        shaping.copy_columns(df, {"x": "missing"})


def test_null_out_cases(spark):
    ddl = "A bigint, B bigint, C bigint, D bigint"
    both = spark.createDataFrame([(None, None, 5, 6)], ddl)
    assert tuple(shaping.null_out(both, ["A", "B"], ["C", "D"]).first()) == (None, None, None, None)
    one = spark.createDataFrame([(1, None, 5, 6)], ddl)
    assert tuple(shaping.null_out(one, ["A", "B"], ["C", "D"]).first()) == (1, None, 5, 6)
    empty = spark.createDataFrame([], ddl)
    out = shaping.null_out(empty, ["A", "B"], ["C", "D"])
    assert out.count() == 0 and out.schema == empty.schema
    with pytest.raises(ValueError):
        shaping.null_out(one, [], ["C"])
    three = shaping.null_out(both, ["A"], ["B", "C", "D"])
    assert tuple(shaping.null_out(three, ["A"], ["B", "C", "D"]).first()) == tuple(three.first())


def test_stack_keeps_nulls_and_duplicates(spark):
    df = spark.createDataFrame([("x", "x"), (None, "y")], "A string, B string")
    got = sorted((r.StackedColumn for r in shaping.stack(df, ["A", "B"]).collect()), key=repr)
    assert got == ["x", "x", "y", None]


def test_union_fills_missing(spark):
    a = spark.createDataFrame([(1, "s")], "k bigint, s string")
    b = spark.createDataFrame([(1, 2.0)], "k bigint, t double")
    got = [tuple(r) for r in shaping.union_all([a, b, a]).collect()]
    assert sorted(got, key=repr) == sorted([(1, "s", None), (1, None, 2.0), (1, "s", None)], key=repr)


def test_check_columns_modes(spark):
    df = spark.createDataFrame([(1, 2)], "col1 bigint, Col2 bigint")
    exact = {r.column: (r.status, r.passed) for r in checks.check_columns(df, ["col1", "col2"]).collect()}
    assert exact == {"col1": ("ok", False), "col2": ("missing", False), "Col2": ("extra", False)}
    sub = checks.check_columns(df, ["col1"], exact=False).collect()
    assert all(r.passed for r in sub)


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.select_holder_columns, plans.SELECT_COLUMNS_SQL),
        (plans.rename_holder_columns, plans.RENAME_COLUMNS_SQL),
        (plans.copy_holder_columns, plans.COPY_COLUMNS_SQL),
        (plans.default_holder_columns, plans.DEFAULT_COLUMNS_SQL),
        (plans.null_out_unreachable_preferences, plans.NULL_OUT_COLUMNS_SQL),
        (plans.stack_holder_contacts, plans.STACK_COLUMNS_SQL),
        (plans.conform_holders, plans.HOLDERS_CONFORM_SQL),
        (plans.project_graph_inputs, plans.EXPRESSION_PROJECTION_SQL),
        (plans.credit_journey_hits, plans.FILTER_ROWS_SQL),
        (plans.customer_touchpoints, plans.CUSTOMER_TOUCHPOINTS_SQL),
        (plans.validate_hit_columns, plans.VALIDATE_COLUMNS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sf01, sql)


def test_split_hits_routes_every_row_once(spark, sf01, scratch_dir):
    out = f"{scratch_dir}/split"
    bad = plans.split_hits(spark, sf01, out)
    clean = plans.clean_hits(spark, out)
    total = spark.read.parquet(f"{sf01}/nav_hits.parquet").count()
    assert bad.count() + clean.count() == total
    assert clean.columns == spark.read.parquet(f"{sf01}/nav_hits.parquet").columns


def test_stack_casts_mixed_types(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y")], "a bigint, b string")
    with pytest.raises(Exception):
        shaping.stack(df, ["a", "b"]).collect()
    got = sorted((r.StackedColumn for r in shaping.stack(df, ["a", "b"], cast="string").collect()), key=repr)
    assert got == ["1", "x", "y", None]

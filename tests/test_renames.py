"""Renamed columns are found by their values, on small tables made for the test."""

import random

import pytest

from tidewater.operators.renames import probable_renames


def found(old, new, **options):
    return {r.new_column: (r.old_column, r.overlap) for r in probable_renames(old, new, **options).collect()}


def test_pairs_follow_values_types_and_names(spark):
    old = spark.createDataFrame([(i, f"n{i}", f"r{i % 4}", i, None) for i in range(100)],
                                "id int, name string, region string, size int, gone string")
    new = spark.createDataFrame([(i, f"n{i}" if i % 4 else f"x{i}", f"r{i % 4}", i, None, f"N{i}") for i in range(40)] * 2,
                                "ID int, `full name` string, area string, width long, hollow string, upper string")
    assert found(old, new) == {"full name": ("name", 0.75), "area": ("region", 1.0)}
    assert found(old, new, least=0.8) == {"area": ("region", 1.0)}
    assert found(old, old) == {} and found(old, new.limit(0)) == {} and found(old.limit(0), new) == {}


def test_sample_measures_large_columns(spark):
    rng = random.Random(2)
    old = spark.createDataFrame([(f"v{i}", rng.choice("ab")) for i in range(30_000)], "a string, b string")
    new = spark.createDataFrame([(f"v{i}",) for i in range(10_000, 35_000)], "c string")
    ((column, overlap),) = found(old, new, sample=2000).values()
    assert column == "a" and overlap == pytest.approx(0.8, abs=0.05) and overlap != 0.8


def test_columns_without_a_hash_are_left_out(spark):
    old = spark.sql("SELECT map('a', 1) AS m, array(1, 2) AS l")
    new = spark.sql("SELECT map('a', 1) AS n, array(1, 2) AS k")
    assert found(old, new) == {"k": ("l", 1.0)}

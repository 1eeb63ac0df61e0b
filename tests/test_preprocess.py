"""Fitted preprocessing: SQL equality, split and fold laws, recipe behaviour and persistence."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, run_sql
from visitlens.operators import models as MD
from visitlens.operators import recipe as RC
from visitlens.operators import resample as RS
from visitlens.plans import preprocess as PP
from visitlens.sources.tables import SCHEMAS


@pytest.mark.parametrize("name,query,sql,key", [
    ("impute_mean", PP.impute_mean, PP.IMPUTE_MEAN_SQL, ["visit_id"]),
    ("novel_levels", PP.novel_levels, PP.NOVEL_LEVELS_SQL, ["visit_id"]),
    ("dummy_encode", PP.dummy_encode, PP.DUMMY_ENCODE_SQL, ["visit_id", "level"]),
    ("drop_zero_variance", PP.drop_zero_variance, PP.DROP_ZERO_VARIANCE_SQL, ["column_name"]),
    ("standardize", PP.standardize, PP.STANDARDIZE_SQL, ["visit_id"]),
])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_preprocessing_equals_sql(spark, mid_dir, odd_dir, name, query, sql, key, folder):
    d = mid_dir if folder == "mid" else odd_dir
    assert_same(query(spark, d), run_sql(d, sql), key)


def test_split_sizes_and_stability(spark, mid_dir):
    a = PP.holdout_split(spark, mid_dir).toPandas()
    n = len(a)
    assert (a["split"] == "train").sum() == int(np.floor(n * 0.75))
    assert a["visit_id"].is_unique
    df = spark.read.parquet(os.path.join(mid_dir, "visits.parquet")).select("visit_id").distinct()
    b = RS.holdout_split(df.repartition(3), "visit_id", 3, 0.75).toPandas()
    c = RS.holdout_split(df.repartition(11), "visit_id", 3, 0.75).toPandas()
    assert dict(zip(b.visit_id, b.split)) == dict(zip(c.visit_id, c.split))
    other = RS.holdout_split(df, "visit_id", 4, 0.75).toPandas()
    assert dict(zip(b.visit_id, b.split)) != dict(zip(other.visit_id, other.split))


def test_folds(spark, mid_dir):
    f = PP.kfold_assign(spark, mid_dir).toPandas()
    sizes = f.groupby("fold").size()
    assert sorted(sizes.index) == [1, 2, 3, 4, 5] and sizes.max() - sizes.min() <= 1
    train = PP.holdout_split(spark, mid_dir).toPandas()
    assert set(f.visit_id) == set(train.visit_id[train.split == "train"])


def test_recipe_on_a_worked_example(spark):
    # Made-up rows. Credits 2, 4, null: the mean 3 fills the gap, and the filled column has deviation 1.
    # "day" is 1 in two of three rows: mean 2/3, deviation sqrt(1/3). "site" is constant and drops out.
    df = spark.createDataFrame([(2.0, "night", "x", 5.0), (4.0, "day", "x", 6.0), (None, "day", "x", 7.0)],
                               "credits double, shift string, site string, y double")
    df = df.withColumn("shift", F.when(F.col("shift") == "day", "z-day").otherwise(F.col("shift")))
    model = RC.VisitRecipe(numericCols=["credits"], categoricalCols=["shift", "site"]).fit(df)
    columns = model.learned()["columns"]
    assert columns[0] == "credits" and len(columns) == 2
    wide = model.derived_columns(df).toPandas().sort_values("y")
    assert np.allclose(wide["credits"], [-1.0, 1.0, 0.0])
    assert np.allclose(wide[columns[1]], np.array([-2.0, 1.0, 1.0]) / 3 / np.sqrt(1 / 3))
    path = os.path.join(tempfile.mkdtemp(prefix="recipe-"), "m")
    model.save(path)
    assert RC.VisitRecipeModel.load(path).learned() == model.learned()


def test_a_column_without_training_values_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "empty double, full double")
    model = RC.VisitRecipe(numericCols=["empty", "full"], categoricalCols=[]).fit(df)
    assert model.learned()["means"]["empty"] is None
    assert model.learned()["columns"] == ["full"]
    assert model.derived_columns(df).count() == 2


def test_levels_have_no_upper_number(spark, tmp_path):
    n = 5000  # made-up visits with as many standings
    rows = spark.range(n).select(F.col("id").alias("visit_id"), F.format_string("s%05d", "id").alias("class_standing"))
    for name, df in (("visits", rows), ("visits_to_score", rows.limit(3).unionByName(spark.createDataFrame(
            [(n + 1, "unseen"), (n + 2, None)], "visit_id long, class_standing string")))):
        fields = {f.name: f.dataType for f in SCHEMAS[name].fields}
        df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in fields.items()])\
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    novel = {r["visit_id"]: r["class_standing"] for r in PP.novel_levels(spark, str(tmp_path)).collect()}
    assert novel[n + 1] == "new" and novel[n + 2] is None and len(novel) == 5
    assert PP.dummy_encode(spark, str(tmp_path)).count() == 5 * (n - 1)


@pytest.mark.parametrize("encoding,size", [("indicators", 5001), ("codes", 2)])
def test_models_take_thousands_of_levels(spark, tmp_path, encoding, size):
    # Made-up rows: 5,000 visitors with 4 visits each, whose label depends on the visitor and on a number.
    rows = spark.range(20_000).select((F.col("id") % 5000).cast("string").alias("who"), (F.col("id") % 7).cast("double").alias("x"))
    rows = rows.withColumn("label", F.col("who").cast("int") % 10 + F.col("x")).repartition(4)
    recipe = RC.VisitRecipe(numericCols=["x"], categoricalCols=["who"], encoding=encoding, scale=encoding == "indicators").fit(rows)
    recipe.save(str(tmp_path / "recipe"))
    recipe = RC.VisitRecipeModel.load(str(tmp_path / "recipe"))
    unseen = spark.createDataFrame([("nobody", 1.0), (None, 1.0)], "who string, x double")
    first, second = recipe.transform(unseen).collect()
    assert first["features"] == second["features"] and first["features"].size == size
    family = "linear" if encoding == "indicators" else "random_forest"
    ready = recipe.transform(rows)
    model = MD.build(family, {"trees": 10, "depth": 8, "penalty": 0.01}).fit(ready)
    error = model.transform(ready).agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    assert error < 0.4 * rows.agg(F.var_pop("label")).first()[0]


def test_level_codes_are_mean_labels(spark):
    rows = spark.createDataFrame([("a", 10.0)] * 20 + [("b", 0.0)] * 20 + [(None, 5.0)], "k string, label double")
    state = RC.VisitRecipe(categoricalCols=["k"], encoding="codes").fit(rows).learned()["codes"]["k"]
    assert state["levels"] == ["a", "b"] and np.allclose(state["means"], [7.5, 2.5, 5.0])


def test_holdout_rows_cannot_change_fitted_state(spark, mid_dir):
    df = PP.split_visits(spark, mid_dir)
    train = df.filter(F.col("split") == "train")
    a = RC.VisitRecipe(numericCols=["term_gpa"], categoricalCols=["gender"]).fit(train).learned()
    shifted = df.withColumn("term_gpa", F.when(F.col("split") == "test", F.lit(99.0)).otherwise(F.col("term_gpa")))
    b = RC.VisitRecipe(numericCols=["term_gpa"], categoricalCols=["gender"]).fit(
        shifted.filter(F.col("split") == "train")).learned()
    assert a == b


def test_align_and_select(spark, mid_dir):
    out = PP.align_features(spark, mid_dir)
    assert out.columns[0] == "visit_id" and all(c.startswith("course_type_") for c in out.columns[1:])
    cols = PP.select_predictors_query(spark, mid_dir).columns
    for banned in ("student_id", "check_out_time", "course_name", "major", "occupancy", "check_in_date"):
        assert banned not in cols

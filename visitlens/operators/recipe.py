"""Fitted preprocessing as a persistable ``pyspark.ml`` estimator.

``VisitRecipe.fit`` learns everything from training rows only, in two
aggregates: means of numeric predictors (NaN as null), the levels of each
categorical predictor, and the mean and sample standard deviation of every
derived column.  ``VisitRecipeModel.transform`` imputes, encodes categories,
drops constant columns and standardises, all in built-in expressions.

Categories are encoded in one of two ways.  ``indicators`` gives a column per
level but the first; a predictor with more than ``WIDE`` levels becomes one
sparse block of the feature vector instead of that many columns.  ``codes``
gives each predictor one number, the mean training label of its level, which
is the order that regression trees need for their splits.  The learned state is
a JSON parameter, so the model is saved and loaded with the usual ``ml``
writers, alone or inside a ``PipelineModel``.
"""

from __future__ import annotations

import json
import math
import re

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEW_LEVEL = "new"
WIDE = 200  # levels beyond which a predictor's indicators are kept as a sparse block
PRIOR_ROWS = 20  # rows of the overall mean that every level's mean label is blended with


def _num(c: str) -> Column:
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def _safe(name: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def impute_expr(c: str, mean) -> Column:
    return F.coalesce(_num(c), F.lit(mean).cast("double"))


def novel_expr(c: str, levels: list[str]) -> Column:
    """Unseen values → 'new'; null stays null."""
    col = F.col(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col.isin(*levels), col).otherwise(F.lit(NEW_LEVEL)) \
        if levels else F.when(col.isNotNull(), F.lit(NEW_LEVEL))


def indicator_names(c: str, levels: list[str]) -> dict[str, str]:
    """Column name per level, unique even under Spark's case-insensitive name resolution."""
    names, seen = {}, set()
    for i, lv in enumerate(sorted(levels)):
        name = f"{c}_{_safe(lv)}"
        if name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        names[lv] = name
    return names


class _RecipeParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric predictors", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical predictors", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "output vector", TypeConverters.toString)
    scale = Param(Params._dummy(), "scale", "standardise derived columns", TypeConverters.toBoolean)

    encoding = Param(Params._dummy(), "encoding", "categories as 'indicators' or 'codes'", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], labelCol="label", featuresCol="features", scale=True,
                         encoding="indicators")


class VisitRecipe(Estimator, _RecipeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Impute → novel levels → indicators → drop constant → standardise → vector."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, labelCol="label", featuresCol="features",
                 scale=True, encoding="indicators"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "VisitRecipeModel":
        nums = self.getOrDefault(self.numericCols)
        cats = self.getOrDefault(self.categoricalCols)
        if self.getOrDefault(self.encoding) == "codes":
            state = fit_state(df, nums, []) | {"codes": level_means(df, cats, self.getOrDefault(self.labelCol))}
        else:
            state = fit_state(df, nums, cats)
        return self._copyValues(VisitRecipeModel(state=json.dumps(state)))


def _levels(df: DataFrame, cats: list[str], label: str | None = None) -> DataFrame:
    """``label`` and (``k``, ``v``), a categorical column and its value, for every row and such column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cats])
    value = F.col(label) if label else F.lit(None)
    return df.select(value.alias("label"), F.explode(pairs).alias("p")).select("label", "p.k", "p.v").where("v is not null")


def level_means(df: DataFrame, cats: list[str], label: str) -> dict[str, dict[str, list]]:
    """Per categorical column its ``levels`` and their mean labels; the last mean is for any other level and for null."""
    overall = df.agg(F.avg(label)).first()[0] or 0.0
    codes = {c: {"levels": [], "means": []} for c in cats}
    if cats:
        mean = (F.sum("label") + F.lit(PRIOR_ROWS * overall)) / (F.count("label") + PRIOR_ROWS)
        found = _levels(df, cats, label).groupBy("k", "v").agg(mean.alias("mean")).orderBy("k", "v").collect()
        for r in found:
            codes[r["k"]]["levels"].append(r["v"])
            codes[r["k"]]["means"].append(r["mean"])
    for c in cats:
        codes[c]["means"].append(overall)
    return codes


def fit_state(df: DataFrame, nums: list[str], cats: list[str]) -> dict:
    """Every learned statistic from two aggregates over the training rows.

    Imputing with the mean leaves the mean unchanged and adds zero squared
    deviations, so the imputed column's sample variance is the observed one
    scaled by (n_obs − 1)/(n − 1).  An indicator with level share p has mean p
    and sample variance n·p(1 − p)/(n − 1).  Hence one moment aggregate over the
    numeric columns and one count per (column, level) give all of impute,
    levels, constant-column detection and standardisation.
    """
    n_all = F.count(F.lit(1)).alias("_n")
    moments = [n_all]
    for c in nums:
        moments += [F.count(_num(c)).alias(f"k_{c}"), F.avg(_num(c)).alias(f"m_{c}"),
                    F.var_samp(_num(c)).alias(f"v_{c}"), F.min(_num(c)).alias(f"lo_{c}"),
                    F.max(_num(c)).alias(f"hi_{c}")]
    mom = df.agg(*moments).first().asDict()
    n = mom["_n"]
    counts: dict[str, dict[str, int]] = {c: {} for c in cats}
    if cats:
        pairs = _levels(df, cats).groupBy("k", "v").count()
        for r in pairs.collect():
            counts[r["k"]][r["v"]] = r["count"]
    state = {"means": {}, "levels": {c: sorted(v) for c, v in counts.items()}, "scale": {}, "columns": [],
             "wide": [c for c in cats if len(counts[c]) > WIDE]}
    for c in nums:
        k, m, v = mom[f"k_{c}"], mom[f"m_{c}"], mom[f"v_{c}"]
        state["means"][c] = m
        constant = k == 0 or mom[f"lo_{c}"] == mom[f"hi_{c}"] or n < 2
        if not constant:
            state["columns"].append(c)
            state["scale"][c] = [m, math.sqrt((v or 0.0) * (k - 1) / (n - 1))]
    for c in cats:
        if c in state["wide"]:
            continue
        names = indicator_names(c, list(counts[c]))
        for level in sorted(counts[c])[1:]:
            p = counts[c][level] / n
            if 0.0 < p < 1.0 and n > 1:
                state["columns"].append(names[level])
                state["scale"][names[level]] = [p, math.sqrt(n * p * (1 - p) / (n - 1))]
    return state


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _num_sql(c: str) -> str:
    return f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL ELSE CAST(`{c}` AS DOUBLE) END"


def derived_sql(state: dict, nums: list[str], cats: list[str]) -> dict[str, str]:
    """SQL text of every derived column: imputed numerics and indicators of marked levels."""
    means = {c: "NULL" if state["means"][c] is None else repr(float(state["means"][c])) for c in nums}
    out = {c: f"coalesce({_num_sql(c)}, CAST({means[c]} AS DOUBLE))" for c in nums}
    for c in cats:
        if c not in state["levels"] or c in state["wide"]:
            continue
        levels = state["levels"][c]
        names = indicator_names(c, levels)
        seen = ", ".join(_sql_str(lv) for lv in levels)
        for level in sorted(levels)[1:]:
            hit = f"`{c}` = {_sql_str(level)}"
            if level == NEW_LEVEL:
                hit = f"({hit} OR (`{c}` IS NOT NULL AND `{c}` NOT IN ({seen})))"
            out[names[level]] = f"CASE WHEN {hit} THEN 1.0D ELSE 0.0D END"
    return out


class VisitRecipeModel(Model, _RecipeParams, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "learned statistics (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, numericCols=None, categoricalCols=None, labelCol="label",
                 featuresCol="features", scale=True, encoding="indicators"):
        super().__init__()
        self._set(**self._input_kwargs)

    def learned(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def derived_columns(self, df: DataFrame) -> DataFrame:
        """The prepared predictor columns (no vector), in training order, as one ``selectExpr``."""
        st = self.learned()
        exprs = derived_sql(st, self.getOrDefault(self.numericCols), self.getOrDefault(self.categoricalCols))
        out = []
        for n in st["columns"]:
            e = exprs[n]
            if self.getOrDefault(self.scale):
                m, s = st["scale"][n]
                e = f"(({e}) - {float(m)!r}D) / {float(s)!r}D" if s else f"(({e}) - {float(m)!r}D)"
            out.append(f"{e} AS `{n}`")
        passthrough = [f"`{c}`" for c in df.columns if c not in st["columns"]]
        return df.selectExpr(*passthrough, *out)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.learned()
        out, names, codes = self.derived_columns(df), list(st["columns"]), st.get("codes", {})
        wide, known = st["wide"] or list(codes), {c: codes[c]["levels"] if codes else st["levels"][c] for c in st["wide"] or codes}
        if wide:
            numbers, values = [f"_level_{c}" for c in wide], [f"_value_{c}" for c in wide]
            for c in wide:  # other levels and nulls get the number after the last
                text = out.withColumn(f"_text_{c}", F.col(c).cast("string"))
                out = StringIndexerModel.from_labels(known[c], f"_text_{c}", f"_level_{c}", handleInvalid="keep").transform(text)
            if codes:
                means = {c: F.from_json(F.lit(json.dumps(codes[c]["means"])), "array<double>") for c in wide}
                out = out.withColumns({v: F.get(means[c], F.col(n).cast("int")) for c, n, v in zip(wide, numbers, values)})
            else:  # the levels' number is known from the columns' metadata, so this reads no rows
                out = OneHotEncoder(inputCols=numbers, outputCols=values).fit(out).transform(out)
            names += values
        assembler = VectorAssembler(inputCols=names, outputCol=self.getOrDefault(self.featuresCol), handleInvalid="keep")
        return assembler.transform(out).drop(*names, *[f"_{part}_{c}" for c in wide for part in ("text", "level")])

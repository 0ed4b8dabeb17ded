"""Models over respondents: segments, age-band imputation, pay prediction.

All three use Spark MLlib pipelines, so feature extraction, training and
scoring run distributed.  Units are each respondent's latest raw row per
wave.  Features are built from raw answers: years of coding parsed to
numbers (with a missing flag), single-choice answers one-hot encoded
(unseen values get their own slot), and multi-select lists as binary
item-presence vectors.  Train/test splits hash the respondent key, so they
are reproducible and need no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.functions.lists import listed_items
from wavekit.functions.parsing import parse_experience
from wavekit.operators.pay import pay_value
from wavekit.operators.submissions import latest_raw
from wavekit.spec import AGE_BAND_LABELS, DEFAULT_SPEC, SurveySpec

CATEGORICAL = ("MainBranch", "EdLevel", "Country", "OrgSize", "RemoteWork")
LISTS = ("Employment", "DevType", "LanguageHaveWorkedWith", "DatabaseHaveWorkedWith")
YEARS = ("YearsCode", "YearsCodePro")


def holdout_flag(spec: SurveySpec = DEFAULT_SPEC, seed: int = 11, share: float = 0.2) -> F.Column:
    """True for a reproducible ``share`` of respondents, by key hash."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(spec.wave_column), F.col(spec.id_column)), F.lit(1_000_000))
    return h < F.lit(int(share * 1_000_000))


def feature_frame(units: DataFrame, categorical, lists, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Add parsed years, missing flags and item arrays used by the pipelines."""
    cols = {}
    for c in YEARS:
        n = parse_experience(c, spec.experience_phrases, spec.na_tokens)
        cols[f"{c}_n"] = F.coalesce(n, F.lit(-1.0))
        cols[f"{c}_missing"] = n.isNull().cast("double")
    for c in lists:
        cols[f"{c}_items"] = F.coalesce(
            listed_items(c, spec.list_separator, spec.na_tokens), F.array().cast("array<string>")
        )
    for c in categorical:
        cols[c] = F.coalesce(F.col(c), F.lit("<NULL>"))
    return units.withColumns(cols)


def feature_stages(categorical, lists, extra_numeric=()):
    stages, inputs = [], [f"{c}_n" for c in YEARS] + [f"{c}_missing" for c in YEARS] + list(extra_numeric)
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        inputs.append(f"{c}_vec")
    for c in lists:
        stages.append(CountVectorizer(inputCol=f"{c}_items", outputCol=f"{c}_vec", binary=True, minDF=1.0, vocabSize=2**31 - 1))
        inputs.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def _units(waves: dict[str, DataFrame], columns, spec: SurveySpec) -> DataFrame:
    return latest_raw(waves, tuple(columns), spec)


# ------------------------------------------------------------------ segments

def respondent_segments(waves: dict[str, DataFrame], k: int = 6, seed: int = 7, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """K-means segments of respondents by stack and experience."""
    lists = ("LanguageHaveWorkedWith", "DatabaseHaveWorkedWith", "WebframeHaveWorkedWith")
    units = feature_frame(_units(waves, (*YEARS, *lists), spec), (), lists, spec)
    stages = feature_stages((), lists)
    stages[-1] = VectorAssembler(inputCols=stages[-1].getInputCols(), outputCol="raw_features")
    stages += [
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(units)
    return model.transform(units).select(spec.wave_column, spec.id_column, F.col("segment").cast("int"))


# ------------------------------------------------------------- age imputation

# Age doesn't grow evenly with years of coding, so each answer to those questions
# also has a weight of its own.
AGE_CATEGORICAL = (*CATEGORICAL, *YEARS)


def age_units(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    columns = ("Age", *YEARS, *CATEGORICAL, *LISTS, "CompYearly")
    units = feature_frame(_units(waves, columns, spec), AGE_CATEGORICAL, LISTS, spec)
    return units.withColumn("labelled", F.coalesce(F.col("Age").isin(*AGE_BAND_LABELS), F.lit(False)))


def fit_age_model(train: DataFrame):
    """A multinomial regression: each pass over the rows costs only the answers they hold."""
    stages = feature_stages(AGE_CATEGORICAL, LISTS)
    stages.insert(0, StringIndexer(inputCol="Age", outputCol="label", stringOrderType="alphabetAsc"))
    stages.append(LogisticRegression(family="multinomial", regParam=0.03, maxIter=50, labelCol="label", featuresCol="features"))
    return Pipeline(stages=stages).fit(train)


def _predicted_label(model, scored: DataFrame) -> F.Column:
    labels = model.stages[0].labels
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    return mapping[F.col("prediction")]


def age_band_imputation(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Predicted age band for respondents who gave none, trained on those who did.

    Training uses the 80 % of labelled respondents outside the hash holdout,
    leaving the rest for measuring accuracy.
    """
    units = age_units(waves, spec).persist()
    train = units.where(F.col("labelled") & ~holdout_flag(spec))
    model = fit_age_model(train)
    unlabelled = units.where(~F.col("labelled")).drop("labelled")
    out = _score_unlabelled(model, unlabelled)
    return out.select(spec.wave_column, spec.id_column, "predicted_age")


def _score_unlabelled(model, unlabelled: DataFrame) -> DataFrame:
    """Apply the fitted stages after the label indexer to rows without a label."""
    df = unlabelled
    for stage in model.stages[1:]:
        df = stage.transform(df)
    return df.withColumn("predicted_age", _predicted_label(model, df))


def age_model_accuracy(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC):
    """(accuracy, majority share) on the labelled holdout."""
    units = age_units(waves, spec).where("labelled").persist()
    model = fit_age_model(units.where(~holdout_flag(spec)))
    test = _score_unlabelled(model, units.where(holdout_flag(spec)))
    stats = test.agg(
        F.avg((F.col("predicted_age") == F.col("Age")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    ).first()
    top = test.groupBy("Age").count().orderBy(F.desc("count")).first()["count"]
    return stats["acc"], top / stats["n"]


# --------------------------------------------------------------- pay model

def pay_units(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Latest rows with pay (NULL when absent or not positive) and experience features."""
    units = feature_frame(_units(waves, ("CompYearly", *YEARS), spec), (), (), spec)
    pay = pay_value("CompYearly")
    log_years = {
        f"{c}_log": F.log1p(F.greatest(F.col(f"{c}_n"), F.lit(0.0))) for c in YEARS
    }
    return units.withColumns(log_years).withColumn("pay", F.when(pay > 0, pay.cast("double")))


# Pay follows experience roughly log-linearly; richer one-hot features overfit
# small samples without improving held-out fit, so the model stays lean.
PAY_NUMERIC = tuple(f"{c}_log" for c in YEARS)


def fit_pay_model(train: DataFrame):
    stages = feature_stages((), (), extra_numeric=PAY_NUMERIC)
    stages.append(LinearRegression(featuresCol="features", labelCol="log_pay"))
    return Pipeline(stages=stages).fit(train.withColumn("log_pay", F.log("pay")))


def compensation_model(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Predicted yearly pay for every respondent, from a log-pay regression."""
    units = pay_units(waves, spec).persist()
    model = fit_pay_model(units.where(F.col("pay").isNotNull() & ~holdout_flag(spec)))
    scored = model.transform(units)
    return scored.select(spec.wave_column, spec.id_column, F.exp("prediction").alias("predicted_pay"))


def pay_model_r2(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> float:
    """Coefficient of determination of log predicted pay on the holdout."""
    units = pay_units(waves, spec).where(F.col("pay").isNotNull()).persist()
    model = fit_pay_model(units.where(~holdout_flag(spec)))
    test = model.transform(units.where(holdout_flag(spec)).withColumn("log_pay", F.log("pay")))
    stats = test.agg(
        F.sum((F.col("log_pay") - F.col("prediction")) ** 2).alias("sse"),
        F.var_pop("log_pay").alias("v"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return 1.0 - stats["sse"] / (stats["v"] * stats["n"])


"""All waves as one long table of answers, whatever columns a wave has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.functions.lists import split_items
from wavekit.operators.profile import column_catalog
from wavekit.operators.submissions import latest_raw
from wavekit.sources.waves import renamed
from wavekit.spec import DEFAULT_SPEC, SurveySpec

#: The codebook's selector for questions whose answers are lists.
MULTIPLE_CHOICE = "MAVR"


def question_texts(codebook: DataFrame, waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """(SurveyYear, question, question_text, is_list) of the stored columns that the codebook describes.

    Columns are looked up by their stored name, and named as in later waves; of
    several entries the one with the smallest qid counts.
    """
    later = [(w, old, new) for w in waves for old, new in spec.renames_for(w).items()]
    names = codebook.sparkSession.createDataFrame(later, "wave string, column_name string, later string")
    stored = column_catalog(codebook.sparkSession, waves).select("wave", "column_name").join(names, ["wave", "column_name"], "left")
    entries = codebook.groupBy("wave", F.col("qname").alias("column_name")).agg(
        F.min_by(F.struct("question", "selector"), "qid").alias("entry"))
    return stored.join(entries, ["wave", "column_name"]).select(
        F.col("wave").alias(spec.wave_column), F.coalesce("later", "column_name").alias("question"),
        F.col("entry.question").alias("question_text"), (F.col("entry.selector") == MULTIPLE_CHOICE).alias("is_list"))


def tidy_answers(codebook: DataFrame, waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per respondent, question and item of the latest answers, with the question's wording.

    Every stored column is a question.  Answers to multiple choice questions are
    split into items, all others are one item.  The codebook is joined to answers
    after they have become rows; being small, it is broadcast.
    """
    wv, rid = spec.wave_column, spec.id_column
    fixed = {rid, spec.time_column}
    questions = list(dict.fromkeys(c for w, df in waves.items() for c in renamed(df, w, spec).columns if c not in fixed))
    latest = latest_raw(waves, questions, spec)
    pairs = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("answer")) for q in questions])
    answers = latest.select(wv, rid, F.inline(pairs)).where(F.col("answer").isNotNull() & ~F.col("answer").isin(*spec.na_tokens))
    items = F.when(F.col("is_list"), F.array_distinct(split_items("answer", spec.list_separator))).otherwise(F.array("answer"))
    return answers.join(question_texts(codebook, waves, spec), [wv, "question"], "left").select(
        wv, rid, "question", F.explode(items).alias("item"), "question_text")

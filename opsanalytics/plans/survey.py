"""Survey reshaping, film-style correlation studies and release-year extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from opsanalytics.functions.text import question_stem, release_year
from opsanalytics.operators.ranking import encode_categories
from opsanalytics.operators.relational import reconcile_counts
from opsanalytics.operators.stats import pearson_matrix, strong_pairs
from opsanalytics.sources.files import export_report
from opsanalytics.sources.tables import write_table


def survey_long(wide: DataFrame, respondent: str, ids: Sequence[str]) -> DataFrame:
    """One row per given answer: ids, question, its stem and the answer text."""
    questions = [c for c in wide.columns if c not in {respondent, *ids}]
    cast = wide.select(respondent, *ids, *[F.col(f"`{q}`").cast("string").alias(q) for q in questions])
    long = cast.unpivot([respondent, *ids], questions, "question", "answer")
    return long.where(F.col("answer").isNotNull()).withColumn("stem", question_stem("question"))


def survey_summary(wide: DataFrame, respondent: str, ids: Sequence[str], folder: str) -> DataFrame:
    """Long survey report with respondent counts per stem and per answer.

    Distinct counts cannot run over a window, so they are grouped and joined
    back.  The report is computed once and stored as ``answers`` below
    ``folder``; ``row_count_check`` tells whether joining the counts changed the
    number of rows, and ``report`` holds the headed export.
    """
    long = survey_long(wide, respondent, ids)
    per_stem = long.groupBy("stem").agg(F.count_distinct(respondent).alias("stem_respondents"))
    per_answer = long.groupBy("question", "answer").agg(F.count_distinct(respondent).alias("answer_respondents"))
    report = (long.join(per_stem, "stem", "left").join(per_answer, ["question", "answer"], "left")
              .select(respondent, *ids, "question", "stem", "answer", "stem_respondents", "answer_respondents"))
    stored = write_table(report, f"{folder}/answers")
    write_table(reconcile_counts(long, stored), f"{folder}/row_count_check")
    export_report(stored, f"{folder}/report", "csv")
    return stored


def strong_correlations(films: DataFrame, numeric: Sequence[str], text: Sequence[str],
                        threshold: float = 0.5, column: str | None = None) -> DataFrame:
    """Column pairs whose Pearson r exceeds ``threshold`` after coding text columns.

    Incomplete rows are dropped first; text columns become their position
    among sorted distinct values; self-pairs and both orders are listed.  ``column`` keeps the pairs of one column.
    """
    complete = films.select(*numeric, *text).na.drop(how="any")
    coded = encode_categories(complete, list(text))
    cols = [*numeric, *text]
    matrix = pearson_matrix(coded.select(*numeric, *[F.col(f"{t}_code").alias(t) for t in text]), cols)
    return strong_pairs(matrix, threshold, column)


def release_year_tokens(df: DataFrame, key: str, col: str = "released") -> DataFrame:
    """Release-year token of free-text release strings, and the year when the token is one."""
    token = release_year(col)
    return df.select(key, col, token.alias("year_token"),
                     F.when(token.rlike(r"^[0-9]{4}$"), token.cast("int")).alias("release_year"))

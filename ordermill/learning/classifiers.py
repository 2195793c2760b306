"""Predict missing labels from text: salutations from first names and projects from test case descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from ordermill.config.layout import Layout
from ordermill.functions.sql import comma_join, literal, is_in, quoted
from ordermill.functions.text import is_blank
from ordermill.operators.cases import CASE_KEY, HEADER_ROW_MARKER
from ordermill.operators.records import (
    PENSION_FIELDS,
    RECORD_ORDER,
    extract_record_fields,
)
from ordermill.operators.skew import lookup_join, salted_join
from ordermill.sources.scratch import checkpointed

# Additive smoothing applied to every (token, label) count.
SMOOTHING = 0.1

SALUTATIONS = ("1", "2")
MAX_SUFFIX_LENGTH = 4

# Split train/test on the last digit of the pension number, so all records of a pension fall in the same set.
IS_HELD_OUT = "substr(prnr, -1) IN ('0', '1')"


def classify(
    df: DataFrame, tokens_expr: str, label_expr: str, default: str | None = None
) -> DataFrame:
    """Add a `predicted` column with the naive Bayes prediction of `label_expr` from the array `tokens_expr`.

    The model is trained on rows whose `row_role` is `train`. It is a DataFrame of counts by token and label, and
    scoring is a join, so neither the vocabulary nor the label set is limited in size. A row's candidate labels are those
    seen with at least one of its tokens, and ties go to the lowest label. Rows with only unseen tokens get the most
    frequent label, or `default` if there are no training rows.
    """
    with_tokens = df.selectExpr("*", f"sort_array({tokens_expr}) AS tokens")
    tokenized = checkpointed(
        with_tokens.selectExpr("*", "unhex(sha2(to_json(tokens), 256)) AS bag")
    )
    train_df = tokenized.filter("row_role = 'train'").selectExpr(
        f"{label_expr} AS label", "tokens"
    )
    token_counts = checkpointed(
        train_df.selectExpr("label", "explode(tokens) AS token")
        .groupBy("token", "label")
        .count()
    )
    label_stats = checkpointed(
        train_df.groupBy("label").agg(
            expr("count(*) AS rows"), expr("sum(size(tokens)) AS total")
        )
    )
    vocab_size = token_counts.select("token").distinct().count()
    majority_class = label_stats.orderBy(desc("rows"), "label").first()

    # All tokens never seen with a label contribute the same term, so only observed (token, label) pairs need summing.
    bag_tokens = (
        tokenized.select("bag", "tokens")
        .distinct()
        .selectExpr("bag", "explode(tokens) AS token")
    )
    min_label_per_token = token_counts.groupBy("token").agg(
        expr("min(label) AS label"), lit(1).alias("known")
    )
    likelihood_terms = (
        salted_join(
            bag_tokens,
            token_counts.join(min_label_per_token, ["token", "label"], "left"),
            ["token"],
            ["bag"],
        )
        .groupBy("bag", "label")
        .agg(
            expr(f"sum(bigint(1e9 * log1p(count / {SMOOTHING}D))) / 1e9 AS evidence"),
            expr("sum(known) AS known"),
        )
    )
    score_expr = f"ln(rows) + evidence - sum(known) OVER (PARTITION BY bag) * ln(total / {SMOOTHING}D + {vocab_size})"
    best_labels = (
        lookup_join(likelihood_terms, label_stats, ["label"], ["bag"])
        .selectExpr("bag", "label", f"{score_expr} AS score")
        .groupBy("bag")
        .agg(expr("min(struct(-score, label)).label AS best"))
    )
    prediction_expr = f"coalesce(best, {literal(majority_class.label if majority_class else default)}) AS predicted"
    input_columns = [quoted(name) for name in df.columns]
    return salted_join(
        tokenized.drop("tokens"), best_labels, ["bag"], input_columns, "left"
    ).selectExpr(*input_columns, prediction_expr)


def predict_salutations(segments: DataFrame, layout: Layout) -> DataFrame:
    """Predict a salutation from each pension's latest first name. Suffix features generalize to unseen names."""
    role_expr = f"if({is_in('anrede', SALUTATIONS)}, if({IS_HELD_OUT}, 'test', 'train'), 'repair')"
    payees = (
        extract_record_fields(
            segments, layout, **PENSION_FIELDS, vorname="11.vorname", anrede="11.anrede"
        )
        .filter("anrede IS NOT NULL")
        .groupBy(*PENSION_FIELDS)
        .agg(expr(f"max_by(struct(vorname, anrede), {RECORD_ORDER}) AS latest"))
        .select(*PENSION_FIELDS, "latest.*")
        .selectExpr("*", f"{role_expr} AS row_role")
    )
    name_expr = "lower(trim(vorname))"
    suffix_exprs = (
        f"concat('{length}:', right({name_expr}, {length}))"
        for length in range(1, MAX_SUFFIX_LENGTH + 1)
    )
    return classify(
        payees,
        f"array(concat('name:', {name_expr}), {comma_join(suffix_exprs)})",
        "anrede",
        default=SALUTATIONS[0],
    )


def suggest_projects(cases: DataFrame) -> DataFrame:
    """Predict a project for each test case with a description, using all of its words. Every fifth row is held out."""
    role_expr = "CASE WHEN projekt IS NULL THEN 'fill' WHEN row_no % 5 = 0 THEN 'test' ELSE 'train' END"
    described_cases = (
        cases.filter(
            f"NOT {is_blank('beschreibung')} AND nr IS DISTINCT FROM '{HEADER_ROW_MARKER}'"
        )
        .selectExpr(*CASE_KEY, "nullif(trim(projekt), '') AS projekt", "beschreibung")
        .selectExpr("*", f"{role_expr} AS row_role")
    )
    tokens_expr = "regexp_extract_all(lower(upper(beschreibung)), '[^ ]+', 0)"
    return classify(described_cases, tokens_expr, "projekt").drop("beschreibung")

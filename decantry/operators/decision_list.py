"""Decision list classifier for categorical features, built from default and exception rules.

Each rule condition (``cue``) predicts the most frequent class of the rows it matches. A row's
default comes from the first of its default conditions that was seen in training. A more specific
condition overrides it only if a statistically significant majority of its rows has another class,
which keeps noise from making the result worse than the defaults alone.

Training takes one pass, and the model is a human-readable table of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName, as_column
from decantry.operators.aggregates import row_count, summarize
from decantry.operators.joins import join_to_parents
from decantry.operators.projection import explode_records, record
from decantry.operators.skew import salted_join
from decantry.session import checkpoint_rows

# Z-score for a one-sided 95% lower confidence bound on a proportion.
_WILSON_Z_SCORE = 1.645
_KIND_COLUMN = "_kind"


def cue(name: str, *values: ColumnOrName) -> Column:
    """Encode a combination of values as a rule condition. Null is treated as a distinct value."""
    parts = F.array(F.lit(name), *(as_column(value).cast("string") for value in values))
    return F.to_json(parts)


@dataclass(frozen=True)
class RuleConditions:
    """Rule conditions that depend only on ``features``, evaluated once per feature combination."""

    features: Sequence[str]
    defaults: Sequence[Column]
    exceptions: Sequence[Column]

    def each(self) -> Column:
        """Explode into one row per ``cue``, with each default's rank as ``fallback``.

        A catch-all condition is appended as the last default.
        """
        defaults = [*self.defaults, cue("any")]
        default_records = [
            record(cue=condition, fallback=rank)
            for rank, condition in enumerate(defaults)
        ]
        return explode_records(
            default_records
            + [record(cue=condition, fallback=None) for condition in self.exceptions]
        )


def learn_decision_list(
    training_df: DataFrame,
    conditions: RuleConditions,
    label_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Learn the ``decision`` and support statistics of each default and significant exception."""
    vote_count = F.sum(weight) if weight else row_count()
    grouped_df = summarize(
        training_df.dropna(subset=[label_col]),
        [*conditions.features, label_col],
        votes=vote_count,
    )
    conditions_df = grouped_df.select(label_col, "votes", conditions.each())
    votes_df = summarize(
        conditions_df, ["cue", "fallback", label_col], votes=F.sum("votes")
    )
    rules_df = summarize(
        votes_df,
        ["cue", "fallback"],
        decision=F.expr(f"min_by(`{label_col}`, (-votes, `{label_col}`))"),
        agreeing=F.max("votes"),
        support=F.sum("votes"),
    )
    lower_bound = _wilson_lower_bound(F.expr("agreeing / support"), F.col("support"))
    return rules_df.withColumn("proven", lower_bound).filter(
        "fallback IS NOT NULL OR proven > 0.5"
    )


def apply_decision_list(
    df: DataFrame, conditions: RuleConditions, model_df: DataFrame, output_col: str
) -> DataFrame:
    """Append the prediction as ``output_col`` with its ``confidence``; nulls for an empty model."""
    keyed_df = df.withColumn(_KIND_COLUMN, F.struct(*conditions.features))
    features_df = checkpoint_rows(keyed_df.select(_KIND_COLUMN).distinct()).select(
        _KIND_COLUMN, f"{_KIND_COLUMN}.*"
    )
    conditions_df = features_df.select(_KIND_COLUMN, conditions.each()).drop("fallback")
    matched_rules_df = join_to_parents(
        conditions_df, model_df, ["cue"], row_id=[_KIND_COLUMN]
    )
    prediction_sql = (
        "struct(proven, decision, (agreeing + 1) / (support + 2) AS confidence)"
    )
    predictions_df = summarize(
        matched_rules_df,
        [_KIND_COLUMN],
        usual=F.expr(f"min_by({prediction_sql}, fallback)"),
        # The list is bounded: at most one entry per condition of a row.
        exceptions=F.expr(
            f"collect_list({prediction_sql}) FILTER (WHERE fallback IS NULL)"
        ),
    ).selectExpr(
        _KIND_COLUMN,
        "coalesce(array_max(filter(exceptions, other -> other.decision != usual.decision)),"
        " array_max(array_append(exceptions, usual))) AS best",
    )
    return salted_join(keyed_df, predictions_df, [_KIND_COLUMN], "left").select(
        *df.columns, F.col("best.decision").alias(output_col), "best.confidence"
    )


def _wilson_lower_bound(proportion: Column, sample_size: Column) -> Column:
    """Return the lower bound of the Wilson score interval for an observed proportion."""
    correction = _WILSON_Z_SCORE**2 / sample_size
    margin = _WILSON_Z_SCORE * F.sqrt(
        (proportion * (1 - proportion) + correction / 4) / sample_size
    )
    return (proportion + correction / 2 - margin) / (1 + correction)

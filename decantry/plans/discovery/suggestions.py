"""Train on rule-classified vehicles to suggest values for the vehicles that no rule matches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.functions.text import slice_text
from decantry.operators.aggregates import count_rows, summarize, value_counts
from decantry.operators.decision_list import (
    RuleConditions,
    cue,
    apply_decision_list,
    learn_decision_list,
)
from decantry.operators.joins import lookup
from decantry.operators.text_classifier import predict_text_class, train_text_classifier
from decantry.plans.discovery.vin_rules import DESCRIPTOR_POSITIONS
from decantry.plans.load.vehicles import (
    get_classified_vehicles,
    get_deduplicated_vehicles,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import UNKNOWN_CODE, VEHICLE_TYPE_MAP
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import write_table

log = logging.getLogger(__name__)

# One in this many classified vehicles is held out from training to measure accuracy.
_HOLDOUT_MODULUS = 5
# Use a spelling's majority label if VIN rules label enough of its vehicles and at least 80% agree.
_HIGH_CONFIDENCE_CONDITION = (
    "labelled_vehicles >= 30 AND 5 * its_votes >= 4 * labelled_vehicles"
)


def _build_vehicle_features(*exception_columns: str) -> RuleConditions:
    """Build default conditions on make and model, with overrides on ``exception_columns``."""
    make, model = F.upper("make"), F.upper("model")
    return RuleConditions(
        features=["make", "model", *exception_columns],
        defaults=[
            cue("make and model", "make", "model"),
            cue("model", model),
            cue("make", make),
        ],
        exceptions=[cue(column, make, model, column) for column in exception_columns],
    )


def predict_unknown_powertrain(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict a powertrain for every vehicle from its make, model, year, type and VIN characters.

    Writes the model to ``powertrain_model``, the saved model's predictions to
    ``powertrain_proposals``, and its holdout accuracy to ``powertrain_accuracy``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    vin_features = {
        f"vin_{pos}": slice_text("vin", pos - 1, pos) for pos in DESCRIPTOR_POSITIONS
    }
    conditions = _build_vehicle_features(
        "year_built", "source_vehicle_type", *vin_features
    )
    classified = get_classified_vehicles(SourceCatalog(spark, data_dir)).withColumns(
        vin_features
    )
    vehicles = checkpoint_rows(
        classified.selectExpr(
            "vin",
            "CASE WHEN powertrain_source = 'UNKNOWN' THEN 'PREDICT'"
            f" WHEN source_isn % {_HOLDOUT_MODULUS} = 0 THEN 'TEST' ELSE 'TRAIN' END AS split_name",
            "if(powertrain_source = 'UNKNOWN', NULL, powertrain_code) AS known_code",
            *conditions.features,
        )
    )
    trained_model = learn_decision_list(
        vehicles.filter("split_name = 'TRAIN'"), conditions, "known_code"
    )
    model = write_table(trained_model, output_dir, "powertrain_model")
    predictions = apply_decision_list(
        vehicles, conditions, model, "predicted_code"
    ).drop(*conditions.features)
    proposals = write_table(predictions, output_dir, "powertrain_proposals")

    holdout = proposals.filter("split_name = 'TEST'")
    metrics = count_rows(holdout, correct=F.expr("predicted_code = known_code"))
    metrics = metrics.selectExpr("*", "try_divide(correct, row_count) AS accuracy")
    log.info(
        "on held-out vehicles: %s",
        write_table(metrics, output_dir, "powertrain_accuracy").first(),
    )
    return proposals


def suggest_type_mappings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Suggest a standard type for each legacy code from its vehicles' make, model and year.

    Suggestions for unmapped codes are written to ``proposed_type_mappings``.
    """
    catalog = SourceCatalog(spark, data_dir)
    vehicles = get_deduplicated_vehicles(catalog).withColumnRenamed(
        "source_vehicle_type", "source_type"
    )
    with_source_type = vehicles.dropna(subset=["source_type"])
    conditions = _build_vehicle_features("year_built")
    feature_counts = value_counts(
        with_source_type, ["source_type", *conditions.features], "vehicles"
    )
    mappings = catalog.stored(VEHICLE_TYPE_MAP).withColumnRenamed(
        "type_code", "mapped_type"
    )
    feature_counts = checkpoint_rows(
        lookup(feature_counts, mappings, ["source_type"], ["mapped_type"])
    )

    training_data = feature_counts.filter(F.col("mapped_type") != UNKNOWN_CODE)
    model = learn_decision_list(
        training_data, conditions, "mapped_type", weight="vehicles"
    )
    predictions = apply_decision_list(feature_counts, conditions, model, "guess")
    group_keys = ["source_type", "mapped_type"]
    suggestions = summarize(
        summarize(predictions, [*group_keys, "guess"], votes=F.sum("vehicles")),
        group_keys,
        vehicles=F.sum("votes"),
        suggested_type=F.expr("min_by(guess, (-votes, guess))"),
        agreement=F.expr("max(votes) FILTER (WHERE guess IS NOT NULL) / sum(votes)"),
    )
    suggestions = checkpoint_rows(suggestions)
    proposals = suggestions.filter("mapped_type IS NULL AND suggested_type IS NOT NULL")
    proposals = proposals.selectExpr("source_type", "suggested_type AS type_code")
    write_table(proposals, resolve_output_dir(spark, out_dir), "proposed_type_mappings")
    return suggestions.select(
        "source_type", "vehicles", "mapped_type", "suggested_type", "agreement"
    )


def learn_fuel_spellings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Suggest a powertrain for each unrecognised fuel text and write it to ``fuel_spellings``.

    Vehicles that match a VIN rule provide the training labels. Rare spellings, mostly typos,
    are classified by the character trigrams they share with more common ones.
    """
    vehicles = get_classified_vehicles(SourceCatalog(spark, data_dir)).selectExpr(
        "source_fuel_desc AS fuel_desc",
        "text_class",
        "if(rule_id IS NULL, NULL, powertrain_code) AS label",
    )
    label_counts = checkpoint_rows(
        value_counts(vehicles.dropna(subset=["fuel_desc"]), vehicles.columns, "votes")
    )

    labelled_filter = "FILTER (WHERE label IS NOT NULL)"
    spellings = summarize(
        label_counts.filter("text_class IS NULL"),
        ["fuel_desc"],
        vehicles=F.sum("votes"),
        labelled_vehicles=F.expr("sum(if(label IS NULL, 0, votes))"),
        commonest=F.expr(f"min_by(label, (-votes, label)) {labelled_filter}"),
        its_votes=F.expr(f"max(votes) {labelled_filter}"),
    )
    model = train_text_classifier(label_counts, "fuel_desc", "label", weight="votes")
    confident_label = F.when(F.expr(_HIGH_CONFIDENCE_CONDITION), F.col("commonest"))
    suggestions = predict_text_class(
        spellings, model, "fuel_desc", "suggested_code", confident_label
    ).drop("commonest", "its_votes")
    return write_table(
        suggestions, resolve_output_dir(spark, out_dir), "fuel_spellings"
    )

"""Learn the class of short texts from their spelling, with multinomial logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions.text import character_ngrams
from decantry.operators.aggregates import summarize
from decantry.session import resolve_output_dir

# Every piece of text is hashed to one of so many weights per class, so no vocabulary is kept.
NUM_FEATURES = 1 << 14

_NGRAM_LENGTH = 3
_ITERATIONS = 30
# Weights are pulled towards zero as if by this many rows, so that rare pieces count for little.
_PRIOR_ROWS = 1.0


def train_text_classifier(
    examples: DataFrame,
    text: str,
    label: str,
    weight: str,
    features: int = NUM_FEATURES,
) -> PipelineModel | None:
    """Fit a model on the labelled rows, each standing for ``weight``; None if there are none."""
    labelled = examples.dropna(subset=[label])
    sizes = summarize(labelled, [label], size=F.sum(weight)).collect()
    if not sizes:
        return None
    classes = sorted(row[label] for row in sizes)
    stages = [
        HashingTF(
            inputCol="_pieces", outputCol="_counts", numFeatures=features, binary=True
        ),
        LogisticRegression(
            featuresCol="_counts",
            labelCol="_class",
            weightCol=weight,
            predictionCol="_predicted_class",
            rawPredictionCol="_margins",
            probabilityCol="_probabilities",
            family="multinomial",
            maxIter=_ITERATIONS,
            regParam=_PRIOR_ROWS / sum(row.size for row in sizes),
            standardization=False,
        ),
        IndexToString(
            inputCol="_predicted_class", outputCol="_predicted", labels=classes
        ),
    ]
    place = F.array_position(F.lit(classes), F.col(label)) - 1
    examples = _with_ngrams(labelled, text).withColumn("_class", place)
    hashing, regression, naming = Pipeline(stages=stages).fit(examples).stages
    # A freshly fitted model of two classes holds on to the session, which tasks cannot always be
    # sent. One that is read back does not.
    folder = resolve_output_dir(examples.sparkSession)
    regression.save(folder)
    return PipelineModel([hashing, LogisticRegressionModel.load(folder), naming])


def predict_text_class(
    rows: DataFrame, model: PipelineModel | None, text: str, name: str, known: Column
) -> DataFrame:
    """Append as ``name`` the ``known`` class, else the likeliest; nulls without a model.

    ``confidence`` is the probability that the model gives to that class.
    """
    if model is None:
        predicted = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
        return rows.withColumns({name: predicted, "confidence": confidence})
    chosen = F.coalesce(known, "_predicted")
    place = F.array_position(F.lit(model.stages[-1].getLabels()), chosen).cast("int")
    confidence = F.element_at(vector_to_array(F.col("_probabilities")), place)
    return model.transform(_with_ngrams(rows, text)).select(
        *rows.columns, chosen.alias(name), confidence.alias("confidence")
    )


def _with_ngrams(rows: DataFrame, text: str) -> DataFrame:
    framed = F.concat(F.lit("^"), F.upper(text), F.lit("$"))
    return rows.withColumn("_pieces", character_ngrams(framed, _NGRAM_LENGTH))

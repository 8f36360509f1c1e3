"""Text classification and regression models trained on hashed term features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    sha2,
    sqrt,
    substring,
    var_pop,
    when,
)

from newsloom.functions.columns import large_literal
from newsloom.functions.text import terms
from newsloom.operators.stages import cached

FEATURES = 2**15


def is_held_out(content: Column | str) -> Column:
    """Flag 3/16 of contents as the holdout set by hash, so duplicates stay in the same split."""
    return substring(sha2(content, 256), 1, 1).isin("0", "1", "2")


def fit_classifier(
    train_df: DataFrame,
    text_col: Column | str,
    label_col: str,
    fallback: str | None = None,
    width: int = FEATURES,
) -> PipelineModel:
    """Fit a Naive Bayes classifier with balanced class weights to improve recall on rare classes.

    The model stores ``width`` weights per class, so reduce it when there are thousands of classes.
    If there are no labelled rows, the model always predicts ``fallback``.
    """
    labelled = train_df.filter(col(label_col).isNotNull())
    class_counts = dict(labelled.groupBy(label_col).count().collect())
    if not class_counts:
        return _constant_model(
            "NULL" if fallback is None else f"'{fallback}'", "string"
        )
    classes = sorted(class_counts)
    weights = [
        sum(class_counts.values()) / len(classes) / class_counts[name]
        for name in classes
    ]
    index = (
        array_position(large_literal(classes, "array<string>"), col(label_col)) - 1
    ).cast("int")
    examples = labelled.select(
        terms(text_col).alias("_terms"),
        index.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        ),
        large_literal(weights, "array<double>")[index].alias("weight"),
    )
    feature_stages = _feature_stages(width)
    naive_bayes = NaiveBayes(
        featuresCol="_features",
        weightCol="weight",
        predictionCol="_class",
        rawPredictionCol="",
        probabilityCol="",
        smoothing=0.5,
    )
    model = naive_bayes.fit(PipelineModel(feature_stages).transform(examples))
    label_converter = IndexToString(
        inputCol="_class", outputCol="predicted", labels=classes
    )
    return PipelineModel([*feature_stages, model, label_converter])


def fit_scorer(
    train_df: DataFrame, text_col: Column | str, label_col: str, max_iter: int = 10
) -> PipelineModel:
    """Fit ridge regression with a penalty scaled by 1/n. Without labelled rows, it predicts 0."""
    labelled = train_df.filter(col(label_col).isNotNull())
    num_examples = labelled.count()
    if not num_examples:
        return _constant_model("0", "double")
    stages = _feature_stages(FEATURES)
    ridge = LinearRegression(
        featuresCol="_features",
        labelCol=label_col,
        predictionCol="predicted",
        regParam=0.3 / num_examples,
        standardization=False,
        maxIter=max_iter,
    )
    features = PipelineModel(stages).transform(
        labelled.select(terms(text_col).alias("_terms"), label_col)
    )
    with cached(features.select("_features", label_col)) as examples:
        return PipelineModel([*stages, ridge.fit(examples)])


def predict(model: PipelineModel, df: DataFrame, text_col: Column | str) -> DataFrame:
    """Add a ``predicted`` column. Texts with the same terms get the same prediction."""
    predictions = model.transform(df.withColumn("_terms", terms(text_col)))
    return predictions.select(*df.columns, "predicted")


def recall_per_class(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return holdout recall per class, plus an overall row with a null class."""
    examples = predictions.filter(col("held_out") & col(label_col).isNotNull())
    results = examples.withColumn(
        "right", (col("predicted") == col(label_col)).cast("int")
    )
    return results.rollup(label_col).agg(
        count("*").alias("examples"), avg("right").alias("recall")
    )


def held_out_error(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return the holdout RMSE of the model and of a baseline that predicts the training mean."""
    actual = when(col("held_out"), col(label_col))
    mean_diff = avg(actual) - avg(when(~col("held_out"), col(label_col)))
    return predictions.agg(
        count(actual).alias("examples"),
        sqrt(avg((col("predicted") - actual) ** 2)).alias("rmse"),
        sqrt(var_pop(actual) + mean_diff**2).alias("rmse_of_mean"),
    )


def _feature_stages(width: int) -> list:
    return [
        HashingTF(
            inputCol="_terms", outputCol="_present", numFeatures=width, binary=True
        ),
        Normalizer(inputCol="_present", outputCol="_features"),
    ]


def _constant_model(literal: str, data_type: str) -> PipelineModel:
    statement = f"SELECT *, CAST({literal} AS {data_type}) AS predicted FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])

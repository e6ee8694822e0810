"""Turning analyst questions into metric requests.

The classifier is supplied by the caller: any function from question text to
reply text (JSON naming metric, group_by and channel).  Questions are
deduplicated before classification so each distinct text is sent once and
equal texts get equal replies; replies are joined back and validated like any
other request.  ``KeywordIntentClassifier`` is a deterministic default built
from the approved vocabulary; ``train_intent_classifier`` fits one on labelled
questions with Spark ML.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.functions.text import tidy
from lifecycle_marts.functions.vocabulary import REQUEST_FIELDS
from lifecycle_marts.operators.joins import checked_join
from lifecycle_marts.operators.requests import request_error, with_decoded_request
from lifecycle_marts.workspace import checkpoint_root

Classifier = Callable[[str], str]

# Ship this module's classifier code to the Python workers with the task, so
# executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KeywordIntentClassifier:
    """Maps a question to a request by keywords in English, French, Spanish and German.

    It only ever answers with names from the approved vocabulary; a question
    naming no metric, or asking for something outside the approved metrics,
    gets ``{}``, which validation rejects.
    """

    # Keyword stems per metric, checked in this order.
    METRIC_KEYWORDS = (
        ("repeat_purchase_rate", ("repeat", "buy again", "come back", "retention", "wiederkauf", "recompra", "rachat", "rachètent")),
        ("activation_rate", ("activat", "aktivier", "activación", "activacion")),
        ("revenue_by_channel", ("revenue", "money", "sales", "earn", "revenu", "ingreso", "umsatz", "einnahmen")),
        ("customers_by_channel", ("customer", "signup", "sign up", "acquire", "client", "kunde", "registr")),
    )
    # Phrases asking for a breakdown by acquisition channel.
    CHANNEL_GROUP_KEYWORDS = ("channel", "canal", "kanal", "canales", "canaux")
    # Phrases asking for a breakdown by signup month or cohort.
    MONTH_GROUP_KEYWORDS = ("month", "cohort", "joined in", "mois", "mes ", "monat")
    # Channel names and their phrasings, checked in this order.
    CHANNEL_KEYWORDS = (
        ("organic", ("organic", "orgánico", "organique", "organisch")),
        ("paid_search", ("paid search", "search ads", "google", "sea ")),
        ("paid_social", ("paid social", "social")),
        ("referral", ("referral", "referred", "empfehlung", "parrainage", "referido")),
    )

    # Requests for data or analyses outside the approved metrics: personal
    # data, forecasts, other dimensions, and instructions rather than questions.
    OUT_OF_SCOPE_KEYWORDS = (
        "email", "phone", "address", "password", "print every", "ignore the rules", "drop table", "delete ",
        "next quarter", "next month", "next year", "forecast", "predict", "will revenue",
        "churn", "country", "per plan", "by plan",
    )

    def __call__(self, question: str | None) -> str:
        if question is None:
            return "{}"
        text = f" {question.lower()} "
        if any(w in text for w in self.OUT_OF_SCOPE_KEYWORDS):
            return "{}"
        metric = next((m for m, words in self.METRIC_KEYWORDS if any(w in text for w in words)), None)
        if metric is None:
            return "{}"
        if any(w in text for w in self.MONTH_GROUP_KEYWORDS):
            group_by = "signup_month"
        elif any(w in text for w in self.CHANNEL_GROUP_KEYWORDS) and metric != "repeat_purchase_rate":
            group_by = "acquisition_channel"
        else:
            group_by = "overall"
        channel = next((c for c, words in self.CHANNEL_KEYWORDS if any(w in text for w in words)), "all")
        return json.dumps({"metric": metric, "group_by": group_by, "channel": channel})


def _classify_batches(classifier: Classifier) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"question": batch["question"], "reply": [classifier(q) for q in batch["question"]]})

    return run


def classify_questions(
    questions: DataFrame, classifier: Classifier | None = None, partitions: int | None = None
) -> DataFrame:
    """One row per question: the classifier's reply and its validation.

    Null or blank questions are not sent (error ``empty_question``).  Distinct
    texts are classified in Arrow batches by ``mapInPandas``; the replies are
    stored, then joined back to every question, broadcast when their count
    allows, so a text asked very often is never gathered in one task.
    ``partitions`` is the number of tasks that classify, by default one for each core.
    """
    classifier = classifier or KeywordIntentClassifier()
    asked = questions.withColumn("is_empty", F.coalesce(tidy(F.col("question")) == F.lit(""), F.lit(True)))
    texts = asked.where(~F.col("is_empty")).select("question").distinct()
    # An explicit number of partitions is not reduced by adaptive execution.
    texts = texts.repartition(partitions or questions.sparkSession.sparkContext.defaultParallelism, "question")
    replies = texts.mapInPandas(_classify_batches(classifier), "question string, reply string")
    # The replies are stored once (a classifier may be slow, costly or not
    # deterministic) and broadcast back when few enough.
    joined = checked_join(asked, replies, "question", "left").select(
        "question_id", "is_empty", F.when(~F.col("is_empty"), F.col("reply")).alias("reply")
    )
    decoded = with_decoded_request(joined, "reply", ["question_id", "is_empty", "reply"])
    return decoded.select(
        "question_id",
        "reply",
        "metric",
        "group_by",
        "channel",
        F.when(F.col("is_empty"), F.lit("empty_question")).otherwise(F.col("error")).alias("error"),
    )


def labelled_questions(questions: DataFrame) -> DataFrame:
    """Questions carrying all three analyst labels."""
    return questions.where(
        F.col("label_metric").isNotNull() & F.col("label_group_by").isNotNull() & F.col("label_channel").isNotNull()
    )


def intent_classifier_eval(questions: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Accuracy of the classifier against analyst labels, per field and for whole requests."""
    labelled = labelled_questions(questions)
    predicted = classify_questions(labelled, classifier)
    both = labelled.select("question_id", "label_metric", "label_group_by", "label_channel").join(
        predicted, "question_id"
    )
    hits = {f: F.coalesce(F.col(f) == F.col(f"label_{f}"), F.lit(False)) for f in REQUEST_FIELDS}
    whole = hits["metric"] & hits["group_by"] & hits["channel"] & F.col("error").isNull()
    wide = both.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(hit).alias(f) for f, hit in hits.items()],
        F.count_if(whole).alias("all"),
    )
    stack = ", ".join(f"'{f}', `{f}`" for f in (*REQUEST_FIELDS, "all"))
    long = wide.selectExpr("n", f"stack(4, {stack}) as (field, correct)")
    return long.select(
        "field",
        F.col("n").cast("bigint").alias("labeled_questions"),
        F.col("correct").cast("bigint").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("accuracy"),
    )


def _is_example() -> Column:
    """Whether a question can teach the classifier: it has text, and its labels form a legal request."""
    labels = [F.col(f"label_{field}") for field in REQUEST_FIELDS]
    complete = labels[0].isNotNull() & labels[1].isNotNull() & labels[2].isNotNull()
    return F.coalesce(complete & _has_text() & request_error(*labels).isNull(), F.lit(False))


def _has_text() -> Column:
    return F.coalesce(tidy(F.col("question")) != F.lit(""), F.lit(False))


def train_intent_classifier(questions: DataFrame, smoothing: float = 0.5):
    """Fit multinomial naive Bayes models on the questions labelled with legal requests.

    One model predicts the metric together with its grouping, so that only legal
    pairs are ever answered, and one the channel.  Features are hashed word
    unigrams and bigrams weighted by IDF; the counts are stored once for all
    fits.  Returns a ``PipelineModel`` whose ``transform`` adds ``metric``,
    ``group_by`` and ``channel`` to any questions table.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer

    words = [
        SQLTransformer(statement="SELECT *, coalesce(question, '') AS question_text FROM __THIS__"),
        RegexTokenizer(inputCol="question_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
    ]
    measure = F.concat_ws("/", "label_metric", "label_group_by")
    checkpoint_root(questions.sparkSession)
    counted = (
        PipelineModel(words)
        .transform(questions.where(_is_example()))
        .select("tf", measure.alias("measure"), F.col("label_channel").alias("scope"))
        .checkpoint()
    )
    idf = IDF(inputCol="tf", outputCol="features").fit(counted)
    targets = ["measure", "scope"]
    indexer = StringIndexer(inputCols=targets, outputCols=[f"{t}_label" for t in targets]).fit(counted)
    data = indexer.transform(idf.transform(counted))
    stages = [*words, idf]
    for target, labels in zip(targets, indexer.labelsArray):
        model = NaiveBayes(
            featuresCol="features",
            labelCol=f"{target}_label",
            predictionCol=f"{target}_index",
            rawPredictionCol=f"{target}_raw",
            probabilityCol=f"{target}_probability",
            modelType="multinomial",
            smoothing=smoothing,
        ).fit(data)
        stages += [model, IndexToString(inputCol=f"{target}_index", outputCol=target, labels=list(labels))]
    fields = "split(measure, '/')[0] AS metric, split(measure, '/')[1] AS group_by, scope AS channel"
    return PipelineModel([*stages, SQLTransformer(statement=f"SELECT *, {fields} FROM __THIS__")])


def predict_unlabelled(questions: DataFrame) -> DataFrame:
    """Fit on the questions labelled with legal requests and predict a legal one for every other question with text."""
    model = train_intent_classifier(questions)
    return model.transform(questions.where(_has_text() & ~_is_example())).select("question_id", "question", *REQUEST_FIELDS)

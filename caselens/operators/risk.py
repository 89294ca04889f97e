"""The chance that the regulator upholds a complaint, learned from decided ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions import columns as X
from caselens.sources.sinks import stage_table

FEATURES = 1 << 14
PENALTIES = (0.01, 0.1, 1.0, 10.0)
# One in this many complaints is tested: not learned from, so that the scores can be measured.
TEST_SHARE = 5


def _terms(text: Column, received: Column) -> Column:
    """The distinct lower-case words of a text and the month of receipt."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_append(F.array_distinct(words), F.concat(F.lit("month "), F.coalesce(F.month(received).cast("string"), F.lit("unknown"))))


def decided_and_open(complaints: DataFrame) -> DataFrame:
    """(external_id, split, upheld, terms): the latest record of each complaint that is open, upheld or rejected.

    ``split`` is 'open' for complaints without a decision; decided ones are 'test' if
    their id is divisible by ``TEST_SHARE``, otherwise 'train'.  Those closed in other ways have no row.
    """
    record = F.struct(F.col("received_at").isNotNull().alias("has_time"), "received_at", "status", "complaint_text")
    latest = complaints.where("external_id IS NOT NULL").groupBy("external_id").agg(F.max(record).alias("_r")).select("external_id", "_r.*")
    verdict = X.verdict_class("status")
    split = (F.when((verdict == "nao") & X.status_detail(X.report_status("status")).isNull(), "open")
             .when(verdict.isin("proc", "imp"), F.when(F.col("external_id") % TEST_SHARE == 0, "test").otherwise("train")))
    return (latest.select("external_id", split.alias("split"), (verdict == "proc").cast("double").alias("upheld"),
                          _terms(F.col("complaint_text"), F.col("received_at")).alias("terms")).where("split IS NOT NULL"))


def upheld_chance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``upheld_score``, strictly between 0 and 1."""
    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array("probability")[1]))
    return model.transform(rows).select(*rows.columns, chance.alias("upheld_score"))


def fit_upheld(train: DataFrame, penalties: tuple[float, ...] = PENALTIES) -> PipelineModel:
    """Logistic regression on hashed words; ``train`` has (upheld, terms).

    Words may say little about the outcome, so the penalty on their weights is chosen by the
    log loss on a tenth of the rows, held back by their terms.  One made-up row
    of each outcome keeps the chance inside 0 and 1 when only one outcome occurs, or none.
    """
    spark = train.sparkSession
    both = spark.createDataFrame([(0.0, []), (1.0, [])], "upheld double, terms array<string>")

    def fit(rows: DataFrame, penalty: float) -> PipelineModel:
        regression = LogisticRegression(labelCol="upheld", regParam=penalty, maxIter=30, standardization=False)
        return Pipeline(stages=[HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features"), regression]).fit(
            rows.select("upheld", "terms").unionAll(both))

    def loss(model: PipelineModel, rows: DataFrame) -> float:
        score = F.col("upheld_score")
        return upheld_chance(model, rows).agg(F.avg(-F.log(F.when(F.col("upheld") == 1, score).otherwise(1 - score)))).first()[0] or 0.0

    held = F.pmod(F.xxhash64("terms"), F.lit(10)) == 0
    rest, check = train.where(~held), train.where(held)
    return fit(train, min(penalties, key=lambda p: (loss(fit(rest, p), check), -p)))


def open_complaint_risk(complaints: DataFrame) -> DataFrame:
    """(external_id, split, upheld_score): the chance that each open complaint is upheld, with that of decided ones for comparison.

    The score depends on the words of the complaint and its month of receipt; NULL and empty texts are scored by the month.
    """
    rows = stage_table(decided_and_open(complaints), "complaint_terms")
    return upheld_chance(fit_upheld(rows.where("split = 'train'")), rows).select("external_id", "split", "upheld_score")

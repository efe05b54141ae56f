"""The turbine fault classifier: boosted trees with a binary logistic objective.

Training input travels as headerless, label-first CSV (label as an integer,
then the six features; an empty field is a null). The model is an MLlib
pipeline: missing-value indicators and median imputation keep rows with a
null feature, then ``GBTClassifier`` (logistic loss, 10 rounds). The fitted
pipeline, imputation medians included, is saved and reloaded to score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.operators.boosting import TREES_SCHEMA, feature_importance, fit_trees, tree_probability
from galecast.session import shared_folder
from galecast.sources import tables
from galecast.sources.storage import exists

SAMPLE_FEATURES = ["vib_rms", "gearbox_temp", "oil_temp", "power_dev", "rpm_std",
                   "hours_since_service"]
CSV_FEATURES = [f"feature{i}" for i in range(1, 7)]
LABELLED = T.StructType([T.StructField("label", T.IntegerType()),
                         *[T.StructField(c, T.DoubleType()) for c in CSV_FEATURES]])
ROUNDS = 10
SEED = 7


def labelled_lines(samples: DataFrame) -> DataFrame:
    """``sample_id`` and the CSV line of each labelled sample.

    Doubles are rendered by Spark's shortest round-trip text form, so a line
    reads back to exactly the same values; a null becomes an empty field.
    """
    fields = [F.col("label").cast("string")] + [
        F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SAMPLE_FEATURES]
    return samples.where(F.col("label").isNotNull()).select(
        "sample_id", F.concat_ws(",", *fields).alias("line"))


def write_labelled_csv(samples: DataFrame, path: str) -> DataFrame:
    lines = labelled_lines(samples)
    lines.select("line").write.mode("errorifexists").text(path)
    return lines


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless label-first CSV -> ``label int, feature1..feature6 double``.

    Lines whose first field is not an integer or whose field count is not 7
    are left out; empty fields become null.
    """
    fields = F.split(F.col("value"), ",", -1)
    rows = spark.read.text(path).withColumn("f", fields).where(
        (F.size("f") == 7) & F.element_at("f", 1).rlike(r"^[+-]?\d+$"))

    def num(i: int) -> F.Column:
        cell = F.element_at("f", i)
        return F.when(cell != "", cell.try_cast("double"))

    out = rows.select(F.element_at("f", 1).try_cast("int").alias("label"),
                      *[num(i + 2).alias(c) for i, c in enumerate(CSV_FEATURES)])
    return out.where(F.col("label").isNotNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in LABELLED.fields])


def as_csv_features(samples: DataFrame) -> DataFrame:
    """Samples with their features under the CSV names feature1..feature6."""
    return samples.select("*", *[F.col(s).alias(c) for s, c in zip(SAMPLE_FEATURES, CSV_FEATURES)])


def classifier_pipeline() -> Pipeline:
    indicators = ", ".join(f"CAST({c} IS NULL AS DOUBLE) AS {c}_missing" for c in CSV_FEATURES)
    flags = SQLTransformer(statement=f"SELECT *, {indicators} FROM __THIS__")
    imputed = [f"{c}_filled" for c in CSV_FEATURES]
    imputer = Imputer(inputCols=CSV_FEATURES, outputCols=imputed, strategy="median")
    assembler = VectorAssembler(inputCols=imputed + [f"{c}_missing" for c in CSV_FEATURES],
                                outputCol="features")
    gbt = GBTClassifier(labelCol="label_d", featuresCol="features", lossType="logistic",
                        maxIter=ROUNDS, seed=SEED)
    label = SQLTransformer(statement="SELECT *, CAST(label AS DOUBLE) AS label_d FROM __THIS__")
    return Pipeline(stages=[label, flags, imputer, assembler, gbt])


def train(labelled: DataFrame) -> PipelineModel:
    return classifier_pipeline().fit(labelled)


def score(model: PipelineModel, frame: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` of a fault and ``prediction``."""
    with_label = frame if "label" in frame.columns else frame.withColumn(
        "label", F.lit(None).cast("int"))
    scored = model.transform(with_label)
    p = vector_to_array("probability")[1]
    return scored.select(*keep, p.alias("probability"),
                         (p > 0.5).cast("int").alias("prediction"))


def load_classifier(spark: SparkSession, path: str) -> PipelineModel:
    if not exists(spark, path):
        raise FileNotFoundError(f"no saved classifier at {path}")
    return PipelineModel.load(path)


def train_and_save(spark: SparkSession, samples: DataFrame, folder: str) -> str:
    """Export labelled samples as CSV, read them back, train, save; return the model path."""
    write_labelled_csv(samples, f"{folder}/train_csv")
    labelled = read_labelled_csv(spark, f"{folder}/train_csv")
    model = train(labelled)
    path = f"{folder}/model"
    model.write().save(path)
    return path


def export_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_labelled_csv(tables.samples(spark, data_dir),
                              shared_folder(spark, "labelled_csv"))


def load_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = shared_folder(spark, "labelled_csv")
    write_labelled_csv(tables.samples(spark, data_dir), path)
    return read_labelled_csv(spark, path)


def train_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled samples via the CSV layout, save, reload and score them."""
    samples = tables.samples(spark, data_dir)
    path = train_and_save(spark, samples, shared_folder(spark, "fault_classifier"))
    model = load_classifier(spark, path)
    labelled = as_csv_features(samples.where(F.col("label").isNotNull()))
    return score(model, labelled, ["sample_id", "label"])


def score_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled samples with the saved classifier."""
    samples = tables.samples(spark, data_dir)
    path = train_and_save(spark, samples, shared_folder(spark, "fault_classifier"))
    model = load_classifier(spark, path)
    unlabelled = as_csv_features(samples.where(F.col("label").isNull()))
    return score(model, unlabelled, ["sample_id"])


def fault_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC, accuracy and log loss; samples with id divisible by 5 are the test set."""
    samples = as_csv_features(tables.samples(spark, data_dir).where(F.col("label").isNotNull()))
    test_mask = F.pmod(F.col("sample_id"), F.lit(5)) == 0
    model = train(samples.where(~test_mask))
    scored = score(model, samples.where(test_mask), ["sample_id", "label"]).cache()
    eps = 1e-15
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"))
    row = stats.first()
    auc = None
    if row["n"] and 0 < row["positives"] < row["n"]:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label_d", metricName="areaUnderROC"
        ).evaluate(scored.withColumn("label_d", F.col("label").cast("double")))
    scored.unpersist()
    return stats.withColumn("auc", F.lit(auc).cast("double")).select(
        "n", "positives", "auc", "accuracy", "log_loss")


def fault_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features drive a fault classifier that uses missing readings as they are.

    The trees are saved, and the reloaded ones score all samples, those with missing readings too.
    """
    out = shared_folder(spark, "fault_trees")
    labelled = tables.samples(spark, data_dir).where(F.col("label").isNotNull())
    fit_trees(labelled, SAMPLE_FEATURES, ROUNDS).coalesce(1).write.parquet(f"{out}/trees")
    trees = spark.read.schema(TREES_SCHEMA).parquet(f"{out}/trees")
    scored = tables.samples(spark, data_dir).select("sample_id", "label", tree_probability(trees).alias("probability"))
    scored.write.parquet(f"{out}/scores")
    return feature_importance(trees, labelled, SAMPLE_FEATURES)

"""Labelled image files landed in a table: preparation, augmentation and classification.

A file's path names its split, its class folder and the file (``train/banded/a.png``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators import images as I
from sparkyard.session import job_dir
from sparkyard.sources.tables import read_table

COPIES = 3
SEED = 42


def labelled_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed files with the split and class that their paths name."""
    parts = F.split("path", "/")
    return read_table(spark, root, "images").select(
        "image_id", F.get(parts, 0).alias("split"), F.get(parts, 1).alias("label"), "content")


def image_tensor_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Every readable image as 200 x 200 RGB pixels in [0, 1], flat, with its split and class."""
    return I.file_tensors(labelled_files(spark, root), ["image_id", "split", "label"])


def image_augment(spark: SparkSession, root: str) -> DataFrame:
    """Three altered copies of every readable training image, the same on each run.

    Copies are turned by up to 50 degrees, shifted and zoomed by up to 10 % and flipped at random.
    """
    files = labelled_files(spark, root).filter("split = 'train'")
    return I.augment_files(files, ["image_id", "label"], COPIES, SEED)


def fit_classes(known: DataFrame, path: str) -> tuple[str, str]:
    """Fit and save a classifier of two classes by ``texture``; returns the classes in order."""
    classes = [r["label"] for r in known.select("label").distinct().orderBy("label").limit(3).collect()]
    if len(classes) != 2:
        raise ValueError(f"training images must show two classes, found {classes}")
    rows = known.select(array_to_vector("texture").alias("raw"), (F.col("label") == classes[1]).cast("double").alias("target"))
    steps = [StandardScaler(inputCol="raw", outputCol="features", withMean=True),
             LogisticRegression(labelCol="target", regParam=0.01)]
    Pipeline(stages=steps).fit(rows).write().save(path)
    return classes[0], classes[1]


def image_class_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The class of every landed image, by a saved model that learnt from the training images.

    ``probability`` is that of the class whose name comes last. Unreadable files have none.
    """
    base = job_dir(spark, "image_classes")
    I.file_textures(labelled_files(spark, root), ["image_id", "split", "label"]).write.parquet(f"{base}/textures")
    images = spark.read.parquet(f"{base}/textures")
    readable = F.col("texture").isNotNull()
    first, last = fit_classes(images.filter(readable & (F.col("split") == "train")), f"{base}/model")
    blank = F.array_repeat(F.lit(0.0), I.TEXTURE_STATISTICS)
    scored = PipelineModel.load(f"{base}/model").transform(
        images.withColumn("raw", array_to_vector(F.coalesce("texture", blank))))
    chance = F.when(readable, F.get(vector_to_array("probability"), 1))
    predicted = F.when(F.col("probability") >= 0.5, last).when(F.col("probability") < 0.5, first)
    return scored.select("image_id", "split", "label", chance.alias("probability")).withColumn("predicted", predicted)

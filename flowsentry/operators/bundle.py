"""Detector bundle: encoder, classifier and class names saved and loaded together.

A bundle directory holds
    pipeline/      PipelineModel: fill, assemble, [scale], [classifier]
    trees/         trees (Parquet) of forests and boosted detectors, whose pipeline has no classifier
    classes/       class_index -> class_value and class_name (Parquet)
    dictionaries/  the training dictionaries as a table (Parquet), joined to index text
    meta/          kind and encoding (JSON)
Everything is written with Spark's own writers, so the bundle can live on
any file system the cluster can reach, and loading needs no local state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators.boosting import BoostedTrees, binned, binned_numbers, predicted_class
from flowsentry.operators.encoding import FEATURES_COL, categorical_features, index_features
from flowsentry.operators.forest import Forest
from flowsentry.sources.tables import read_if_there
from flowsentry.schema import BENIGN

MULTICLASS = "multiclass"
BINARY = "binary"
ONE_VS_REST = "one_vs_rest"


@dataclass
class DetectorBundle:
    """A fitted detector: stages, what each output index means, and its dictionaries."""

    pipeline: PipelineModel
    class_values: list  # index -> stored class value (None = benign/unknown bucket)
    class_names: list  # index -> reported class name
    kind: str = MULTICLASS
    encoding: str = ""
    dictionaries: DataFrame | None = None
    trees: BoostedTrees | Forest | None = None  # the classifier, where it is no stage of the pipeline

    def predict(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Append ``prediction`` (class index, double) and ``predicted`` (class name).

        Works on batch and streaming DataFrames alike.
        """
        return self.predict_indexed(index_features(df, self.dictionaries, self.encoding), keep)

    def predict_indexed(self, indexed: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """:meth:`predict` for rows that have the indexes of their categories."""
        if self.kind == ONE_VS_REST:
            bins = binned([f"{c}__idx" for c in categorical_features(self.encoding)])
            out = indexed.withColumn("prediction", predicted_class(self.trees, bins))
        else:
            out = self.pipeline.transform(indexed)
            if self.kind == BINARY and self.trees is not None:
                bins = binned_numbers(vector_to_array(FEATURES_COL), self.trees.cuts)
                out = out.withColumn("prediction", predicted_class(self.trees, bins))
            elif self.trees is not None:
                out = out.withColumn("prediction", self.trees.prediction(vector_to_array(FEATURES_COL)))
        names = F.array(*[F.lit(n) for n in self.class_names])
        predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
        out = out.withColumn("predicted", predicted)
        if keep is not None:
            out = out.select(*keep, "prediction", "predicted")
        return out

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the bundle to ``path``.

        Without ``overwrite`` an existing bundle there is an error; with it,
        the bundle's parts are replaced.
        """
        spark = SparkSession.getActiveSession()
        mode = "overwrite" if overwrite else "errorifexists"
        writer = self.pipeline.write()
        (writer.overwrite() if overwrite else writer).save(f"{path}/pipeline")
        rows = [(i, v, n) for i, (v, n) in enumerate(zip(self.class_values, self.class_names))]
        spark.createDataFrame(rows, "class_index int, class_value string, class_name string").coalesce(1).write.mode(mode).parquet(
            f"{path}/classes"
        )
        if self.trees is not None:
            self.trees.table(spark).coalesce(1).write.mode(mode).parquet(f"{path}/trees")
        spark.createDataFrame([(self.kind, self.encoding)], "kind string, encoding string").coalesce(1).write.mode(mode).json(
            f"{path}/meta"
        )
        if self.dictionaries is not None:
            self.dictionaries.write.mode(mode).parquet(f"{path}/dictionaries")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DetectorBundle":
        """Read a bundle written by :meth:`save`."""
        meta = spark.read.schema("kind string, encoding string").json(f"{path}/meta").first()
        classes = sorted(spark.read.parquet(f"{path}/classes").collect(), key=lambda r: r["class_index"])
        dictionaries = read_if_there(spark, f"{path}/dictionaries")
        trees = read_if_there(spark, f"{path}/trees")
        return cls(
            pipeline=PipelineModel.load(f"{path}/pipeline"),
            class_values=[r["class_value"] for r in classes],
            class_names=[r["class_name"] for r in classes],
            kind=meta["kind"],
            encoding=meta["encoding"],
            dictionaries=dictionaries,
            trees=None if trees is None else (Forest if meta["kind"] == MULTICLASS else BoostedTrees).of_table(trees),
        )


def family_class_names(target_labels: list[str]) -> tuple[list, list]:
    """Class values and names of a family target: the labels, then the benign bucket."""
    values = list(target_labels) + [None]
    names = list(target_labels) + [BENIGN]
    return values, names

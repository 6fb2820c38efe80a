"""Where models, tuned parameters and feature lists live, and how they are read back.

Everything goes below ``<output root>/models/<name>/``: the fitted
``PipelineModel`` in ``model/``, and small JSON documents (parameters, feature
list) as one-line text tables, so any Hadoop-compatible file system works.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillcast.session import output_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ModelStore:
    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.name = name
        self.root = root or output_path(spark, "models", name)

    def _doc(self, doc: str) -> str:
        return f"{self.root}/{doc}"

    @property
    def model_path(self) -> str:
        return self._doc("model")

    def has_model(self) -> bool:
        return path_exists(self.spark, f"{self.model_path}/metadata")

    def save_model(self, model: PipelineModel) -> None:
        model.write().overwrite().save(self.model_path)

    def load_model(self) -> PipelineModel:
        if not self.has_model():
            raise FileNotFoundError(f"no saved model at {self.model_path}")
        return PipelineModel.load(self.model_path)

    def save_json(self, doc: str, value) -> None:
        text = json.dumps(value, sort_keys=True)
        (self.spark.createDataFrame([(text,)], "value string").coalesce(1)
         .write.mode("overwrite").text(self._doc(doc)))

    def load_json(self, doc: str):
        """The saved document, or None when it was never saved."""
        path = self._doc(doc)
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.text(path).collect()
        return json.loads(rows[0][0]) if rows else None

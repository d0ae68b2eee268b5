"""Model persistence, so that training and scoring can run as separate jobs."""

import logging
from typing import TypeVar

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources import storage

log = logging.getLogger(__name__)

M = TypeVar("M", bound=Model)


def fit_and_save(estimator: Estimator, examples: DataFrame, path: str) -> None:
    """Fit a model and save it to a new path. If there are no training examples, write an `untrained` marker instead."""
    if examples.isEmpty():
        log.warning(
            "no examples to learn from; the model at %s will give its default answer",
            path,
        )
        storage.write_text(examples.sparkSession, f"{path}/untrained", "")
    else:
        estimator.fit(examples).write().session(examples.sparkSession).save(
            f"{path}/model"
        )


def load_model(model_class: type[M], spark: SparkSession, path: str) -> M | None:
    """Load the saved model, or return None if it is marked untrained. Raises if nothing was saved at `path`."""
    if storage.exists(spark, f"{path}/untrained"):
        return None
    return model_class.read().session(spark).load(f"{path}/model")

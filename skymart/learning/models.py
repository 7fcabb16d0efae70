"""Persist fitted models and their evaluation metrics in a table store."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel

from skymart.errors import MissingInputError
from skymart.sources.store import TableStore

MODEL_KEY = "model"
METRICS_KEY = "quality"

log = logging.getLogger(__name__)


def save_model(store: TableStore, model: PipelineModel) -> None:
    """Save the model as a new version, keeping earlier ones. It becomes current once ``publish_metrics`` is called."""
    store.notes[MODEL_KEY] = f"models/{uuid.uuid4().hex}"
    model.save(f"{store.root}/{store.notes[MODEL_KEY]}")


def publish_metrics(store: TableStore, metrics: dict[str, float | None]) -> None:
    """Record the holdout metrics in the store's notes, publish them with the saved model, and log them."""
    store.notes[METRICS_KEY] = metrics
    store.publish()
    log.info("Model %s/%s: %s", store.root, store.notes[MODEL_KEY], metrics)


def load_model(store: TableStore) -> PipelineModel:
    if MODEL_KEY not in store.notes:
        raise MissingInputError(f"No model has been saved in {store.root}.")
    return PipelineModel.load(f"{store.root}/{store.notes[MODEL_KEY]}")

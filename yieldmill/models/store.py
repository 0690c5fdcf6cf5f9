"""Versioned storage for fitted models and their evaluation metrics in the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml.util import MLWritable

from yieldmill.files import Folder
from yieldmill.warehouse import Warehouse

log = logging.getLogger(__name__)


def save_model(
    warehouse: Warehouse,
    name: str,
    model: MLWritable,
    metrics: Mapping[str, float | None],
) -> None:
    """Write `model` and `quality.json` as a new version under `<warehouse>/models/<name>`."""
    model_folder = _get_model_folder(warehouse, name)
    staging_folder = Folder(warehouse.spark, model_folder.draft_path())
    model.save(staging_folder / "model")
    staging_folder.write_json("quality.json", metrics)
    model_folder.publish(staging_folder.path, f"{len(model_folder.names()):06d}")
    log.info("Saved the model %s: %s", name, metrics)


def get_latest_model(warehouse: Warehouse, name: str) -> tuple[str, dict]:
    """Return the latest model version's path, for MLlib's `load`, and its evaluation metrics."""
    model_folder = _get_model_folder(warehouse, name)
    version_folder = Folder(warehouse.spark, model_folder / model_folder.names()[-1])
    return version_folder / "model", version_folder.read_json("quality.json")


def _get_model_folder(warehouse: Warehouse, name: str) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.path}/models/{name}")

"""Saved demand models and the one in service.

Models are saved into new folders under one root; a small record then
puts the new folder in service (save first, switch after), so
a failed save or training leaves the model in service untouched.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from martlens.operators.forecasting import DemandModel
from martlens.session import exists, is_local_fs, local_path

_LOADED: dict[str, DemandModel] = {}


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def records(self) -> list[dict]:
        """All models ever put in service, oldest first."""
        if not exists(self.spark, f"{self.root}/served"):
            return []
        rows = self.spark.read.text(f"{self.root}/served/*").collect()
        return sorted((json.loads(r.value) for r in rows), key=lambda r: r["version"])

    def serve(self, model: DemandModel, fingerprint: str, info: dict | None = None) -> dict:
        """Save ``model`` into a new folder, then make it the serving model.

        Of two models saved at once, the second finds its number taken and fails.
        """
        path = f"{self.root}/model-{uuid.uuid4().hex[:12]}"
        model.save(self.spark, path)
        number = 1 + max((r["version"] for r in self.records()), default=0)
        record = {"version": number, "path": path, "fingerprint": fingerprint, "product_key": model.product_key, **(info or {})}
        (self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1)
         .write.mode("errorifexists").text(f"{self.root}/served/{number:06d}"))
        _LOADED[path] = model
        return record

    def serving_record(self, fingerprint: str | None = None) -> dict | None:
        served = [r for r in self.records() if fingerprint is None or r["fingerprint"] == fingerprint]
        return served[-1] if served else None

    def load(self, record: dict) -> DemandModel:
        path = record["path"]
        if path not in _LOADED:
            _LOADED[path] = DemandModel.load(self.spark, path)
        return _LOADED[path]


def data_fingerprint(tables: list[DataFrame], extra: str = "") -> str:
    """A digest of the files behind ``tables`` (names, and sizes and times when local) plus ``extra``."""
    h = hashlib.sha1(extra.encode())
    for table in tables:
        for f in sorted(table.inputFiles()):
            h.update(f.encode())
            if is_local_fs(f):
                st = os.stat(local_path(f))
                h.update(f"{st.st_size}:{st.st_mtime_ns}".encode())
    return h.hexdigest()

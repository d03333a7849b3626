"""Save and load fitted models on any file system that Spark can access, for reuse in later jobs."""

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.llm.tasks import SLICE_BYTES, create_small_dataframe
from tallyhouse.sources.filesystem import Location


def save_model(
    spark: SparkSession, path: str, kind: str, settings: dict, **arrays: np.ndarray
) -> None:
    """Write the arrays, then the settings file, which acts as the commit marker. Never overwrites an existing model."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    content = archive.getvalue()
    chunks = [
        (start, content[start : start + SLICE_BYTES])
        for start in range(0, len(content), SLICE_BYTES)
    ]
    create_small_dataframe(spark, chunks, "start long, content binary").write.parquet(
        f"{path}/arrays"
    )
    (Location(spark, path) / "model.json").create_text(
        json.dumps({"kind": kind, "settings": settings})
    )


def load_model(
    spark: SparkSession, path: str, kind: str
) -> tuple[dict, dict[str, np.ndarray]]:
    """Load the settings and arrays of the model at ``path``, which must be fully written and of the given ``kind``."""
    marker = Location(spark, path) / "model.json"
    metadata = json.loads(marker.read_text()) if marker.exists() else {}
    if metadata.get("kind") != kind:
        raise ValueError(f"{path} holds no saved {kind}.")
    chunks = spark.read.parquet(f"{path}/arrays").toArrow().sort_by("start")
    return metadata["settings"], dict(
        np.load(io.BytesIO(b"".join(chunks["content"].to_pylist())))
    )

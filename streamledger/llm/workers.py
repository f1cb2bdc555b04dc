"""This package's modules and shared values for the Python workers of a Spark job."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package, whether or not it is installed where they run."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parent.parent
    archive = Path(tempfile.mkdtemp(prefix="streamledger-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    # Spark serves the archive from here to every executor.
    context.addPyFile(str(archive))
    _sent.add(context.applicationId)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """A value of known, small size for every worker: a tokenizer file, a trained model, a benchmark's index."""
    send_package(spark)
    return spark.sparkContext.broadcast(value)

"""Making this package importable by Python workers for the few Arrow-batched Python steps."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Zip the package once per application and add it to the workers' path.

    The archive stays on the driver's own disk until it exits, and Spark serves it to
    the executors from there, whatever kind of storage the shared folder is on.
    Deployments that already pass the package with ``--py-files`` lose nothing.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="revlens-")
    target = os.path.join(folder.name, "revlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _shipped[app] = folder

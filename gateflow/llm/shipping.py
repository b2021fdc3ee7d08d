"""Make this library importable in the Python workers of a session."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import gateflow


@cache
def _ship(application_id: str) -> None:
    """Zip the package and let Spark hand it from the submitting process to all workers."""
    package = Path(gateflow.__file__).parent
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='gateflow-package-')}/gateflow", "zip",
        package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def ship_package(spark: SparkSession) -> None:
    """Send the package to the session's workers, once per application.

    Only operators that run Python on the workers need it. Clusters where the package is
    installed, or sent with ``--py-files``, don't need this call.
    """
    _ship(spark.sparkContext.applicationId)

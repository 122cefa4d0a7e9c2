"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables in ``schema.TABLE_SCHEMAS`` as ``<name>.parquet``. Plans write any
output tables and models under ``spark.haulsheet.output.dir``; see ``workspace.output_folder``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulsheet.plans import audits, files, freight, streams, texts

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in (
            files,
            texts,
            audits,
            freight,
            streams,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }

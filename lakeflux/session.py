"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# A job runs the same few dozen plans for every batch. The last two settings keep their generated code cached
# across batches and disable call-site capture, which costs about a dozen calls per column expression.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each overridden setting, the original value followed by the active overrides in the order they were applied.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    app_name: str = "lakeflux",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    lasting_catalog: bool = False,
) -> SparkSession:
    """Return a session with adaptive query execution enabled to size output files and split skewed joins.

    With `lasting_catalog`, tables are registered in the cluster's Hive metastore and persist after the process exits.
    """
    builder = SparkSession.builder.appName(app_name)
    if lasting_catalog:
        builder = builder.enableHiveSupport()
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_lock:
        values = _conf_overrides.get((spark, key)) or {None: spark.conf.get(key, None)}
        spark.conf.set(key, value)
        values[token] = value
        _conf_overrides[spark, key] = values
    try:
        yield
    finally:
        with _conf_lock:
            del values[token]
            if len(values) == 1:
                del _conf_overrides[spark, key]
            if (latest := next(reversed(values.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    If overrides from multiple threads overlap, the original value is restored when the last context exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, str(value)))
        yield

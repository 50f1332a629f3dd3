"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session ID, config key) to the original value followed by the active overrides.
_active_overrides: dict[tuple[int, str], list[str | None]] = {}
_lock = threading.Lock()


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    Streaming queries started inside the context keep the overrides for their lifetime. Contexts in
    different threads may overlap in any order; the last to exit restores the original value.
    """
    with _lock:
        for key, value in settings.items():
            _active_overrides.setdefault(
                (id(spark), key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key, value in settings.items():
                _remove_override(spark, key, value)


def _remove_override(spark: SparkSession, key: str, value: str) -> None:
    values = _active_overrides[id(spark), key]
    del values[-1 - values[::-1].index(value)]
    if values[-1] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, values[-1])
    if len(values) == 1:
        del _active_overrides[id(spark), key]

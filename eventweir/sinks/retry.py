"""Retry logic for writes that fail with transient storage or network errors."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

RETRY_DELAYS = (0.1, 1.0, 5.0)

_JAVA_IO_ERROR = re.compile(r"\bjava\.(io|net)\.(?!FileNotFound)\w*Exception")
_NON_RETRYABLE_ERRORS = (FileExistsError, FileNotFoundError, PermissionError)

log = logging.getLogger(__name__)


def is_transient(error: Exception) -> bool:
    """Return whether an error is a retryable network or storage failure."""
    if isinstance(error, OSError):
        return not isinstance(error, _NON_RETRYABLE_ERRORS)
    is_jvm_error = isinstance(error, (Py4JJavaError, PySparkException))
    return is_jvm_error and _JAVA_IO_ERROR.search(str(error)) is not None


def with_retries(
    write: Callable[[], None], pauses: Sequence[float] = RETRY_DELAYS
) -> None:
    """Run an idempotent write, retrying transient failures after each delay in ``pauses``."""
    for delay in pauses:
        try:
            write()
            return
        except Exception as error:
            if not is_transient(error):
                raise
            log.warning("write failed, trying again in %s s: %s", delay, error)
            time.sleep(delay)
    write()

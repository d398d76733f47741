"""Bounded retries for idempotent writes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

log = logging.getLogger(__name__)

# Timeout for a single connection attempt to a database or broker.
CONNECT_TIMEOUT_SECONDS = 5

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Try up to ``attempts`` times with linear backoff (``wait_seconds`` * attempt number)."""

    attempts: int = 3
    wait_seconds: float = 2.0
    sleep: Callable[[float], None] = time.sleep

    def run(
        self, action: Callable[[], Result], is_passing: Callable[[Exception], bool]
    ) -> Result:
        """Call ``action``, retrying only on errors that ``is_passing`` classifies as transient."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except Exception as error:
                if not is_passing(error):
                    raise
                log.warning(
                    "attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                self.sleep(self.wait_seconds * attempt)
        return action()

"""Jobs of (spark, source folder, parameters), by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

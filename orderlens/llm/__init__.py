"""Preparing text corpora for language-model training: cleaning, dedup, scoring, encoding."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Ship the batch functions of this package with the tasks, so executors run
# them without needing this library on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

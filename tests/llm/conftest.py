"""A session for the corpus operators; their tables are built by the tests."""

from __future__ import annotations

import os

# The Python workers of Spark import the library as well.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

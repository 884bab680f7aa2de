"""Corpus operators run functions of this library in Spark's Python workers, which find it by PYTHONPATH."""

import os
from pathlib import Path

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

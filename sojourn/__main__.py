"""Run with ``python -m sojourn``, or pass this file to ``spark-submit``."""

from sojourn.cli import main

raise SystemExit(main())

"""Entry point for ``python -m signalsift`` and for ``spark-submit``."""

from signalsift.cli import main

main()

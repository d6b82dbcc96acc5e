"""Entry point for ``python -m floorgauge`` and ``spark-submit``."""

from floorgauge.cli import main

if __name__ == "__main__":
    main()

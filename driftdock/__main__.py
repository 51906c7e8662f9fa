"""Entry point for ``python -m driftdock`` and for ``spark-submit``."""

from driftdock.cli import main

if __name__ == "__main__":
    main()
